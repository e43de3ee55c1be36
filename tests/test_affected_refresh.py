"""Only tables that depend on a changed input are rebuilt, and all then equal a full refresh."""

import os

from edupulse.plans import affected, jobs, models
from edupulse.plans.dimension_store import Snapshots
from edupulse.plans.dimension_store import Snapshots
from edupulse.sources.tables import load_tables


def test_dependent_tables_in_order():
    assert affected.affected({"sync_log"}) == ["platform_availability", "data_completeness", "ingest_quality_today", "device_infrastructure"]
    assert affected.affected({"providers"}) == ["content_source_risk"]
    assert affected.affected(set()) == []
    seen = set()
    for name, parents in affected.MADE_FROM.items():
        assert all(parent in seen or parent not in affected.MADE_FROM for parent in parents)
        seen.add(name)


def test_late_sync_rows(spark, sf001, tmp_path):
    found = {r.table_name: r for r in affected.refresh_after_syncs(load_tables(spark, sf001), str(tmp_path), "2025-06-01 00:00:00").collect()}
    assert {name for name, r in found.items() if r.rebuilt} == set(affected.affected({"sync_log"})) and len(found) == 23
    for name in ("platform_availability", "ingest_quality_today", "data_completeness"):
        stored = Snapshots(spark, os.path.join(str(tmp_path), name)).read()
        assert sorted(map(str, stored.collect())) == sorted(map(str, getattr(jobs, name)(spark, sf001).collect()))


def test_accepted_log_is_written_once(spark, sf001, tmp_path, monkeypatch):
    copies = []
    monkeypatch.setattr(models, "store", lambda rows, name: copies.append(name) or rows)
    monkeypatch.setattr(affected, "MADE_FROM", {"accepted": ("statement_landing",)})
    tables = load_tables(spark, sf001)
    assert affected.refresh(tables, str(tmp_path), {"statement_landing"}) == ["accepted"]
    assert not copies
    written = Snapshots(spark, str(tmp_path / "accepted")).read()
    assert written.columns == models.Models(tables).accepted.columns and written.count() > 0
