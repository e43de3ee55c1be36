"""Upload of waiting game events, read back from the stored tables. The records are made up."""

import datetime as dt
import json

from edupulse.plans.game_upload import upload_games
from edupulse.sources.tables import Tables

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_batches_outcomes_and_a_second_run(spark, tmp_path):
    schema = ("record_id long, occurred_at string, student_id string, school_id string, device_id string, platform_id string, server_id string, "
              "is_offline boolean, tracking_depth string, game_id string, game_name string, event_type string, level int, score double, "
              "hint_used boolean, synced boolean, created_at timestamp")
    rows = [(i, f"2025-01-01T10:00:{i:02}" + ("Z" if i != 5 else ""), f"S{i}", "A", "D", "P", "X" if i % 4 else "Y", True, "full", "G", "Game", "launched",
             None, None, None, i == 3, T0) for i in range(1, 12)]
    rows.append((20, *rows[0][1:]))  # the first event recorded again
    found = Tables(spark, "none")
    found._cache["game_records"] = spark.createDataFrame(rows, schema)
    known = "event_fingerprint string, statement_id string, landing_id long"
    first = upload_games(found, spark.createDataFrame([], known), str(tmp_path / "first"), 3)
    log = spark.read.parquet(str(tmp_path / "first" / "raw_statements"))
    seen = log.where("actor_name = 'S2'").select("event_fingerprint", "statement_id", "landing_id")
    got = {r.record_id: tuple(r)[1:] for r in upload_games(found, seen, str(tmp_path / "second"), 3).collect()}
    assert got == {1: ("X", 1, 1, "inserted"), 2: ("X", 1, 2, "duplicate"), 5: ("X", 1, 3, "rejected"), 6: ("X", 2, 1, "inserted"),
                   7: ("X", 2, 2, "inserted"), 9: ("X", 2, 3, "inserted"), 10: ("X", 3, 1, "inserted"), 11: ("X", 3, 2, "inserted"),
                   4: ("Y", 1, 1, "inserted"), 8: ("Y", 1, 2, "inserted")}
    assert first.where("outcome = 'inserted'").count() == log.count() == 9
    stored = {name: spark.read.parquet(str(tmp_path / "second" / name)) for name in ("game_uploads", "sync_log", "statement_quarantine")}
    assert {len(json.loads(r.body)) for r in stored["game_uploads"].collect()} == {2, 3}
    assert {n: t.count() for n, t in stored.items()} == {"game_uploads": 4, "sync_log": 4, "statement_quarantine": 1}
    assert stored["statement_quarantine"].first().reason == "bad_timestamp"
    assert upload_games(found, seen, str(tmp_path / "second"), 3).count() == 0
