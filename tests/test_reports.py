"""Reports across schools against plain versions, on small made-up rows."""

import datetime as dt
import random

from edupulse.operators import access, reports

UTC = dt.timezone.utc


def test_dropoff_curve_is_the_kaplan_meier_estimate(spark):
    rng = random.Random(3)
    students = [(f"S{i}", rng.choice(["A", "B", None]), rng.randint(1, 9), rng.random() < 0.5) for i in range(80)]
    students += [("X", "C", 5, False), ("Y", "D", 3, True)]
    consistency = spark.createDataFrame([s[:3] for s in students], "student_id string, school_id string, total_days_span int")
    lapses = spark.createDataFrame([(s[0], s[1], s[3]) for s in students], "student_id string, school_id string, is_lapsed_now boolean")
    found = {(r.school_id, r.day_number): r for r in reports.dropoff_curve(consistency, lapses).collect()}
    wanted = set()
    for school in {s[1] for s in students}:
        own, share = [s for s in students if s[1] == school], 1.0
        for day in range(1, 10):
            at_risk, dropped = sum(s[2] >= day for s in own), sum(s[2] == day and s[3] for s in own)
            if dropped:
                share *= 1 - dropped / at_risk
                wanted.add((school, day))
                row = found[school, day]
                assert (row.at_risk, row.dropped) == (at_risk, dropped) and abs(row.share_remaining - share) < 1e-12
    assert set(found) == wanted and found["D", 3].share_remaining == 0


def test_monthly_report_counts_a_student_once_per_unit(spark):
    day = dt.date
    rows = [("S1", "A", day(2025, 1, 5), 1, 30.0), ("S1", "B", day(2025, 1, 6), 2, None), ("S1", "A", day(2025, 2, 1), 1, 60.0),
            ("S2", "A", day(2025, 3, 1), 1, None), ("S1", "B", day(2025, 3, 9), 4, 0.0), ("S3", None, day(2025, 3, 9), 1, 30.0),
            ("S4", "Z", day(2025, 12, 31), 1, 6.0), ("S4", "Z", day(2026, 1, 1), 1, 6.0)]
    engagement = spark.createDataFrame(rows, "student_id string, school_id string, session_date date, session_count long, total_session_minutes double")
    schools = spark.createDataFrame([("A", "R1"), ("B", "R1"), ("Z", None)], "school_id string, region_id string")
    found = {(str(r.month)[:7], r.level, r.unit_id): tuple(r)[3:] for r in reports.monthly_programme_report(engagement, schools).collect()}
    assert found["2025-01", "region", "R1"] == found["2025-01", "programme", "all"] == (1, 0, 3, 0.5)
    assert found["2025-02", "school", "A"] == (1, 1, 1, 1.0)
    assert found["2025-03", "school", "B"] == (1, 0, 4, 0.0)  # was active the month before, but at another school
    assert found["2025-03", "region", "R1"] == (2, 1, 5, 0.0)
    assert found["2025-03", "school", "unknown"] == found["2025-03", "region", "unknown"] == (1, 0, 1, 0.5)
    assert found["2026-01", "region", "unknown"] == (1, 1, 1, 0.1)
    assert len(found) == 19


def test_peak_sessions_equal_a_count_at_every_start(spark):
    rng = random.Random(8)
    start = dt.datetime(2025, 3, 1, 20, tzinfo=UTC)
    rows = [(rng.choice(["A", "B", None]), start + dt.timedelta(minutes=rng.randint(0, 3000)), float(rng.choice([0, -5, 1, 10, 45, 600, 2000])))
            for _ in range(150)] + [("A", None, 5.0), ("A", start, None), ("E", start, 10.0), ("E", start + dt.timedelta(minutes=10), 1.0)]
    found = reports.peak_parallel_sessions(spark.createDataFrame(rows, "school_id string, started_at timestamp, duration_minutes double"))
    got = {(r.school_id, r.usage_date): (r.sessions_started, r.peak_sessions, r.peak_at.astimezone(UTC)) for r in found.collect()}
    runs = [(school, at, at + dt.timedelta(minutes=n)) for school, at, n in rows if at and n and n > 0]
    wanted = {}
    for school, at, _ in runs:
        own = [(a, b) for s, a, b in runs if s == school]
        today = sorted(a for a, _ in own if a.date() == at.date())
        best = max(((sum(a <= t < b for a, b in own), t) for t in today), key=lambda x: (x[0], -x[1].timestamp()))
        wanted[school, at.date()] = (len(today), *best)
    assert got == wanted and got["E", dt.date(2025, 3, 1)][1] == 1


def test_activity_sources(spark):
    day = dt.date(2025, 1, 5)
    engagement = spark.createDataFrame([("S1", "A", day), ("S1", "A", day), ("S1", "A", None)], "student_id string, school_id string, session_date date")
    records = spark.createDataFrame([("S1", "A", 20250105), ("S2", "A", 20250231), ("S2", None, 20250201)], "student_id string, school_id string, date_key int")
    lines = spark.createDataFrame([("S1", "A", "2025-01-06T10:00:00Z"), ("S1", "B", "2025-01-05"), ("S1", "A", "05.01.2025"), ("S1", "A", "2025-02-30"),
                                   ("S1", "A", None)], "student_id string, school_id string, activity_date string")
    found = {tuple(r) for r in reports.activity_sources(engagement, records, lines).collect()}
    assert found == {("S1", "A", day, True, True, False), ("S2", None, dt.date(2025, 2, 1), False, True, False),
                     ("S1", "A", dt.date(2025, 1, 6), False, False, True), ("S1", "B", day, False, False, True)}


def test_access_rules_for_every_role(spark):
    schools = spark.createDataFrame([("A", "R1"), ("B", "R2"), ("C", None)], "school_id string, region_id string")
    regions = spark.createDataFrame([("R1",), ("R2",), ("R9",)], "region_id string")
    table = spark.createDataFrame([("A",), ("A",), ("B",), ("X",), (None,)], "school_id string")
    tables = dict.fromkeys(access.PROTECTED, table) | {"dim_school": schools}
    found = {(r.role, r.scope_id, r.table_name): r.visible_rows for r in access.role_access(tables, schools, regions).collect()}
    assert len(found) == (4 + 3 + 3 + 3) * len(access.PROTECTED)
    for (role, scope, name), rows in found.items():
        assert access.visible_rows(tables[name], name, schools, role, scope).count() == rows
    assert found["donor", "all", "fact_session"] == 5 and found["donor", "all", "dim_student"] == 0
    assert found["regional_manager", "R1", "dim_student"] == 2 and found["teacher", "B", "fact_session"] == 1
    assert access.visible_rows(table, "fact_session", schools, "stranger").count() == 0
    assert access.visible_rows(table, "fact_session", schools, "teacher").count() == 0
