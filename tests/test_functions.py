import pytest
from pyspark.sql import functions as F

from edupulse.functions import columns as C


@pytest.mark.parametrize("text,seconds", [
    ("PT90S", 90.0), ("PT75.5S", 75.5), ("PT1H2M3.5S", 3723.5), ("P1DT2H", 93600.0),
    ("P1Y2M", (365.25 + 60) * 86400), ("P1W", 7 * 86400.0), ("PT0S", 0.0),
    ("bad", None), ("", None), ("P", None), ("PT", None), ("P1DT", None), ("pt90s", None),
    ("PT 90S", None), (None, None),
])
def test_iso_duration_seconds(spark, text, seconds):
    got = spark.createDataFrame([(text,)], "d string").select(C.iso_duration_seconds("d")).first()[0]
    assert got == seconds


def test_round_half_up_and_pct(spark):
    row = spark.createDataFrame([(1.005, 1, 8, 2, 3, 0)], "x double, a int, b int, c int, d int, z int") \
        .select(C.round_half_up("x", 2), C.pct("a", "b"), C.pct("c", "d"), C.pct("a", "z"),
                C.pct("a", "z", default=None)).first()
    assert tuple(row) == (1.01, 12.5, 66.67, 0.0, None)


@pytest.mark.parametrize("value,ok", [
    (20250101, True), (20250231, True), (2025011, False), (20251301, False), (20250132, False),
    (18991231, False), (21000101, False), (19000101, True),
])
def test_date_id_rule(spark, value, ok):
    got = spark.createDataFrame([(value,)], "v int").select(C.date_id_ok("v")).first()[0]
    assert got is ok


def test_fingerprints_null_handling(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    safe, strict = df.select(C.fingerprint(F.col("x"), F.col("y")),
                             C.fingerprint_strict(F.col("x"), F.col("y"))).first()
    import hashlib
    assert safe == hashlib.sha256(b"a|").hexdigest()
    assert strict is None


def test_text_bool(spark):
    rows = spark.createDataFrame([("TRUE",), ("false",), ("yes",), (None,)], "s string") \
        .select(C.text_bool("s")).collect()
    assert [r[0] for r in rows] == [True, False, None, None]
