"""Column expressions shared by the jobs. All are built-in Spark expressions
(no Python UDF), so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Context extension key of the event statements and the result extension key
# that carries the completion status.
CONTEXT_KEY = "https://lrs.example.net/xapi/context"
COMPLETION_STATUS_KEY = "https://lrs.example.net/xapi/result/completion-status"
CTX = "$.context.extensions['" + CONTEXT_KEY + "']"
RESULT_COMPLETION = "$.result.extensions['" + COMPLETION_STATUS_KEY + "']"

# Verb identifiers used by the models.
VERB_BASE = "https://lrs.example.net/xapi/verbs/"
ADL_BASE = "http://adlnet.gov/expapi/verbs/"
SESSION_STARTED = VERB_BASE + "session-started"
SESSION_ENDED = VERB_BASE + "session-ended"
SESSION_HEARTBEAT = VERB_BASE + "session-heartbeat"
AI_QUERIED = VERB_BASE + "ai-queried"
EXPERIENCED = ADL_BASE + "experienced"
COMPLETED = ADL_BASE + "completed"
ATTEMPTED = ADL_BASE + "attempted"
PASSED = ADL_BASE + "passed"
FAILED = ADL_BASE + "failed"

# ISO-8601 timestamp text accepted by the central ingest.
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

_NUM = r"(\d+(?:\.\d+)?)"
# P[nY][nM][nW][nD][T[nH][nM][nS]], at least one part, T only before a time part.
ISO_DURATION = (
    r"^P(?!\z)(?:" + _NUM + r"Y)?(?:" + _NUM + r"M)?(?:" + _NUM + r"W)?(?:" + _NUM + r"D)?"
    r"(?:T(?=\d)(?:" + _NUM + r"H)?(?:" + _NUM + r"M)?(?:" + _NUM + r"S)?)?\z"
)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- JSON (VARIANT) navigation -------------------------------------------------

def jtext(v: Column | str, path: str) -> Column:
    """JSON value at `path` as text: strings unquoted, booleans 'true'/'false',
    numbers in their decimal form, objects and arrays as JSON; null when the
    path is absent or holds JSON null."""
    return F.try_variant_get(col(v), path, "string")


def jpresent(v: Column | str, path: str) -> Column:
    """True when the last key of `path` exists (its value may be JSON null)."""
    return F.variant_get(col(v), path, "variant").isNotNull()


def jnonnull(v: Column | str, path: str) -> Column:
    """True when `path` exists and does not hold JSON null."""
    got = F.variant_get(col(v), path, "variant")
    return got.isNotNull() & ~F.is_variant_null(got)


def jdecimal(v: Column | str, path: str) -> Column:
    """Numeric JSON value as decimal(18,6); null when absent, null or not numeric."""
    return F.try_variant_get(col(v), path, "decimal(18,6)")


# --- durations -----------------------------------------------------------------

def iso_duration_seconds(text: Column | str) -> Column:
    """Seconds of an ISO-8601 duration; null when the text is not a valid one.

    Years count 365.25 days and months 30 days."""
    t = col(text)
    valid = t.rlike(ISO_DURATION)

    def part(i: int) -> Column:
        raw = F.regexp_extract(t, ISO_DURATION, i)
        return F.coalesce(F.when(raw != "", raw.cast("double")), F.lit(0.0))

    days = part(1) * 365.25 + part(2) * 30 + part(3) * 7 + part(4)
    seconds = days * 86400 + part(5) * 3600 + part(6) * 60 + part(7)
    return F.when(valid, seconds)


def iso_duration_minutes(text: Column | str) -> Column:
    return iso_duration_seconds(text) / 60.0


# --- rounding and ratios -------------------------------------------------------

def round_half_up(c: Column | str, scale: int) -> Column:
    """Round to `scale` decimals, halves away from zero, on the decimal value."""
    return F.round(col(c).cast("decimal(38,12)"), scale).cast("double")


def pct(numerator: Column | str, denominator: Column | str, scale: int = 2,
        default: float | None = 0.0) -> Column:
    """numerator / denominator * 100 rounded half up; `default` unless denominator > 0."""
    n = col(numerator).cast("decimal(20,0)")
    d = col(denominator).cast("decimal(20,0)")
    value = F.round(n * 100 / d, scale).cast("double")
    out = F.when(col(denominator) > 0, value)
    return out.otherwise(F.lit(default)) if default is not None else out


# --- fingerprints --------------------------------------------------------------

def fingerprint(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '|', null parts as ''."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]), 256)


def fingerprint_strict(*parts: Column) -> Column:
    """As `fingerprint` but null as soon as one part is null."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p)
    return F.sha2(F.concat(*pieces), 256)


def uuid_of(fp: Column | str) -> Column:
    """An id in the form of a UUID from a fingerprint; reruns give the same id."""
    return F.regexp_replace(F.substring(col(fp), 1, 32), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


# --- small parsers -------------------------------------------------------------

def text_bool(text: Column | str) -> Column:
    """'true'/'false' in any case to boolean, anything else to null."""
    t = F.lower(col(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def whole_number(text: Column | str) -> Column:
    """Integer text (optional sign, digits only) to int, else null."""
    t = col(text)
    return F.when(t.rlike(r"^[+-]?\d+\z"), t.try_cast("int"))


def number(text: Column | str) -> Column:
    """Finite number text to double, else null. A cast alone would also take type
    suffixes such as '12d', 'NaN' and 'Infinity'."""
    t = col(text)
    return F.when(t.rlike(r"[0-9.]\s*\z"), t.try_cast("double"))


# --- JSON bodies ---------------------------------------------------------------

def json_body(body: Column | str) -> Column:
    """The JSON value that makes up the whole of `body`, as VARIANT, else null.

    The parser stops after the first value, so text behind it would be ignored.
    Inside brackets such text is an error or a second element; only text that
    begins with a closing bracket slips through, and is an error as the value
    of a key."""
    b = col(body)
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))), "$", "array<variant>")
    closed = F.when(b.contains("]"), F.try_parse_json(F.concat(F.lit('{"b":'), b, F.lit("}"))).isNotNull())
    return F.when((F.size(elements) == 1) & F.coalesce(closed, F.lit(True)), F.get(elements, F.lit(0)))


def accept_repeated_keys(df: DataFrame) -> None:
    """JSON objects may repeat a key, the last value counts; set before parsing."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def date_key(d: Column | str) -> Column:
    """yyyymmdd integer key of a date."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def date_id_ok(v: Column | str) -> Column:
    """Date key rule: 8 digits, year 1900-2099, month 1-12, day 1-31 (the
    calendar itself is not checked, so 20250231 passes)."""
    x = col(v)
    year = F.floor(x / 10000)
    month = F.pmod(F.floor(x / 100), 100)
    day = F.pmod(x, 100)
    return ((x >= 10000000) & (x <= 99999999) & year.between(1900, 2099)
            & month.between(1, 12) & day.between(1, 31))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in minutes, fractional, negative when end is earlier."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / 60_000_000.0
