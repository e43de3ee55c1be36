"""Resolution of not-modified revisits in a web archive.

A crawler that asks for a page again and hears "not modified" stores a revisit
record without a body. `resolve` finds the page behind it: the latest earlier
full response for the same canonical URL. It then compares the validators and
merges the headers that a not-modified response may update.

The as-of join sorts captures by URL and time into ranges of about equal size,
so a URL with most of the captures is spread over many tasks. Within a range, a
running maximum finds the latest response; a URL that spans several ranges also
looks at the last response of the ranges before, at most one row per range.
Only ids and times are sorted. Headers are joined to the pairs that were found.

Outcomes: `resolved`; `unchecked` if the revisit has no validator that the
response also has; `changed` if a validator differs; `missing` if there is no
earlier response, or the revisit has no URL or time. Captures at the very same
time are not earlier; of several responses at one time the largest id counts.
Null headers are empty. Repeated rows are resolved each. Other columns are not
looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.llm.shared import stage

#: Header fields that describe the connection or the stored body; a not-modified response leaves them alone.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
                "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, user, `www.`, default port and fragment; parameters in order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r"\.?(:80|:443|:)?$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.array_remove(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), "")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path),
                    F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _header_list(headers: Column) -> Column:
    """Entries with lower-case names; of equal names the last stays."""
    entries = F.transform(F.coalesce(F.map_entries(headers), F.array()), lambda e: F.struct(
        F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.transform(F.array(entries), lambda own: F.filter(own, lambda e, i: ~F.exists(
        F.slice(own, i + 2, F.size(own)), lambda later: later["key"] == e["key"])))[0]


def _value(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda e: e["key"] == name), F.lit(0))["value"]


def latest_responses(captures: DataFrame) -> DataFrame:
    """(record_id, source_id) for revisits with an earlier response; needs key, time, record_id and full."""
    ordered = stage(captures.repartitionByRange("key", "time").sortWithinPartitions("key", "time")
                    .withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(F.col("full"), F.struct("time", "record_id"))
    earlier = Window.partitionBy("part", "key").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ordered.groupBy("key", "part").agg(F.max(response).alias("_last"))
               .select("key", "part", F.max("_last").over(before).alias("_carried"))
               .where("_carried is not null"))
    near = ordered.withColumn("_near", F.max(response).over(earlier)).where(~F.col("full"))
    return (near.join(carried, ["key", "part"], "left")
            .select("record_id", F.coalesce("_near", "_carried")["record_id"].alias("source_id"))
            .where("source_id is not null"))


def resolve(records: DataFrame) -> DataFrame:
    """(record_id, url_key, source_id, outcome, headers) for each revisit.

    `records` has record_id, url, captured_at, status and headers (a map); status
    200 marks full responses and 304 revisits. Only repeated rows share a record id.
    """
    known = records.select("record_id", canonical_url(F.col("url")).alias("key"),
                           F.unix_micros("captured_at").alias("time"), "status",
                           _header_list(F.col("headers")).alias("fields"))
    pairs = latest_responses(known.where("status in (200, 304) and key is not null and time is not null")
                             .select("key", "time", "record_id", (F.col("status") == 200).alias("full"))
                             ).dropDuplicates(["record_id"])
    stored = known.where("status = 200").select(F.col("record_id").alias("source_id"),
                                                F.col("fields").alias("stored")).dropDuplicates(["source_id"])
    found = (known.where("status = 304").join(pairs, "record_id", "left").join(stored, "source_id", "left"))
    tag = [F.regexp_replace(_value(F.col(side), "etag"), r"^W/", "") for side in ("fields", "stored")]
    date = [_value(F.col(side), "last-modified") for side in ("fields", "stored")]
    same = F.coalesce(tag[0] == tag[1], date[0] == date[1])
    outcome = (F.when(F.col("stored").isNull(), "missing").when(same, "resolved")
               .when(~same, "changed").otherwise("unchecked"))
    updates = F.filter("fields", lambda e: ~e["key"].isin(*KEPT_HEADERS))
    merged = F.concat(F.filter("stored", lambda e: ~F.exists(updates, lambda new: new["key"] == e["key"])), updates)
    return (found.withColumn("outcome", outcome)
            .select("record_id", F.col("key").alias("url_key"), "source_id", "outcome",
                    F.when(F.col("outcome").isin("resolved", "unchecked"), F.map_from_entries(merged))
                    .alias("headers")))
