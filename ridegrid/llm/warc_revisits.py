"""Give not-modified captures the content of the response they refer to.

A crawler that is told "not modified" stores a revisit record without content.
The content is that of the latest earlier full response for the same canonical
URL, provided that the validators (ETag, else Last-Modified) agree.  As a cache
would, the result takes the new record's headers over the old ones, except those
that describe the stored content.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Headers of a not-modified answer that never replace stored ones: they describe
# the content or the connection.
KEPT_HEADERS = (
    "content-encoding content-length content-md5 content-range content-type etag "
    "connection keep-alive proxy-authenticate proxy-connection te trailer transfer-encoding upgrade"
).split()
# Captures of one URL are searched in spans of this many seconds, so a URL that
# holds a large share of all captures is spread over many tasks.
SPAN_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Host and path of a URL without scheme, ``www.``, default port, fragment, final slash or tracking parameters; other parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    given = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))
    query = F.array_join(F.array_sort(given), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of repeated names the last counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(pairs, lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda later: later["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the revisits among WARC records.

    ``records``: ``record_id, url, captured_at, kind`` ('response' or
    'revisit'), ``headers`` (a map) and ``content``.  Returns one row for each
    revisit: ``record_id, url_key, outcome, response_id, headers, content``.
    ``outcome`` is 'resolved', 'changed' (validators disagree), 'unchecked' (no
    validator to compare) or 'missing' (no earlier response); only resolved rows
    have content.  Of responses at the same time the one with the largest id
    counts; a response at the same time as the revisit is not earlier.  Records
    without URL or time are 'missing'.
    """
    headers = _lower_keys(F.col("headers"))
    slim = records.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "kind", headers.alias("headers"),
        F.floor(F.unix_micros(F.col("captured_at").cast("timestamp")) / (SPAN_SECONDS * 1_000_000)).alias("span"),
    )
    found = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id", F.col("headers").alias("headers")))
    slim = slim.withColumn("response", F.when(F.col("url_key").isNotNull() & F.col("captured_at").isNotNull(), found))
    order = F.struct("response.captured_at", "response.record_id")
    spans = slim.where("response IS NOT NULL").groupBy("url_key", "span").agg(F.max_by("response", order).alias("last"))
    revisits = slim.where("kind = 'revisit'").select("url_key", "span").distinct()
    every = revisits.join(spans, ["url_key", "span"], "full")
    before = F.last("last", ignorenulls=True).over(W.partitionBy("url_key").orderBy("span").rowsBetween(W.unboundedPreceding, -1))
    carried = every.select("url_key", "span", before.alias("carried")).where("carried IS NOT NULL")

    micros = F.unix_micros(F.col("captured_at").cast("timestamp"))
    inside = W.partitionBy("url_key", "span").orderBy(micros).rangeBetween(W.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("response").isNotNull(), F.struct("response.captured_at", "response.record_id"))).over(inside)
    asked = slim.withColumn("latest", latest).where("kind = 'revisit'").drop("response")
    asked = asked.join(carried, ["url_key", "span"], "left")
    asked = asked.withColumn("response_id", F.coalesce("latest.record_id", "carried.record_id")).drop("latest", "carried")

    full = records.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"), headers.alias("stored"), F.col("content")
    )
    joined = asked.join(full, "response_id", "left")
    tag = lambda h: F.regexp_replace(F.element_at(h, "etag"), "^W/", "")
    same = F.coalesce(
        tag(F.col("headers")) == tag(F.col("stored")),
        F.element_at("headers", "last-modified") == F.element_at("stored", "last-modified"),
    )
    outcome = (
        F.when(F.col("response_id").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    )
    fresh = F.map_filter("headers", lambda k, _: ~k.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.map_contains_key(fresh, k)), fresh)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url_key", "outcome", "response_id",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("content")).alias("content"),
    )
