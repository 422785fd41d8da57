"""Revisit records get the content of the right earlier response; all records are made up."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridegrid.llm.warc_revisits import canonical_url, resolve_revisits


def test_canonical_url(spark):
    urls = ["HTTP://www.A.org:80/x/?b=2&utm_source=m&a=1#top", "https://a.org/x?a=1&b=2", "a.org", "https://A.org/", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["a.org/x?a=1&b=2", "a.org/x?a=1&b=2", "a.org", "a.org", None]


def test_revisits(spark):
    at = lambda hours: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
    rows = [
        (1, "http://a.org/", at(0), "response", {"ETag": "1", "Content-Length": "3"}, "old"),
        (2, "http://a.org/", at(5), "response", {"ETag": "2", "Content-Length": "3", "Age": "0"}, "new"),
        (3, "https://www.a.org", at(1), "revisit", {"etag": 'W/1', "Content-Length": "0", "Date": "d"}, None),
        (4, "http://a.org", at(5.1), "revisit", {"etag": "2", "age": "9"}, None),
        (5, "http://a.org", at(900), "revisit", {"etag": "1"}, None),
        (6, "http://a.org", at(5), "revisit", {"etag": "1"}, None),
        (7, "http://b.org", at(5), "revisit", {}, None),
        (8, "http://a.org", at(6), "revisit", None, None),
        (9, None, None, "revisit", {"etag": "1"}, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, content string")
    got = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.response_id, r.content) for k, r in got.items()} == {
        3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", 2, None), 6: ("resolved", 1, "old"),
        7: ("missing", None, None), 8: ("unchecked", 2, None), 9: ("missing", None, None),
    }
    assert got[3].headers == {"etag": "1", "content-length": "3", "date": "d"}
    assert got[4].headers == {"etag": "2", "content-length": "3", "age": "9"}
