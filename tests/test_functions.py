"""Column functions on small hand-made rows, odd values included."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridegrid.functions import (
    MISSING_TEXT_TOKENS,
    is_yes,
    missing_text_to_null,
    month_index,
    month_label,
    month_label_from_index,
    normalize_code,
    rejection_reason,
    valid_trip,
)


def test_validity_and_first_broken_rule(spark):
    rows = [
        (1, 2, 5.0), (None, None, None), (1, None, -1.0), (1, 2, None), (1, 2, float("nan")),
        (1, 2, 0.0), (1, 2, -0.01), (1, 2, float("inf")),
    ]
    df = spark.createDataFrame(rows, "PULocationID long, DOLocationID long, base_passenger_fare double")
    got = [(r.v, r.reason) for r in df.select(valid_trip().alias("v"), rejection_reason().alias("reason")).collect()]
    assert got == [
        (True, None), (False, "missing_pickup"), (False, "missing_dropoff"), (False, "missing_fare"),
        (False, "missing_fare"), (False, "nonpositive_fare"), (False, "nonpositive_fare"), (True, None),
    ]


def test_text_helpers(spark):
    df = spark.createDataFrame([(" b07131 ",), ("N/A",), ("",), ("y",), (" Y",), ("n",), (None,), ("NA ",)], "s string")
    got = df.select(
        normalize_code(F.col("s")).alias("code"), missing_text_to_null(F.col("s")).alias("m"), is_yes(F.col("s")).alias("y")
    ).collect()
    assert [r.code for r in got] == ["B07131", "N/A", "", "Y", "Y", "N", None, "NA"]
    assert [r.m for r in got] == [" b07131 ", None, None, "y", " Y", "n", None, "NA "]
    assert [r.y for r in got] == [False, False, False, True, True, False, False, False]
    assert "N/A" in MISSING_TEXT_TOKENS and "" in MISSING_TEXT_TOKENS


def test_month_labels_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(dt.datetime(2021, 3, 14, 2, 30),), (dt.datetime(2021, 1, 31, 23, 59, 59),), (dt.datetime(2020, 12, 1),)],
            "t timestamp_ntz",
        )
        got = df.select(
            month_label(F.col("t")).alias("m"), month_label_from_index(month_index(month_label(F.col("t"))) - 1).alias("prev")
        ).collect()
        assert [(r.m, r.prev) for r in got] == [("2021-03", "2021-02"), ("2021-01", "2020-12"), ("2020-12", "2020-11")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
