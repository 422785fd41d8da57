"""Declared schemas of the trip records and the zone lookup.

Streaming sources and monthly landing files are read with these schemas
instead of inferring them file by file.
"""
from __future__ import annotations

from pyspark.sql import types as T

TRIP_FIELDS = (
    ("hvfhs_license_num", T.StringType()),
    ("dispatching_base_num", T.StringType()),
    ("originating_base_num", T.StringType()),
    ("request_datetime", T.TimestampNTZType()),
    ("on_scene_datetime", T.TimestampNTZType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("trip_miles", T.DoubleType()),
    ("trip_time", T.LongType()),
    ("base_passenger_fare", T.DoubleType()),
    ("tolls", T.DoubleType()),
    ("bcf", T.DoubleType()),
    ("sales_tax", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("tips", T.DoubleType()),
    ("driver_pay", T.DoubleType()),
    ("shared_request_flag", T.StringType()),
    ("shared_match_flag", T.StringType()),
    ("access_a_ride_flag", T.StringType()),
    ("wav_request_flag", T.StringType()),
    ("wav_match_flag", T.StringType()),
)

TRIP_COLUMNS = tuple(name for name, _ in TRIP_FIELDS)

# Landing files carry the trip columns; the delivery month comes from the file name.
LANDING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

TRIP_SCHEMA = T.StructType(LANDING_SCHEMA.fields + [T.StructField("source_month", T.StringType(), True)])

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)
