"""Trip validity rules as Spark column expressions.

A trip is valid when both zone ids are present and the passenger fare is a
present, non-NaN number above zero.  The checks are written with
``isNotNull`` and ``>`` so that Parquet receives them as pushed filters; the
NaN test cannot be pushed and is evaluated right after the scan.  Spark, like
IEEE-754 ordering in SQL engines, treats NaN as larger than every number, so
``fare > 0`` alone would keep NaN fares.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP_ID = "PULocationID"
DROPOFF_ID = "DOLocationID"
FARE = "base_passenger_fare"

# Rejection reasons, in the order they are checked; a row gets the first it breaks.
REJECTION_RULES = ("missing_pickup", "missing_dropoff", "missing_fare", "nonpositive_fare")


def present_number(name: str) -> Column:
    """True when the column holds a number that is neither NULL nor NaN."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c)


def valid_trip(pickup: str = PICKUP_ID, dropoff: str = DROPOFF_ID, fare: str = FARE) -> Column:
    """Both ids present and the fare a present, non-NaN number above zero."""
    return (
        F.col(pickup).isNotNull()
        & F.col(dropoff).isNotNull()
        & F.col(fare).isNotNull()
        & (F.col(fare) > 0)
        & ~F.isnan(F.col(fare))
    )


def rejection_reason(pickup: str = PICKUP_ID, dropoff: str = DROPOFF_ID, fare: str = FARE) -> Column:
    """Name of the first validity rule a row breaks, or NULL for a valid row."""
    f = F.col(fare)
    return (
        F.when(F.col(pickup).isNull(), F.lit("missing_pickup"))
        .when(F.col(dropoff).isNull(), F.lit("missing_dropoff"))
        .when(f.isNull() | F.isnan(f), F.lit("missing_fare"))
        .when(f <= 0, F.lit("nonpositive_fare"))
    )
