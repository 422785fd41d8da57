"""Month labels (``YYYY-MM``) and month arithmetic on them."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """``YYYY-MM`` of a wall-clock timestamp, from its date fields, so the session time zone
    never shifts a trip into another month."""
    d = F.to_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def month_index(label: Column) -> Column:
    """Months since year 0 of a ``YYYY-MM`` label, for differences between months."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1


def earliest_month(column: str) -> Column:
    """Aggregate: the earliest ``YYYY-MM`` label of a column, as an integer minimum, which Spark can hash."""
    return month_label_from_index(F.min(month_index(F.col(column)))).alias(column)


def month_label_from_index(idx: Column) -> Column:
    """Inverse of :func:`month_index`."""
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)
