"""Cleaning the zone lookup and attaching it to facts in one or more roles.

The zone lookup is a small dimension (a few hundred rows), so it is joined with
a broadcast hash join -- but only after its size has been checked: a lookup
above ``max_rows`` is joined with a regular shuffle join instead, and adaptive
query execution may still turn that into a broadcast at run time.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.text import MISSING_TEXT_TOKENS, missing_text_to_null

LOCATION_ID = "LocationID"
BOROUGH = "Borough"
ZONE = "Zone"
SERVICE_ZONE = "service_zone"
ZONE_COLUMNS = (LOCATION_ID, BOROUGH, ZONE, SERVICE_ZONE)

# Largest dimension that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 250_000


def checked_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast if it has at most ``max_rows`` rows.

    The check runs ``limit(max_rows + 1).count()``, which stops reading once
    the bound is exceeded, so it is cheap for small and large inputs alike.  It
    runs every time, since the data behind a plan may have grown.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(dim) if small else dim


def normalize_missing_text(zones: DataFrame, columns: Sequence[str], tokens=MISSING_TEXT_TOKENS) -> DataFrame:
    """Replace missing-value tokens such as ``N/A`` with NULL in the text columns."""
    return zones.withColumns({c: missing_text_to_null(F.col(c), tokens) for c in columns})


def clean_zones(
    zones: DataFrame,
    required: Sequence[str] = (LOCATION_ID, BOROUGH, ZONE),
    columns: Sequence[str] = ZONE_COLUMNS,
    na_tokens: Sequence[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Clean zone lookup: rows missing a required column dropped, one row per id.

    For a repeated ``LocationID`` the row with the smallest ``Zone`` is kept,
    then the smallest ``Borough`` and ``service_zone`` (binary string order,
    NULL lowest), so the choice does not depend on file order.  With
    ``na_tokens`` the given texts are first read as missing.
    """
    columns = list(dict.fromkeys([*columns, *[c for c in required if c not in columns]]))
    df = zones.select(*columns)
    text_cols = [c for c in columns if c != LOCATION_ID]
    if na_tokens is not None:
        df = normalize_missing_text(df, text_cols, na_tokens)
    cond: Column = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    df = df.where(cond)
    if not dedupe:
        return df
    order = [ZONE, BOROUGH] + [c for c in text_cols if c not in (ZONE, BOROUGH)]
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("best")
    return df.groupBy(LOCATION_ID).agg(best).select(LOCATION_ID, *[F.col(f"best.{c}").alias(c) for c in text_cols])


def role(dim: DataFrame, key: str, prefix: str, attrs: Sequence[str] = (BOROUGH, ZONE)) -> DataFrame:
    """The lookup in one join role: ``LocationID`` renamed to ``key`` and
    attributes renamed to ``<prefix>_<attr in lower case>``."""
    names = {LOCATION_ID: key}
    names.update({a: f"{prefix}_{a.lower()}" for a in attrs})
    return dim.select(*[F.col(src).alias(dst) for src, dst in names.items()])


def attach(fact: DataFrame, dim_role: DataFrame, key: str, how: str = "left", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a lookup role to ``fact`` on ``key`` with a size-checked broadcast."""
    return fact.join(checked_broadcast(dim_role, max_rows), key, how)
