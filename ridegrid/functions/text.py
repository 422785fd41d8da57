"""Text cleanup expressions: missing-value tokens, codes and Y/N flags."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that CSV readers of the pandas family treat as missing by default.
MISSING_TEXT_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def missing_text_to_null(c: Column, tokens=MISSING_TEXT_TOKENS) -> Column:
    """NULL where the text is exactly one of ``tokens``, else the text unchanged."""
    return F.when(~c.isin(list(tokens)), c)


def normalize_code(c: Column) -> Column:
    """Trim surrounding white space and upper-case, e.g. for base numbers."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def is_yes(c: Column) -> Column:
    """True only for a flag that reads Y after trimming and upper-casing; NULL counts as no."""
    return F.coalesce(normalize_code(c) == F.lit("Y"), F.lit(False))
