"""Column expressions for names, numbers and tokens used across the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key columns of the long count table.
CELL_KEY = ["dataset_id", "sample_id", "cell_index"]
GENE_KEY = ["dataset_id", "gene_index"]
ENTRY_KEY = ["dataset_id", "sample_id", "layer", "gene_index", "cell_index"]

# Tolerances of the integer test on stored values: |trunc(v) - v| <= ATOL + RTOL * |v|.
INTEGRAL_ATOL = 1e-8
INTEGRAL_RTOL = 1e-5


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(v: str | Column) -> Column:
    """True for numbers that are neither NaN nor infinite (never null for non-null input)."""
    v = col(v)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def is_integral(v: str | Column) -> Column:
    """Integer test with a relative tolerance; meant for finite values only."""
    v = col(v)
    return F.abs(v % F.lit(1.0)) <= F.lit(INTEGRAL_ATOL) + F.lit(INTEGRAL_RTOL) * F.abs(v)


def feature_name(symbol: str | Column = "symbol", feature_id: str | Column = "feature_id") -> Column:
    """A feature line's display name: its symbol, or its id when the symbol is null or empty."""
    s = col(symbol)
    return F.when(s.isNull() | (s == F.lit("")), col(feature_id)).otherwise(s)


def cell_id(sample: str | Column = "sample_id", barcode: str | Column = "barcode") -> Column:
    """Cell name once a study's samples are merged: ``<sample>__<barcode>``."""
    return F.concat(col(sample), F.lit("__"), col(barcode))


def count_of(v: str | Column) -> Column:
    """Round a finite stored value to an integer count; null for others, which a filter pushed below their removal may still see."""
    return F.round(col(v)).try_cast("bigint")


def parse_count(text: str | Column) -> Column:
    """Parse a count written with optional thousands separators; null unless all digits."""
    t = F.trim(F.regexp_replace(col(text), ",", ""))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def truthy(text: str | Column) -> Column:
    """Spreadsheet boolean: yes/true/1 and no/false/0 in any case; anything else is null."""
    t = F.lower(F.trim(col(text)))
    return (
        F.when(t.isin("true", "t", "yes", "y", "1"), F.lit(True))
        .when(t.isin("false", "f", "no", "n", "0"), F.lit(False))
    )


def split_tokens(arr: str | Column, pattern: str) -> Column:
    """Split every element of a string array by a regex, trim the parts and drop empty ones.

    Keeps element order; a null array stays null.
    """
    parts = F.flatten(F.transform(col(arr), lambda e: F.split(F.coalesce(e, F.lit("")), pattern)))
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != F.lit(""))


def lower_all(arr: str | Column) -> Column:
    return F.transform(col(arr), lambda e: F.lower(e))
