"""Silver-layer cleansing: declared types, placeholder NULLs and defaults, Unicode width and form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import nfkc, null_placeholders, postal_code

# Accepted text forms of a date and the pattern that parses each.
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)


def parse_date(c: Column | str) -> Column:
    """A real Gregorian date from trimmed text in one of :data:`DATE_FORMS`; NULL otherwise."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    out = None
    for pattern, fmt in DATE_FORMS:
        parsed = F.when(t.rlike(pattern), F.try_to_date(t, fmt))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def cast_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each text column by a DATE, keeping the raw text and an invalid flag beside it."""
    out = df
    for c in columns:
        parsed = parse_date(c)
        out = (out.withColumn(f"{c}_raw", F.col(c))
               .withColumn(c, parsed)
               .withColumn(f"{c}_invalid", F.col(f"{c}_raw").isNotNull() & (F.trim(f"{c}_raw") != "")
                           & F.col(c).isNull()))
    return out


def clean_nulls(df: DataFrame, columns: Sequence[str], defaults: Mapping[str, Column] = {}) -> DataFrame:
    """Turn placeholders into NULL in ``columns``, then fill ``defaults`` for NULLs."""
    out = df
    for c in columns:
        out = out.withColumn(c, null_placeholders(c))
    for c, value in defaults.items():
        out = out.withColumn(c, F.coalesce(F.col(c), value))
    return out


def empty_list(element: str = "string") -> Column:
    return F.array().cast(f"array<{element}>")


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NFKC form of ``columns``, stripped of white space at both ends."""
    out = df
    for c in columns:
        out = out.withColumn(c, nfkc(c))
    return out


def standardize_address(df: DataFrame) -> DataFrame:
    """Address text in NFKC form and postal codes as 'NNN-NNNN' (NULL when not a postal code)."""
    out = normalize_text(df, ["prefecture", "city", "line1", "line2"])
    return out.withColumn("postal_code", postal_code("postal_code"))
