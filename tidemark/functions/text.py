"""Text normalization: placeholder detection, white space and Unicode width/form.

Spark has no Unicode normalization function, so NFKC runs as an Arrow-batched pandas UDF; the
rest are built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Placeholders that mean "no value" once white space is trimmed and case folded.
NULL_TOKENS = ("", "n/a", "-", "none", "null")
# White space trimmed before comparing with the placeholders: space, full-width space, tab, CR, LF.
PLACEHOLDER_SPACE = " 　\t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nfkc_strip(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip())


def _nfkc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


nfkc_strip_udf = pandas_udf(_nfkc_strip, T.StringType())
nfkc_udf = pandas_udf(_nfkc, T.StringType())


def nfkc(c: Column | str, strip: bool = True) -> Column:
    """Unicode NFKC form of a string column, stripped of white space at both ends by default."""
    return (nfkc_strip_udf if strip else nfkc_udf)(_col(c))


def strip_chars(c: Column | str, chars: str = PLACEHOLDER_SPACE) -> Column:
    return F.trim(_col(c), F.lit(chars))


def is_placeholder(c: Column | str) -> Column:
    """TRUE when the value, trimmed and lower-cased, is empty or a placeholder such as 'N/A'."""
    return F.lower(strip_chars(c)).isin(*NULL_TOKENS)


def null_placeholders(c: Column | str) -> Column:
    """NULL for placeholder values; every other value unchanged (not trimmed)."""
    c = _col(c)
    return F.when(is_placeholder(c), F.lit(None).cast("string")).otherwise(c)


def normalized_email_key(c: Column | str) -> Column:
    """Matching key of an email: NFKC, trimmed, lower-cased, kept only if it is a plain address."""
    key = F.lower(nfkc(c))
    return F.when(key.rlike(r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"), key)


def normalized_phone_key(c: Column | str) -> Column:
    """Matching key of a phone number: NFKC, trimmed, '+81' as '0', digits only, 10 or 11 of them."""
    v = nfkc(c)
    v = F.regexp_replace(v, r"^\+81", "0")
    digits = F.regexp_replace(v, r"[^0-9]", "")
    return F.when(F.length(digits).isin(10, 11), digits)


def postal_code(c: Column | str) -> Column:
    """Postal code as 'NNN-NNNN' from NFKC text with an optional leading '〒'; NULL otherwise."""
    v = F.regexp_replace(nfkc(c), r"^〒", "")
    return (F.when(v.rlike(r"^[0-9]{7}\z"), F.concat(F.substring(v, 1, 3), F.lit("-"), F.substring(v, 4, 4)))
            .when(v.rlike(r"^[0-9]{3}-[0-9]{4}\z"), v))
