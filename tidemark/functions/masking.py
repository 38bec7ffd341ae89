"""Masking expressions for personal data: hash, redact, partial and nullify."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

METHODS = ("hash", "redact", "partial", "nullify")


def mask(c: Column, method: str, keep_chars: int | None = None,
         data_type: T.DataType = T.StringType()) -> Column:
    """Masked form of ``c``; NULL stays NULL under every method.

    * ``hash``: lower-case hexadecimal SHA-256 of the value's UTF-8 bytes.
    * ``redact``: every character (code point) replaced by ``*``.
    * ``partial``: all but the last ``keep_chars`` characters replaced by ``*``; values of at most
      ``keep_chars`` characters unchanged.
    * ``nullify``: a NULL of the column's type.
    """
    if method == "nullify":
        return F.lit(None).cast(data_type)
    s = c.cast("string")
    n = F.char_length(s)
    if method == "hash":
        return F.sha2(s, 256)
    if method == "redact":
        return F.when(s.isNotNull(), F.repeat(F.lit("*"), n))
    if method == "partial":
        k = int(keep_chars or 0)
        if k <= 0:
            return F.when(s.isNotNull(), F.repeat(F.lit("*"), n))
        return (F.when(n <= k, s)
                .otherwise(F.concat(F.repeat(F.lit("*"), n - k), F.substring(s, -k, k))))
    raise ValueError(f"unknown masking method {method!r}")
