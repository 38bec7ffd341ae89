"""Bronze landing of replicated customer data: audit columns on the export and the change files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import FULL_LOAD, SOURCE_SYSTEM


def with_audit(df: DataFrame, source_system: str | None = SOURCE_SYSTEM, load_type: str | None = None,
               source_file: Column | None = None, ingested_at: Column | None = None,
               drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_ingested_at`` and, when given, ``_source_file``, ``_source_system`` and ``_load_type``."""
    out = df.drop(*drop).withColumn("_ingested_at", F.current_timestamp() if ingested_at is None else ingested_at)
    if source_file is not None:
        out = out.withColumn("_source_file", source_file)
    if source_system is not None:
        out = out.withColumn("_source_system", F.lit(source_system))
    if load_type is not None:
        out = out.withColumn("_load_type", F.lit(load_type))
    return out


def export_bronze(export: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Bronze rows of the one-time export: every row kept, file column dropped, audit columns added."""
    return with_audit(export, load_type=FULL_LOAD, drop=(file_column,))


def feed_bronze(feed: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Bronze rows of change files: every row kept, file column dropped, audit columns added."""
    return with_audit(feed, drop=(file_column,))
