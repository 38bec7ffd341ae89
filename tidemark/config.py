"""Source and change-feed configuration.

A :class:`CdcSpec` says how a change feed maps onto a keyed table: which columns form the key, which
column orders changes, which operation code deletes, and whether NULLs in an update leave the stored
value alone. A :class:`SourceConfig` says where a source's files land and in which format.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tag written into ``_source_system`` for rows replicated from the customer database.
SOURCE_SYSTEM = "aurora_mysql_dms"
# Tag written into ``_load_type`` for rows of the one-time export.
FULL_LOAD = "full_load"
# Operation codes of the replicator: insert, update, delete.
OP_INSERT, OP_UPDATE, OP_DELETE = "I", "U", "D"


@dataclass(frozen=True)
class CdcSpec:
    """How to fold a change feed into a current-state table."""

    keys: tuple[str, ...]
    sequence: str = "updated_at"
    tiebreak: str | None = "change_seq"
    operation: str | None = "Op"
    delete_code: str | None = OP_DELETE
    ignore_null_updates: bool = True
    exclude: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple(self.keys))
        object.__setattr__(self, "exclude", tuple(self.exclude))

    def is_delete(self) -> Column:
        """TRUE only when the operation column equals the delete code; NULL or other codes give FALSE."""
        if self.operation is None or self.delete_code is None:
            return F.lit(False)
        return F.coalesce(F.col(self.operation).eqNullSafe(F.lit(self.delete_code)), F.lit(False))

    def delete_expression(self) -> str:
        """The delete condition as SQL text, for display and for SQL-side use."""
        return f"`{self.operation}` = '{self.delete_code}'"

    def feed_columns(self) -> tuple[str, ...]:
        """Columns of the change feed that are metadata rather than payload of the target table."""
        meta = [c for c in (self.operation, self.tiebreak) if c]
        return tuple(meta) + self.exclude


# The customer table replicated from the source database.
CUSTOMER_SPEC = CdcSpec(
    keys=("customer_id",),
    exclude=("commit_ts", "file_name", "_ingested_at", "_source_system", "_load_type", "_source_file"),
)
# Customer addresses, keyed by customer and address number.
ADDRESS_SPEC = CdcSpec(
    keys=("customer_id", "address_no"),
    exclude=("commit_ts", "file_name", "_ingested_at", "_source_system", "_load_type", "_source_file"),
)


@dataclass(frozen=True)
class SourceConfig:
    """Where a source's files land, their format and reader options."""

    path: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    source_system: str = SOURCE_SYSTEM
    schema_location: str | None = None
    max_files_per_trigger: int | None = None
    schema: T.StructType | None = None
    file_column: str | None = "file_name"

    def reader_options(self) -> dict[str, str]:
        defaults = {
            # NULL is written as \N and an empty string as "", so the two stay distinct.
            "csv": {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\\N",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
            "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        }.get(self.format, {})
        return {**defaults, **self.options}
