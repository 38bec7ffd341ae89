"""Infer a stream's schema once, keep it beside the checkpoint, and re-infer after it is cleared.

Spark's file streams need a schema up front. The store holds one schema version per folder
(``<location>/v=<n>``, the JSON text of a ``StructType`` in a one-row Parquet file); the newest version is used. Clearing the store
means starting a new location (or a new version with :meth:`SchemaStore.reset`), after which the
next run infers again from the files present then.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidemark.sources.sinks import list_dirs


class SchemaStore:
    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def versions(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_dirs(self.spark, self.location))

    def load(self) -> T.StructType | None:
        versions = self.versions()
        if not versions:
            return None
        row = self.spark.read.parquet(f"{self.location}/v={versions[-1]:06d}").first()
        if row is None or row.schema_json is None:
            return None
        return T.StructType.fromJson(json.loads(row.schema_json))

    def save(self, schema: T.StructType | None) -> int:
        versions = self.versions()
        nxt = 0 if not versions else versions[-1] + 1
        payload = None if schema is None else schema.json()
        (self.spark.createDataFrame([(payload,)], "schema_json string").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.location}/v={nxt:06d}"))
        return nxt

    def reset(self) -> int:
        """Clear the stored schema: the next :meth:`get_or_infer` infers again."""
        return self.save(None)

    def get_or_infer(self, infer: Callable[[], T.StructType]) -> tuple[T.StructType, bool]:
        """The stored schema, or a freshly inferred one that is stored; the flag says which."""
        stored = self.load()
        if stored is not None:
            return stored, False
        schema = infer()
        self.save(schema)
        return schema, True
