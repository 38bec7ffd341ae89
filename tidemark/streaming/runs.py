"""Streaming jobs: landing change files and CSV files, and keeping current state from a stream.

Every job writes through ``foreachBatch`` into folders named by micro-batch id, overwriting the
folder of the same id. Spark commits a micro-batch to the checkpoint only after ``foreachBatch``
returns, so a batch that is replayed after a failure rewrites the same folder with the same rows:
the stored tables never lose or repeat a batch. Rule counts are gathered with ``observe`` during the
same write and stored beside the data, one row per batch and rule, so reports sum over batches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import CdcSpec, SourceConfig
from tidemark.operators import quality
from tidemark.operators.cdc import event_rows_as_state, mark_events, visible_rows
from tidemark.session import list_in_few_tasks
from tidemark.sources.change_files import grown_schema, read_change_files
from tidemark.sources.csv_records import csv_records
from tidemark.sources.landing import bound_records
from tidemark.sources.schema_store import SchemaStore
from tidemark.sources.sinks import list_dirs, stream_location
from tidemark.streaming.state_store import StateStore

log = logging.getLogger(__name__)

METRIC_SCHEMA = "batch_id long, rule string, passed long, failed long"
MAX_FILES = 10_000  # whose paths a micro-batch lists at once, unless configured
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _write_metrics(spark: SparkSession, path: str, batch_id: int, rows) -> None:
    (spark.createDataFrame([(batch_id, r, p, f) for r, p, f in rows], METRIC_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/batch={batch_id:09d}"))


def summed_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Per-rule pass and fail counts summed over all stored micro-batches."""
    if not list_dirs(spark, path):
        return spark.createDataFrame([], "rule string, passed long, failed long")
    m = spark.read.parquet(path)
    return m.groupBy("rule").agg(F.sum("passed").cast("long").alias("passed"),
                                 F.sum("failed").cast("long").alias("failed"))


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not list_dirs(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch")


class ChangeFileLanding:
    """Land change files as a bronze streaming table with audit columns and measured rules.

    ``root`` holds ``schema/`` (the stored file schema), ``checkpoint/``, ``bronze/`` and ``metrics/``.
    The file schema is inferred once (or taken from the source configuration) and stored; later runs
    read it from the store, so the stream's columns do not change under it. What later files hold beyond
    it, or in another type, is kept in ``_rescued_data`` (see :mod:`tidemark.sources.change_files`).
    Once the store is cleared, the next run takes new fields in as columns.
    """

    def __init__(self, spark: SparkSession, source: SourceConfig, root: str, rules=None,
                 source_system: str | None = None):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        list_in_few_tasks(spark)  # landed files often lie in a folder each
        self.rules = quality.cdc_rules() if rules is None else rules
        self.source_system = source_system or source.source_system
        self.schema_store = SchemaStore(spark, source.schema_location or f"{self.root}/schema")

    def file_schema(self) -> T.StructType:
        first = self.source.schema is not None and not self.schema_store.versions()
        return self.schema_store.get_or_infer(
            lambda: self.source.schema if first else grown_schema(self.spark, self.source))[0]

    def _stream(self) -> DataFrame:
        """The paths of new files. Their contents are read by the micro-batch, which can see all their columns."""
        folder, location_options = stream_location(self.spark, self.source.path)
        reader = self.spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(**location_options)
        return reader.option("maxFilesPerTrigger", self.source.max_files_per_trigger or MAX_FILES).load(folder).select("path")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch.collect()]
        if not paths:
            return
        stored = self.file_schema()
        rows = read_change_files(self.spark, self.source, paths, stored)
        rows = (rows.drop(*[c for c in (self.source.file_column,) if c in stored.names])
                .withColumn("_ingested_at", F.current_timestamp()).withColumn("_source_system", F.lit(self.source_system)))
        observed, obs = quality.observed(rows, self.rules, name=f"landing_{batch_id}")
        observed.write.mode("overwrite").parquet(f"{self.root}/bronze/batch={batch_id:09d}")
        counts = quality.observation_rows(obs.get, list(self.rules))
        _write_metrics(self.spark, f"{self.root}/metrics", batch_id, counts)
        log.info("landed batch %s: %s rows", batch_id, counts[0][1] + counts[0][2] if counts else 0)

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Start the stream; ``trigger`` is passed to ``DataStreamWriter.trigger`` (default availableNow)."""
        writer = (self._stream().writeStream.foreachBatch(self._write_batch)
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        return _trigger(writer, trigger).start()

    def run_available(self) -> None:
        """Take every file present now, then stop."""
        self.start().awaitTermination()

    def table(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/bronze").drop("batch")

    def rule_report(self) -> DataFrame:
        return summed_metrics(self.spark, f"{self.root}/metrics")


BRONZE_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("_rescued_data", T.StringType()), T.StructField("_source_file", T.StringType()),
    T.StructField("_ingested_at", T.TimestampType()),
])


class CsvLanding:
    """Land CSV files from a stream of whole files into the bronze CSV table.

    ``files`` is a streaming DataFrame with ``file_path, modified_at, size_bytes, content`` (Spark's
    ``binaryFile`` source renamed, or any stream of landed file records). A path is ingested once,
    in its earliest version: each micro-batch keeps the first version per path and drops paths found
    in the ledger of earlier batches. ``root`` holds ``checkpoint/``, ``bronze/``, ``ledger/``,
    ``metrics/`` and ``schema/`` (the inferred column names and types, stored on the first run).
    """

    def __init__(self, spark: SparkSession, root: str, rules=None):
        self.spark, self.root = spark, root.rstrip("/")
        self.rules = quality.bronze_csv_rules() if rules is None else rules
        self.schema_store = SchemaStore(spark, f"{self.root}/schema")

    def ensure_schema(self, files_batch: DataFrame) -> T.StructType:
        """The stored schema; inferred from ``files_batch`` and stored when none is stored yet.

        An inference over no files is not stored, so the first run that sees files decides.
        """
        from tidemark.plans.landing import infer_csv_schema
        stored = self.schema_store.load()
        if stored is not None:
            return stored
        schema = infer_csv_schema(files_batch)
        if schema.fields:
            self.schema_store.save(schema)
        return schema

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("file_path").agg(F.min("modified_at").alias("modified_at"))
        files = batch.join(first, ["file_path", "modified_at"], "left_semi")
        earlier = [d for d in list_dirs(self.spark, f"{self.root}/ledger") if d < f"batch={batch_id:09d}"]
        if earlier:
            seen = self.spark.read.parquet(*[f"{self.root}/ledger/{d}" for d in earlier]).select("file_path")
            files = files.join(seen, "file_path", "left_anti")
        bronze = bound_records(csv_records(files)).select(
            "id", "text", "_rescued_data", "_source_file", F.current_timestamp().alias("_ingested_at"))
        observed, obs = quality.observed(bronze, self.rules, name=f"csv_{batch_id}")
        observed.write.mode("overwrite").parquet(f"{self.root}/bronze/batch={batch_id:09d}")
        files.select("file_path", "modified_at", "size_bytes").write.mode("overwrite").parquet(
            f"{self.root}/ledger/batch={batch_id:09d}")
        _write_metrics(self.spark, f"{self.root}/metrics", batch_id,
                       quality.observation_rows(obs.get, list(self.rules)))

    def start(self, files: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = (files.select("file_path", "modified_at", "size_bytes", "content").writeStream
                  .foreachBatch(self._write_batch).option("checkpointLocation", f"{self.root}/checkpoint"))
        return _trigger(writer, trigger).start()

    def run_available(self, files: DataFrame) -> dict:
        """One scheduled run: take every file present now, stop, and report what was taken."""
        before = set(list_dirs(self.spark, f"{self.root}/ledger"))
        self.start(files).awaitTermination()
        new = [d for d in list_dirs(self.spark, f"{self.root}/ledger") if d not in before]
        if not new:
            log.info("CSV landing run found no new files")
            return {"batches": 0, "files": 0, "rows": 0}
        n_files = self.spark.read.parquet(*[f"{self.root}/ledger/{d}" for d in new]).count()
        n_rows = self.spark.read.parquet(*[f"{self.root}/bronze/{d}" for d in new]).count()
        log.info("CSV landing run took %d files and %d records in %d micro-batches", n_files, n_rows, len(new))
        return {"batches": len(new), "files": n_files, "rows": n_rows}

    def table(self) -> DataFrame:
        return _read_batches(self.spark, f"{self.root}/bronze", BRONZE_CSV_SCHEMA)

    def rule_report(self) -> DataFrame:
        return summed_metrics(self.spark, f"{self.root}/metrics")


class CurrentStateStream:
    """Maintain a current-state table from a change-feed stream.

    Each micro-batch adds its changes to the stored per-key state, which is merged when it is read and once
    in a number of batches. Batch boundaries, replays, late events and restarts do not change the result.
    """

    def __init__(self, spark: SparkSession, root: str, spec: CdcSpec, payload: list[str]):
        self.spark, self.root, self.spec, self.payload = spark, root.rstrip("/"), spec, payload
        self.store = StateStore(spark, f"{self.root}/state", spec)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.select(*self.spec.keys, *[c for c in (self.spec.operation, self.spec.tiebreak) if c], *self.payload)
        self.store.merge(event_rows_as_state(mark_events(events, self.spec), self.spec, self.payload), f"batch-{batch_id}")

    def start(self, feed: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = (feed.writeStream.foreachBatch(self._write_batch)
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        return _trigger(writer, trigger).start()

    def current(self) -> DataFrame | None:
        """Live rows; None before the first change."""
        state = self.store.state()
        return None if state is None else visible_rows(state, self.spec, self.payload)

    def write_current(self, path: str | None = None) -> DataFrame:
        path = path or f"{self.root}/current"
        self.current().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
