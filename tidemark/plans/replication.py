"""Replicating the tables of many source systems from one mixed change log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import replicate
from tidemark.session import Tables, scratch_dir
from tidemark.sources.keyed_store import KeyedStore

log = logging.getLogger(__name__)


class TableReplication:
    """Keep a current-state table of every configured source table up to date across runs.

    A run may bring any changes, late or repeated ones too. ``root`` holds ``state/`` (what is known of
    each row, field by field), ``skipped/`` (how many changes each run could not apply, by table and
    reason) and ``tables/run=<n>/source_table=<name>/``, one current-state table per source table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.state = KeyedStore(spark, f"{self.root}/state", replicate.ROW)

    def run(self, changes: DataFrame, tables: DataFrame) -> DataFrame:
        """Apply ``changes`` and return the current rows of all tables that ``tables`` lists as enabled."""
        read = replicate.read_changes(changes, tables)

        def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
            return new if stored is None else replicate.merged_states(stored.unionByName(new))

        version = self.state.update(replicate.field_states(read), merge)
        read.where("skipped IS NOT NULL").groupBy("source_table", F.col("skipped").alias("reason")) \
            .agg(F.count("*").alias("changes")).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/skipped/run={version:06d}")
        for row in self.skipped(version).groupBy("reason").agg(F.sum("changes").alias("n")).collect():
            log.warning("skipped %d changes: %s", row.n, row.reason)
        stored = self.state.read()
        if stored is not None:
            live = replicate.current_rows(stored.join(tables.where("enabled").select("source_table"), "source_table", "left_semi"))
            live.hint("rebalance", "source_table").write.mode("overwrite").partitionBy("source_table") \
                .parquet(f"{self.root}/tables/run={version:06d}")
        return self.current(version)

    def skipped(self, version: int) -> DataFrame:
        """Number of changes that a run could not apply: ``source_table``, ``reason``, ``changes``."""
        return self.spark.read.parquet(f"{self.root}/skipped/run={version:06d}")

    def current(self, version: int | None = None) -> DataFrame:
        """Current rows of all tables after a run; one table's files are found by the filter on its name."""
        version = self.state.versions()[-1] if version is None else version
        schema = "row_key array<string>, current_row string, source_table string"
        if self.state.read(version) is None:
            return self.spark.createDataFrame([], schema).select(*replicate.ROW, "current_row")
        return self.spark.read.schema(schema).parquet(f"{self.root}/tables/run={version:06d}").select(*replicate.ROW, "current_row")


def source_tables_replicate(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current rows of every enabled source table, from the whole change log."""
    tables = Tables(spark, tables_dir)
    job = TableReplication(spark, work_dir or scratch_dir(spark, "replication"))
    return job.run(tables("source_changes"), tables("source_tables"))
