"""Keeping a bronze table in step with a folder of CSV files, some of which are rewritten in place."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.csv_records import csv_records
from tidemark.sources.keyed_store import KeyedStore
from tidemark.sources.landing import bound_records
from tidemark.sources.sinks import list_dirs, qualified

log = logging.getLogger(__name__)

VERSION = ["_source_file", "_source_modified_at", "size_bytes"]
SCHEMA = ("id int, text string, _rescued_data string, _source_file string, _source_modified_at timestamp, "
          "_ingested_at timestamp")


class FolderSync:
    """Hold the records of each file's newest version, and nothing of older ones.

    ``root`` holds ``records/`` (the table, in buckets by file) and ``files/run=<n>/`` (the versions that
    run n took in). A run compares the folder's listing with the versions taken in so far, reads only
    files that are new or differ in time or size, and puts their records in the place of the older ones
    in one update. Versions are noted after that update, so a run that was stopped takes the same files
    in again and ends in the same table. Records of a file that leaves the folder stay.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark, self.folder, self.root = spark, folder.rstrip("/"), root.rstrip("/")
        self.records = KeyedStore(spark, f"{self.root}/records", ["_source_file"])

    def _files(self, *paths: str) -> DataFrame:
        start = len(qualified(self.spark, self.folder)) + 2
        return self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths) or self.folder).select(
            "path", F.col("path").substr(F.lit(start), F.char_length("path")).alias("_source_file"),
            F.col("modificationTime").alias("_source_modified_at"), F.col("length").alias("size_bytes"), "content")

    def taken(self) -> DataFrame | None:
        """The newest version of each file taken in so far."""
        if not list_dirs(self.spark, f"{self.root}/files"):
            return None
        newest = F.max_by(F.struct(*VERSION), F.col("run")).alias("version")
        return self.spark.read.parquet(f"{self.root}/files").groupBy("_source_file").agg(newest).select("version.*")

    def run(self) -> int:
        """Take in what is new or rewritten; returns the number of files read."""
        listed, taken = self._files().drop("content"), self.taken()
        new = listed if taken is None else listed.join(taken, VERSION, "left_anti")
        paths = [r.path for r in new.select("path").collect()]  # as many as Spark lists for the read, too
        if not paths:
            return 0
        files = self._files(*paths)
        rows = bound_records(csv_records(files.withColumnsRenamed({"_source_file": "file_path", "_source_modified_at": "modified_at"}))) \
            .select("id", "text", "_rescued_data", "_source_file", "_source_modified_at", F.current_timestamp().alias("_ingested_at"))
        names = files.select("_source_file")

        def replace(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
            return fresh if stored is None else stored.join(names, "_source_file", "left_anti").unionByName(fresh)

        version = self.records.update(rows, replace, keys=names)
        files.select(*VERSION).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/files/run={version:06d}")
        log.info("took in %d new or rewritten files", len(paths))
        return len(paths)

    def table(self) -> DataFrame:
        stored = self.records.read()
        return self.spark.createDataFrame([], SCHEMA) if stored is None else stored
