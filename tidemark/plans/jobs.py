"""Stateful and streaming jobs: landing streams, current state kept across runs, loads by config."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import CUSTOMER_SPEC, CdcSpec, SourceConfig
from tidemark.functions.columns import utc_date
from tidemark.operators import maintenance, quality
from tidemark.operators.cdc import (event_rows_as_state, feed_state, mark_events, payload_columns, snapshot_state,
                                    visible_rows)
from tidemark.operators.stored_history import StoredHistory
from tidemark.plans import customers
from tidemark.plans.quality import enabled_specs
from tidemark.session import Tables, ensure_checkpoint_dir, scratch_dir
from tidemark.sources.bronze import export_bronze
from tidemark.sources.keyed_store import BUCKETS
from tidemark.sources.sinks import list_dirs, path_exists, stream_location, subfolders
from tidemark.streaming.runs import ChangeFileLanding, CsvLanding, CurrentStateStream
from tidemark.streaming.state_store import StateStore

log = logging.getLogger(__name__)
UTC = dt.timezone.utc


# ---- bronze landing ------------------------------------------------------------------------------

def customer_cdc_landing(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: SourceConfig | None = None) -> DataFrame:
    """Land the customer change files as a bronze streaming table; returns the stored table."""
    work_dir = work_dir or scratch_dir(spark, "customer_cdc_landing")
    source = source or SourceConfig(path=Tables(spark, tables_dir).path("customer_cdc"))
    job = ChangeFileLanding(spark, source, work_dir)
    job.run_available()
    return job.table().drop("_rescued_data")  # the table's own columns


def customer_full_load_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialize the one-time export as a bronze table, measuring its rules during the write."""
    out_dir = out_dir or scratch_dir(spark, "customer_full_load_bronze")
    bronze = export_bronze(Tables(spark, tables_dir)("customer_full_load"))
    observed, obs = quality.observed(bronze, quality.full_load_rules(), name="full_load")
    observed.write.mode("overwrite").parquet(out_dir)
    report = quality.observation_rows(obs.get, list(quality.full_load_rules()))
    loaded = report[0][1] + report[0][2] if report else 0
    log.info("loaded %d rows into the bronze export table; rules %s", loaded, report)
    return spark.read.parquet(out_dir)


def parquet_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream over Parquet files under ``path`` (or the single file ``path``), schema from the files."""
    schema = spark.read.parquet(path).schema
    folder, options = stream_location(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def landed_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of landed file records stored as Parquet (same columns as ``binaryFile``, renamed)."""
    return parquet_stream(spark, path, max_files)


def bronze_csv_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Pick up landed CSV files into the bronze CSV table; the schema is inferred once and stored."""
    work_dir = work_dir or scratch_dir(spark, "bronze_csv")
    path = Tables(spark, tables_dir).path("csv_landing_files")
    job = CsvLanding(spark, work_dir)
    job.ensure_schema(spark.read.parquet(path))
    job.run_available(landed_file_stream(spark, path))
    return job.table()


# Columns of the subscription feed, as its first files have them.
SUBSCRIPTION_SCHEMA = ("Op STRING, change_seq STRING, subscription_id BIGINT, customer_id BIGINT, plan STRING, "
                       "monthly_fee DECIMAL(12,2), updated_at TIMESTAMP")


def subscription_landing(spark: SparkSession, folder: str, work_dir: str, file_column: str | None = None) -> ChangeFileLanding:
    """The stream that lands subscription changes, JSON files whose fields drift, in ``folder``."""
    source = SourceConfig(path=folder, format="json", schema=T.StructType.fromDDL(SUBSCRIPTION_SCHEMA), file_column=file_column)
    rules = quality.merge_rule_sets(quality.CDC_OPERATION_RULES, quality.BRONZE_SCHEMA_RULES)
    return ChangeFileLanding(spark, source, work_dir, rules)


# ---- current state across runs -------------------------------------------------------------------

def customer_current_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            feed_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the current-state customer table from the change feed read as a stream."""
    work_dir = work_dir or scratch_dir(spark, "customer_current_stream")
    feed = parquet_stream(spark, feed_path or Tables(spark, tables_dir).path("customer_cdc"), max_files)
    payload = [c for c in payload_columns(feed, CUSTOMER_SPEC) if c in customers.CUSTOMER_COLUMNS]
    job = CurrentStateStream(spark, work_dir, CUSTOMER_SPEC, payload)
    job.start(feed).awaitTermination()
    return job.write_current().select(*customers.CUSTOMER_COLUMNS)


class DailyMerge:
    """Merge one commit day of changes at a time into a stored current-state table.

    The state keeps what late events need (per-column order values and the latest delete), so days may
    come in any order. Running a day again adds files that have landed for it since and changes nothing
    otherwise. A day writes its own changes, and the table as of any day can be read (see
    :class:`tidemark.streaming.state_store.StateStore`).
    """

    def __init__(self, spark: SparkSession, root: str, spec: CdcSpec = CUSTOMER_SPEC, buckets: int = BUCKETS):
        self.spec = spec
        self.store = StateStore(spark, f"{root.rstrip('/')}/state", spec, buckets)

    def merged_days(self) -> list[str]:
        return sorted(self.store.units())

    def run_day(self, feed: DataFrame, day: dt.date, payload: list[str]) -> None:
        """Merge the events committed on ``day`` (UTC)."""
        start = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
        rows = feed.where((F.col("commit_ts") >= F.lit(start)) & (F.col("commit_ts") < F.lit(start + dt.timedelta(days=1))))
        self.merge(rows, day, payload)

    def merge(self, changes: DataFrame, day: dt.date, payload: list[str]) -> None:
        """Merge ``changes``, all of them committed on ``day``."""
        self.store.merge(event_rows_as_state(mark_events(changes, self.spec), self.spec, payload), day.isoformat())

    def current(self, payload: list[str]) -> DataFrame:
        return visible_rows(self.store.state(), self.spec, payload)


def customer_daily_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge every commit day in date order; the final table equals the one-pass current state.

    The feed is first written in a folder per commit day, so that a day's run reads its own changes only.
    """
    work_dir = work_dir or scratch_dir(spark, "customer_daily_merge")
    feed = customers.customer_feed(spark, tables_dir)
    payload = [c for c in payload_columns(feed, CUSTOMER_SPEC) if c in customers.CUSTOMER_COLUMNS]
    landed = f"{work_dir}/days"
    (feed.withColumn("commit_day", utc_date("commit_ts")).hint("rebalance", "commit_day")
     .write.mode("overwrite").partitionBy("commit_day").parquet(landed))
    job = DailyMerge(spark, work_dir)
    for folder in subfolders(spark, landed):
        day = dt.date.fromisoformat(folder.split("=")[1])
        job.merge(spark.read.schema(feed.schema).parquet(f"{landed}/{folder}"), day, payload)
    return job.current(payload).select(*customers.CUSTOMER_COLUMNS)


class FullLoadAndCdc:
    """Bootstrap from the export once, then apply only change events that have landed since the last run."""

    def __init__(self, spark: SparkSession, root: str, spec: CdcSpec = CUSTOMER_SPEC, arrival: str = "commit_ts"):
        self.spark, self.root, self.spec, self.arrival = spark, root.rstrip("/"), spec, arrival
        self.store = StateStore(spark, f"{self.root}/state", spec)
        self.mark = maintenance.HighWaterMark(spark, f"{self.root}/mark")
        self.landed = maintenance.ArrivalLedger(spark, f"{self.root}/landed", arrival)

    def run(self, export: DataFrame | None, feed: DataFrame, payload: list[str]) -> DataFrame:
        """Apply new changes (and, on the first run, the export when one is given)."""
        if export is not None and "export" not in self.store.units():
            self.store.merge(snapshot_state(export.select(*self.spec.keys, *payload), self.spec, payload), "export")
        ensure_checkpoint_dir(self.spark)
        new, units = self.landed.unseen(feed)
        if units.head(1):
            self.store.merge(feed_state(new, self.spec, payload), f"run-{self.landed.runs()}")
            self.mark.store(feed.agg(F.max(self.arrival)).first()[0])
            self.landed.store(units)
        current = visible_rows(self.store.state(), self.spec, payload)
        current.write.mode("overwrite").parquet(f"{self.root}/current")
        return self.spark.read.parquet(f"{self.root}/current")


def customer_full_load_and_cdc(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current customers from the export loaded once plus every change applied since."""
    work_dir = work_dir or scratch_dir(spark, "customer_full_load_and_cdc")
    feed = customers.customer_feed(spark, tables_dir)
    payload = [c for c in payload_columns(feed, CUSTOMER_SPEC) if c in customers.CUSTOMER_COLUMNS]
    job = FullLoadAndCdc(spark, work_dir)
    return job.run(customers.customer_export(spark, tables_dir), feed, payload).select(*customers.CUSTOMER_COLUMNS)


class HistoryJob:
    """Keep a type-2 history table up to date across runs over a growing feed.

    A ledger tells which landed files are new; only their events go into the stored history, which
    works out again the versions they reach. What had landed is noted after the history is stored.
    """

    def __init__(self, spark: SparkSession, root: str, spec: CdcSpec, columns: list[str], arrival: str = "commit_ts"):
        self.spark = spark
        self.stored = StoredHistory(spark, f"{root.rstrip('/')}/history", spec, columns)
        self.landed = maintenance.ArrivalLedger(spark, f"{root.rstrip('/')}/landed", arrival)

    def run(self, feed: DataFrame) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        new, units = self.landed.unseen(feed)
        self.stored.run(new)
        self.landed.store(units)
        history = self.stored.history()
        return self.stored.of(feed.limit(0)) if history is None else history


# ---- incremental loads, retention, config-driven runs --------------------------------------------

def high_water_mark_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         mark: dt.datetime | None = dt.datetime(2026, 6, 1, tzinfo=UTC)) -> DataFrame:
    """Append change rows committed after the stored mark to the target, then advance the mark."""
    work_dir = work_dir or scratch_dir(spark, "high_water_mark")
    store = maintenance.HighWaterMark(spark, f"{work_dir}/mark")
    if mark is not None and store.read() is None:
        store.store(mark)
    feed = customers.customer_feed(spark, tables_dir)
    target = f"{work_dir}/target"
    n = maintenance.incremental_load(feed, "commit_ts", store, target)
    log.info("loaded %d rows; mark now %s", n, store.read())
    if not list_dirs(spark, target) and not path_exists(spark, f"{target}/_SUCCESS"):
        return spark.createDataFrame([], feed.schema)
    return spark.read.parquet(target).drop("load")


def retention_split(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    as_of: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=UTC),
                    ttl: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Write rows past retention to a date-partitioned archive and the rest to a new hot table."""
    work_dir = work_dir or scratch_dir(spark, "retention")
    feed = customers.customer_feed(spark, tables_dir)
    archive, hot = f"{work_dir}/archive", f"{work_dir}/hot"
    maintenance.split_expired(feed, "commit_ts", ttl, as_of, archive, hot, "commit_date")
    cols = feed.columns
    a = spark.read.parquet(archive).select(*cols, "tier", F.col("commit_date").cast("date"))
    k = spark.read.parquet(hot).select(*cols, "tier", "commit_date")
    return a.unionByName(k)


LOAD_TYPES = ("full", "incremental", "scd1", "scd2")


def _validate(spark: SparkSession, tables: Tables, row) -> str | None:
    table = "customer_cdc" if row.spec_name == "customer_cdc_raw" else row.spec_name
    if row.load_type not in LOAD_TYPES:
        return f"unknown load type {row.load_type!r}"
    if not path_exists(spark, tables.path(table)):
        return f"table {table} does not exist"
    cols = set(tables(table).columns)
    need = set(row.key_columns or []) | ({row.sequence_column} if row.sequence_column else set())
    if row.operation_column:
        need.add(row.operation_column)
    if not need <= cols:
        return f"missing columns {sorted(need - cols)}"
    if row.load_type in ("incremental", "scd1", "scd2") and not row.sequence_column:
        return "a sequence column is required"
    return None


def config_driven_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the load of every enabled spec; one report row per spec with rows read and rows stored.

    Each spec is validated first and loaded into its own target under ``work_dir``; marks and state
    are stored there so a rerun loads only new rows. A failing spec is logged and reported with
    NULL counts; it does not stop the others.
    """
    work_dir = work_dir or scratch_dir(spark, "config_ingest")
    tables = Tables(spark, tables_dir)
    report = []
    for row in enabled_specs(spark, tables_dir):
        problem = _validate(spark, tables, row)
        if problem:
            log.warning("spec %s skipped: %s", row.spec_name, problem)
            report.append((row.spec_name, row.load_type, None, None))
            continue
        try:
            report.append((row.spec_name, row.load_type, *_run_spec(spark, tables, row, f"{work_dir}/{row.spec_name}")))
        except Exception as exc:  # one failing spec must not stop the others
            log.exception("spec %s failed: %s", row.spec_name, exc)
            report.append((row.spec_name, row.load_type, None, None))
    return spark.createDataFrame(report, "spec_name string, load_type string, rows_in bigint, rows_out bigint")


def _run_spec(spark: SparkSession, tables: Tables, row, target: str) -> tuple[int, int]:
    table = "customer_cdc" if row.spec_name == "customer_cdc_raw" else row.spec_name
    df = tables(table)
    rows_in = df.count()
    if row.load_type == "full":
        df.write.mode("overwrite").parquet(f"{target}/table")
        return rows_in, spark.read.parquet(f"{target}/table").count()
    if row.load_type == "incremental":
        store = maintenance.HighWaterMark(spark, f"{target}/mark")
        return rows_in, maintenance.incremental_load(df, row.sequence_column, store, f"{target}/table")
    spec = CdcSpec(keys=tuple(row.key_columns), sequence=row.sequence_column, operation=row.operation_column,
                   delete_code=row.delete_code, exclude=CUSTOMER_SPEC.exclude)
    if row.load_type == "scd1":
        current = FullLoadAndCdc(spark, target, spec).run(None, df, payload_columns(df, spec))
        return rows_in, current.count()
    cols = [c for c in payload_columns(df, spec) if c != spec.sequence]
    return rows_in, HistoryJob(spark, target, spec, cols).run(df).count()


# ---- schema store ----------------------------------------------------------------------------------

def schema_store_reset(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Show the stored stream schemas across a run, a rerun and a rerun after clearing the store.

    For both landed CSV files and change files: the first run infers and stores, the second reads the
    stored schema back unchanged, and after :meth:`SchemaStore.reset` the third infers again.
    """
    from tidemark.plans.landing import infer_csv_schema
    from tidemark.sources.schema_store import SchemaStore
    work_dir = work_dir or scratch_dir(spark, "schema_store")
    t = Tables(spark, tables_dir)
    sources = {
        "csv_landing": lambda: infer_csv_schema(t("csv_landing_files")),
        "customer_cdc": lambda: spark.read.parquet(t.path("customer_cdc")).schema,
    }
    rows = []
    for name, infer in sources.items():
        store = SchemaStore(spark, f"{work_dir}/{name}")
        for phase in ("first_run", "second_run", "after_reset"):
            if phase == "after_reset":
                store.reset()
            schema, inferred = store.get_or_infer(infer)
            rows += [(name, phase, inferred, i + 1, f.name, f.dataType.simpleString())
                     for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "source string, phase string, inferred boolean, position int, "
                                       "column_name string, data_type string")


def change_burst_customers(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           feed_path: str | None = None, threshold: int = 3,
                           max_files: int | None = None) -> DataFrame:
    """Customers with at least ``threshold`` distinct changes in one UTC clock hour, from a stream.

    Each micro-batch keeps the distinct changes it saw, by customer and hour, in its own folder, which
    a replayed batch overwrites. Counting runs over all of them, so a row counts in its own hour
    however late it arrives, and copies of a change count once even when batches part them.
    """
    work_dir = work_dir or scratch_dir(spark, "change_bursts")
    feed = parquet_stream(spark, feed_path or Tables(spark, tables_dir).path("customer_cdc"), max_files)
    changes = feed.where("customer_id IS NOT NULL AND updated_at IS NOT NULL").select(
        "customer_id", F.window("updated_at", "1 hour")["start"].alias("window_start"), "change_seq")
    kept = f"{work_dir}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{kept}/batch={batch_id:09d}")

    (changes.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    if not list_dirs(spark, kept):
        return spark.createDataFrame([], "customer_id bigint, window_start timestamp, events bigint")
    return (spark.read.parquet(kept).select("customer_id", "window_start", "change_seq").distinct()
            .groupBy("customer_id", "window_start").agg(F.count("*").alias("events"))
            .where(F.col("events") >= threshold))
