"""A full run over named tables: landed data stored in the catalog, and tables built from stored ones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import ADDRESS_SPEC, CUSTOMER_SPEC, SourceConfig
from tidemark.operators import quality
from tidemark.operators.cdc import apply_changes
from tidemark.plans import customers
from tidemark.plans.jobs import landed_file_stream
from tidemark.session import Tables, scratch_dir
from tidemark.sources.bronze import export_bronze, feed_bronze
from tidemark.sources.sinks import list_dirs, register_table
from tidemark.streaming.runs import ChangeFileLanding, CsvLanding

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """One stored table: ``build`` writes it below a folder and returns its place there and its rule counts.

    ``build`` gets the run, through which it reads tables stored before. ``hidden`` columns serve the
    storage and are not described.
    """

    name: str
    comment: str
    build: Callable[[FullRefresh, str], tuple[str, list[tuple[str, int, int]]]]
    hidden: tuple[str, ...] = ("batch",)


class FullRefresh:
    """Store every dataset anew under its name, in order, so that later ones can read earlier ones.

    Each run writes into a folder of its own below ``root``. A name points to the old table until the new
    one is complete. Rules are counted while a table is written; no row is dropped.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, datasets: Sequence[Dataset]):
        self.spark, self.inputs, self.root, self.datasets = spark, Tables(spark, tables_dir), root.rstrip("/"), datasets
        self.space = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}"

    def table(self, name: str) -> DataFrame:
        """A stored table, even where a temporary view has its name."""
        return self.spark.table(f"{self.space}.{name}")

    def write(self, df: DataFrame, path: str, rules: dict) -> list[tuple[str, int, int]]:
        """Write a table and count its rules on the way."""
        if not rules:
            df.write.mode("overwrite").parquet(path)
            return []
        observed, counts = quality.observed(df, rules, name=path.rsplit("/", 1)[-1])
        observed.write.mode("overwrite").parquet(path)
        return quality.observation_rows(counts.get, list(rules))

    def run(self) -> DataFrame:
        """Store all datasets and describe them; see :meth:`describe`."""
        folder = f"{self.root}/run={len(list_dirs(self.spark, f'{self.root}/reports')):06d}"
        report = []
        for dataset in self.datasets:
            path, counts = dataset.build(self, f"{folder}/{dataset.name}")
            register_table(self.spark, f"{self.space}.{dataset.name}", path, dataset.comment)
            report += [(dataset.name, *count) for count in counts]
            log.info("stored %s; rules %s", dataset.name, counts)
        self.spark.createDataFrame(report, "table_name string, rule string, passed long, failed long").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.root}/reports/{folder.rsplit('/', 1)[1]}")
        return self.describe()

    def rule_report(self) -> DataFrame:
        """Passed and failed rows of each rule, by table, of the last run."""
        return self.spark.read.parquet(f"{self.root}/reports/{list_dirs(self.spark, f'{self.root}/reports')[-1]}")

    def describe(self) -> DataFrame:
        """For each column of each stored table: its type, the table's rows, and how many of them have a value."""
        out = None
        for dataset in self.datasets:
            stored = self.table(dataset.name).drop(*dataset.hidden)
            counts = stored.agg(F.count("*").alias("__rows"), *[F.count(f"`{c}`").alias(c) for c in stored.columns])
            columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().upper()).alias("data_type"),
                                         F.col("__rows").alias("rows"), F.col(f"`{f.name}`").alias("filled")) for f in stored.schema])
            rows = counts.select(F.lit(dataset.name).alias("table_name"), F.explode(columns).alias("c")).select("table_name", "c.*")
            out = rows if out is None else out.unionByName(rows)
        return out


def _land_csv(run: FullRefresh, path: str):
    job, files = CsvLanding(run.spark, path), run.inputs.path("csv_landing_files")
    job.ensure_schema(run.spark.read.parquet(files))
    job.run_available(landed_file_stream(run.spark, files))
    return f"{path}/bronze", [tuple(r) for r in job.rule_report().collect()]


def _load_export(run: FullRefresh, path: str):
    return path, run.write(export_bronze(run.inputs("customer_full_load")), path, quality.full_load_rules())


def _land_changes(run: FullRefresh, path: str):
    job = ChangeFileLanding(run.spark, SourceConfig(path=run.inputs.path("customer_cdc")), path)
    job.run_available()
    return f"{path}/bronze", [tuple(r) for r in job.rule_report().collect()]


def _fold_customers(run: FullRefresh, path: str):
    current = apply_changes(run.table("customer_cdc"), CUSTOMER_SPEC).select(*customers.CUSTOMER_COLUMNS)
    return path, run.write(current, path, {})


def _load_address_changes(run: FullRefresh, path: str):
    feed = feed_bronze(run.inputs("address_cdc"))
    return path, run.write(feed, path, quality.spec_rules(ADDRESS_SPEC))


def _fold_addresses(run: FullRefresh, path: str):
    return path, run.write(apply_changes(run.table("address_cdc"), ADDRESS_SPEC).select(*customers.ADDRESS_COLUMNS), path, {})


CUSTOMER_DATASETS = (
    Dataset("bronze_csv", "Records of landed CSV files; what does not fit is in _rescued_data", _land_csv),
    Dataset("customer_full_load", "One-time export of the customers table", _load_export),
    Dataset("customer_cdc", "Change events of the customers table as they landed", _land_changes, ("batch", "_rescued_data")),
    Dataset("customer_current", "Live customers, folded from customer_cdc", _fold_customers),
)
ADDRESS_DATASETS = (
    Dataset("address_cdc", "Change events of customer addresses as they landed", _load_address_changes),
    Dataset("address_current", "Current customer addresses, folded from address_cdc", _fold_addresses),
)


def full_refresh_run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the customer tables under their names and describe what is stored."""
    return FullRefresh(spark, tables_dir, work_dir or scratch_dir(spark, "full_refresh"), CUSTOMER_DATASETS).run()


# An analyst's question over the stored tables: live customers, their addresses and change events per company.
ANALYST_SQL = """
SELECT c.company_id, count(*) AS live_customers,
       sum(coalesce(e.events, 0)) AS change_events, sum(coalesce(a.addresses, 0)) AS addresses
FROM {customer_current} c
LEFT JOIN (SELECT customer_id, count(*) AS events FROM {customer_cdc} GROUP BY customer_id) e
  ON c.customer_id = e.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS addresses FROM {address_current} GROUP BY customer_id) a
  ON c.customer_id = a.customer_id
GROUP BY c.company_id
"""


def sql_over_tables(spark: SparkSession, tables_dir: str, query: str = ANALYST_SQL, work_dir: str | None = None) -> DataFrame:
    """Run an analyst's SQL over the stored tables; names in braces stand for them whatever views there are."""
    run = FullRefresh(spark, tables_dir, work_dir or scratch_dir(spark, "analyst_tables"), CUSTOMER_DATASETS + ADDRESS_DATASETS)
    run.run()
    return spark.sql(query, **{d.name: run.table(d.name) for d in run.datasets})
