"""Bronze CSV landing and the checks, reports and silver table built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import DECIMAL_TEXT, is_castable_int, parse_int
from tidemark.operators import checks, quality
from tidemark.session import Tables, scratch_dir
from tidemark.sources.csv_records import csv_records
from tidemark.sources.landing import bound_records, bronze_csv, earliest_versions
from tidemark.sources.sinks import list_dirs

BRONZE_COLUMNS = ["id", "text", "_rescued_data", "_source_file", "_ingested_at"]


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files as whole-file records: ``file_path, modified_at, size_bytes, content``."""
    return Tables(spark, tables_dir)("csv_landing_files")


def bronze_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bound data records of each path's first version, with record numbers and raw ids."""
    return bound_records(csv_records(earliest_versions(landed_files(spark, tables_dir))))


def bronze_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze CSV table as a batch: ``id, text, _rescued_data, _source_file, _ingested_at``."""
    return bronze_csv(landed_files(spark, tables_dir))


def csv_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_report(bronze_csv_table(spark, tables_dir), quality.bronze_csv_rules())


def rescued_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze CSV records that did not fit the schema, with file and record number, for repair."""
    return (bronze_records(spark, tables_dir).where(F.col("_rescued_data").isNotNull())
            .select("_source_file", "record_no", "id", "text", "_rescued_data"))


def rescued_field_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = bronze_records(spark, tables_dir).where(F.col("_rescued_data").isNotNull())
    keys = F.explode(F.map_keys(F.from_json("_rescued_data", T.MapType(T.StringType(), T.StringType()))))
    return (recs.select(keys.alias("field"), "_source_file").groupBy("field")
            .agg(F.count("*").alias("records"), F.count_distinct("_source_file").alias("files")))


def csv_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = bronze_records(spark, tables_dir).where(F.col("id").isNotNull())
    return (recs.groupBy("id").agg(F.count("*").alias("records"), F.count_distinct("_source_file").alias("files"),
                                   F.min("_source_file").alias("first_file"))
            .where(F.col("records") > 1))


def csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw header line, with its files, data records and first appearance."""
    recs = csv_records(earliest_versions(landed_files(spark, tables_dir)))
    per_file = recs.groupBy("file_path", "modified_at", "header").agg(
        F.count_if(F.col("record_no") >= 1).alias("records"))
    return per_file.groupBy("header").agg(F.count("*").alias("files"), F.sum("records").cast("long").alias("records"),
                                          F.min("modified_at").alias("first_seen"))


def inferred_columns(files: DataFrame) -> DataFrame:
    """Column names (lower-cased headers), inferred types and positions of first appearance.

    A column is INT when every non-empty trimmed value is an integer in 32-bit range, BIGINT in
    64-bit range, DOUBLE when every value is a decimal number, STRING otherwise or when it has no
    values. Values are taken by header position from records whose field count matches the header.
    """
    recs = csv_records(files)
    headers = recs.where(F.col("record_no") == 0).select(
        "file_path", "modified_at", F.posexplode("names").alias("pos", "name"))
    first = headers.groupBy(F.lower("name").alias("column_name")).agg(
        F.min(F.struct("modified_at", "file_path", "pos")).alias("__first"))
    values = (recs.where((F.col("record_no") >= 1) & (F.size("fields") == F.size("names")))
              .select(F.explode(F.arrays_zip(F.transform("names", lambda x: F.lower(x)).alias("n"),
                                             F.col("fields").alias("v"))).alias("e"))
              .select(F.col("e.n").alias("column_name"), F.trim(F.col("e.v")).alias("v"))
              .where(F.col("v") != ""))
    stats = values.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.count_if(parse_int("v", "int").isNotNull()).alias("n_int"),
        F.count_if(parse_int("v", "bigint").isNotNull()).alias("n_bigint"),
        F.count_if(F.col("v").rlike(DECIMAL_TEXT)).alias("n_double"))
    n = F.coalesce(F.col("n"), F.lit(0))
    dtype = (F.when(n == 0, "STRING").when(F.col("n_int") == n, "INT").when(F.col("n_bigint") == n, "BIGINT")
             .when(F.col("n_double") == n, "DOUBLE").otherwise("STRING"))
    # One row per distinct column name: ranking them needs no partitioning.
    order = Window.orderBy(F.col("__first"))
    return (first.join(stats, "column_name", "left")
            .select("column_name", dtype.alias("data_type"), F.row_number().over(order).cast("int").alias("position")))


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema of the landed CSV files inferred from their headers and values."""
    return inferred_columns(earliest_versions(landed_files(spark, tables_dir)))


_SPARK_TYPES = {"INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType()}


def infer_csv_schema(files: DataFrame) -> T.StructType:
    """The inferred schema as a ``StructType`` (one small row per column is read on the driver)."""
    rows = inferred_columns(files).orderBy("position").collect()
    return T.StructType([T.StructField(r.column_name, _SPARK_TYPES[r.data_type]) for r in rows])


def check_castable_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, records and records whose raw id does not convert to an integer."""
    recs = bronze_records(spark, tables_dir)
    raw = F.nullif(F.col("_raw_id"), F.lit(""))
    return (recs.groupBy(F.col("_source_file").alias("file_path"))
            .agg(F.count("*").alias("records"), F.count_if(~is_castable_int(raw)).alias("uncastable"))
            .withColumn("passed", F.col("uncastable") == 0))


def bronze_csv_test_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze CSV check suite: every check PASS or FAIL with its violation count.

    The cast check reads each record's raw id text (an empty field counts as missing).
    """
    recs = bronze_records(spark, tables_dir)
    table = bronze_csv_table(spark, tables_dir)
    report = checks.suite(recs.select("id", "text", "_raw_id"), ("id", "text"), "id",
                          raw_key=F.nullif(F.col("_raw_id"), F.lit("")))
    missing = len(checks.missing_columns(table, ("id", "text")))
    return report.withColumn("violations", F.when(F.col("check_name") == "required_columns", F.lit(missing).cast("long"))
                             .otherwise(F.col("violations"))) \
        .withColumn("status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL"))


def bronze_csv_suite_passed(spark: SparkSession, tables_dir: str) -> bool:
    """True only if every check of the bronze CSV suite passed."""
    return checks.suite_passed(bronze_csv_test_suite(spark, tables_dir))


def csv_silver_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per CSV id, its text from the most recently landed file version."""
    recs = bound_records(csv_records(landed_files(spark, tables_dir))).where(F.col("id").isNotNull())
    latest = F.max(F.struct("_source_modified_at", "_source_file", "record_no", "text"))
    return (recs.groupBy("id").agg(latest.alias("__l"))
            .select("id", F.col("__l.text").alias("text"), F.col("__l._source_file").alias("_source_file"),
                    F.col("__l._source_modified_at").alias("_source_modified_at")))


def later_versions(files: DataFrame) -> DataFrame:
    """File versions after each path's first: the rewrites that a path-based listing misses."""
    versions = files.select("file_path", "modified_at", "size_bytes").distinct()
    first = versions.groupBy("file_path").agg(F.min("modified_at").alias("__first"))
    return versions.join(first, "file_path").where(F.col("modified_at") > F.col("__first")).drop("__first")


def modified_file_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load every record of rewritten file versions that the ledger has not seen yet.

    The ledger (``<work_dir>/ledger``) lists ingested versions; only versions missing from it are
    read, their records appended to ``<work_dir>/bronze``, and then the versions added to the ledger.
    """
    work_dir = work_dir or scratch_dir(spark, "modified_files")
    files = landed_files(spark, tables_dir)
    ledger_path, bronze_path = f"{work_dir}/ledger", f"{work_dir}/bronze"
    new = later_versions(files)
    if list_dirs(spark, ledger_path):
        new = new.join(spark.read.parquet(ledger_path), ["file_path", "modified_at", "size_bytes"], "left_anti")
    todo = files.join(new, ["file_path", "modified_at", "size_bytes"], "left_semi")
    recs = bound_records(csv_records(todo)).select(
        "id", "text", "_rescued_data", "_source_file", "_source_modified_at",
        F.current_timestamp().alias("_ingested_at"))
    # Both go by the ledger's run number: a run stopped between the two writes is written over.
    run = f"run={len(list_dirs(spark, ledger_path)):06d}"
    recs.write.mode("overwrite").parquet(f"{bronze_path}/{run}")
    new.write.mode("overwrite").parquet(f"{ledger_path}/{run}")
    return spark.read.parquet(bronze_path).drop("run")
