"""Current state, history and change-feed analytics of replicated customers and addresses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import ADDRESS_SPEC, CUSTOMER_SPEC
from tidemark.functions.columns import seconds_between, utc_date
from tidemark.operators import history
from tidemark.operators.cdc import (ORDER, IS_DELETE, apply_changes, mark_events, mark_snapshot,
                                    payload_columns, snapshot_state, target_schema, visible_rows)
from tidemark.session import Tables, scratch_dir
from tidemark.sources.sinks import declare_table, overwrite

UTC = dt.timezone.utc
CUSTOMER_COLUMNS = ["customer_id", "company_id", "name", "name_kana", "email", "phone", "status",
                    "balance", "birth_date", "tags", "created_at", "updated_at"]
ADDRESS_COLUMNS = ["customer_id", "address_no", "kind", "postal_code", "prefecture", "city", "line1",
                   "line2", "is_primary", "updated_at"]
CURRENT_TABLE = "bronze_aurora_customers_current"
CURRENT_COMMENT = "Current state of each live customer, folded from the replicated change feed (type 1)."


def customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("customer_cdc")


def customer_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("customer_full_load").drop("file_name")


def address_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("address_cdc")


# ---- current state -------------------------------------------------------------------------------

def current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customers from the change feed alone (not written)."""
    return apply_changes(customer_feed(spark, tables_dir), CUSTOMER_SPEC).select(*CUSTOMER_COLUMNS)


def current_customers_with_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customers from the one-time export with the change feed applied on top (not written)."""
    return (apply_changes(customer_feed(spark, tables_dir), CUSTOMER_SPEC,
                          snapshot=customer_export(spark, tables_dir))
            .select(*CUSTOMER_COLUMNS))


def current_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_changes(address_feed(spark, tables_dir), ADDRESS_SPEC).select(*ADDRESS_COLUMNS)


def customer_current_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the customer change feed into the current-state customer table and store it.

    The target is declared (with its comment) before the first write; the delete condition comes
    from the spec's operation column and delete code.
    """
    out_dir = out_dir or scratch_dir(spark, "customer_current")
    feed = customer_feed(spark, tables_dir)
    declare_table(spark, CURRENT_TABLE, out_dir, target_schema(feed, CUSTOMER_SPEC), CURRENT_COMMENT)
    return overwrite(current_customers(spark, tables_dir), out_dir)


def address_current_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the address change feed into the current-state address table (composite key) and store it."""
    out_dir = out_dir or scratch_dir(spark, "address_current")
    return overwrite(current_addresses(spark, tables_dir), out_dir)


def customer_state_as_of(spark: SparkSession, tables_dir: str,
                         at: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=UTC)) -> DataFrame:
    """The current-state customer table as it stood at ``at``."""
    return history.state_as_of(customer_feed(spark, tables_dir), CUSTOMER_SPEC, at).select(*CUSTOMER_COLUMNS)


def table_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the current-state customer table."""
    return current_customers(spark, tables_dir).limit(n)


def latest_changes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` newest change events by source change time (a top-k, not a full sort)."""
    feed = customer_feed(spark, tables_dir).drop("file_name")
    return feed.orderBy(F.col("updated_at").desc_nulls_last(), F.col("change_seq").desc_nulls_last(),
                        F.col("commit_ts").desc_nulls_last()).limit(n)


# ---- history -------------------------------------------------------------------------------------

HISTORY_COLUMNS = ["company_id", "name", "email", "phone", "status", "balance"]


def customer_scd2_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every upsert of each customer as a version valid over ``[valid_from, valid_to)``, stored.

    The table is kept by :class:`tidemark.plans.jobs.HistoryJob`: rerunning with the same
    ``out_dir`` after new events arrive works out again only the versions they reach.
    """
    from tidemark.plans.jobs import HistoryJob
    job = HistoryJob(spark, out_dir or scratch_dir(spark, "customer_history"), CUSTOMER_SPEC, HISTORY_COLUMNS)
    return job.run(customer_feed(spark, tables_dir))


def address_scd2_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every upsert of each address as a version valid over ``[valid_from, valid_to)``, stored."""
    cols = ["kind", "postal_code", "prefecture", "city", "line1", "line2", "is_primary"]
    versions = history.scd2_history(address_feed(spark, tables_dir), ADDRESS_SPEC, cols)
    out = versions.select("customer_id", "address_no", "change_seq", *cols, "valid_from", "valid_to", "is_current")
    return overwrite(out, out_dir or scratch_dir(spark, "address_history"))


def normalized_status(c):
    s = F.lower(F.trim(c))
    return F.when(s.isNull() | s.isin("", "n/a"), F.lit("unknown")).otherwise(s)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often customers move from one (normalized) status to another between versions."""
    return history.status_transition_counts(customer_feed(spark, tables_dir), CUSTOMER_SPEC, "status",
                                            normalized_status)


def late_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events that arrived after a newer change of the same customer had arrived."""
    late = history.late_events(customer_feed(spark, tables_dir), ["customer_id"], "updated_at",
                               ["commit_ts", "change_seq"])
    return late.select("customer_id", "change_seq", "Op", "updated_at", "commit_ts", "newer_updated_at",
                       seconds_between("commit_ts", "updated_at").alias("lag_seconds"))


def delete_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.delete_tombstones(customer_feed(spark, tables_dir), CUSTOMER_SPEC)


def reinserted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.reinserted_keys(customer_feed(spark, tables_dir), CUSTOMER_SPEC)


def monthly_live_customers(spark: SparkSession, tables_dir: str, first_month: dt.date = dt.date(2026, 1, 1),
                           last_month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Live customers per company at the end of each month, from export plus changes.

    One aggregate reduces rows to per (customer, month) partial states; each partial then counts
    towards its own and every later month-end, and a second aggregate merges them per month.
    """
    spec = CUSTOMER_SPEC
    feed = mark_events(customer_feed(spark, tables_dir), spec)
    snap = mark_snapshot(customer_export(spark, tables_dir), spec)
    cols = ["customer_id", "company_id", "updated_at", ORDER, IS_DELETE]
    rows = feed.select(*cols).unionByName(snap.select(*cols))
    first, last = F.lit(first_month), F.lit(last_month)
    month = F.coalesce(F.trunc(utc_date("updated_at"), "month"), first)
    rows = rows.withColumn("__m", F.greatest(month, first)).where(F.col("__m") <= last)
    upsert = ~F.col(IS_DELETE)
    partial = rows.groupBy("customer_id", "__m").agg(
        F.max(F.when(F.col(IS_DELETE), F.col(ORDER))).alias("d"),
        F.max(F.when(upsert, F.col(ORDER))).alias("u"),
        F.max(F.when(upsert & F.col("company_id").isNotNull(),
                     F.struct(F.col(ORDER).alias("o"), F.col("company_id").alias("v")))).alias("c"))
    spread = partial.withColumn("month", F.explode(F.sequence("__m", last, F.expr("interval 1 month"))))
    state = spread.groupBy("customer_id", "month").agg(F.max("d").alias("d"), F.max("u").alias("u"),
                                                       F.max("c").alias("c"))
    live = state.where(F.col("u").isNotNull() & (F.col("d").isNull() | (F.col("u") > F.col("d"))))
    company = F.when(F.col("d").isNull() | (F.col("c.o") > F.col("d")), F.col("c.v"))
    return (live.select("month", company.alias("company_id"))
            .groupBy("month", "company_id").agg(F.count("*").alias("live_customers")))


# ---- comparisons with the export -------------------------------------------------------------------

def export_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exported customer as the export alone defines it."""
    export = customer_export(spark, tables_dir)
    payload = payload_columns(export, CUSTOMER_SPEC)
    return visible_rows(snapshot_state(export, CUSTOMER_SPEC, payload), CUSTOMER_SPEC, payload)


COMPARED = ["company_id", "name", "name_kana", "email", "phone", "status", "balance", "birth_date",
            "tags", "created_at"]


def reconcile_full_load_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers added, deleted or changed between the export and the current state, and how."""
    left = export_state(spark, tables_dir).select("customer_id", *[F.col(c).alias(f"l_{c}") for c in COMPARED])
    right = current_customers_with_export(spark, tables_dir).select(
        "customer_id", *[F.col(c).alias(f"r_{c}") for c in COMPARED], F.lit(True).alias("__r"))
    left = left.withColumn("__l", F.lit(True))
    j = left.join(right, "customer_id", "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in COMPARED]),
                     lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    change = (F.when(F.col("__l").isNull(), "added").when(F.col("__r").isNull(), "deleted")
              .when(F.size(diffs) > 0, "changed"))
    return (j.select("customer_id", change.alias("change"),
                     F.when(F.col("__l").isNotNull() & F.col("__r").isNotNull(), diffs).otherwise(empty)
                     .alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def unchanged_since_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company, exported customers and those the change feed never touched."""
    export = customer_export(spark, tables_dir).where(F.col("customer_id").isNotNull())
    latest = export.groupBy("customer_id").agg(
        F.max(F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("company_id")))
        .alias("__l"))
    touched = customer_feed(spark, tables_dir).select("customer_id").where(F.col("customer_id").isNotNull()) \
        .distinct().withColumn("__t", F.lit(True))
    j = latest.join(touched, "customer_id", "left")
    return (j.groupBy(F.col("__l.company_id").alias("company_id"))
            .agg(F.count("*").alias("exported"), F.count_if(F.col("__t").isNull()).alias("untouched")))


# ---- change-feed analytics -----------------------------------------------------------------------

def cdc_operation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (customer_feed(spark, tables_dir).groupBy(F.col("Op").alias("operation_type"))
            .agg(F.count("*").alias("event_count")))


def duplicate_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change sequence values delivered more than once, and whether all copies agree."""
    feed = customer_feed(spark, tables_dir)
    body = F.struct(*[F.col(c) for c in feed.columns if c not in ("commit_ts", "file_name", "change_seq")])
    agg = feed.groupBy("change_seq").agg(
        F.count("*").alias("copies"), F.count_distinct("file_name").alias("files"),
        F.min(body).alias("__lo"), F.max(body).alias("__hi"),
        F.min("commit_ts").alias("first_commit_ts"), F.max("commit_ts").alias("last_commit_ts"))
    return (agg.where(F.col("copies") > 1)
            .select("change_seq", "copies", F.col("files").cast("long"),
                    F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"),
                    "first_commit_ts", "last_commit_ts"))


def top_changed_customers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most distinct change events (a top-k report)."""
    feed = customer_feed(spark, tables_dir).where(F.col("customer_id").isNotNull())
    per = feed.groupBy("customer_id").agg(F.count_distinct("change_seq").alias("changes"),
                                          F.min("updated_at").alias("first_change"),
                                          F.max("updated_at").alias("last_change"))
    top = per.orderBy(F.col("changes").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("changes").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id",
                      F.col("changes").cast("long"), "first_change", "last_change")


def daily_change_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = customer_feed(spark, tables_dir)
    return (feed.groupBy(utc_date("commit_ts").alias("commit_date"), "Op")
            .agg(F.count("*").alias("events"), F.count_distinct("customer_id").alias("customers")))


def replication_lag_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Per commit day, approximate median and 90th percentile of replication lag in seconds."""
    feed = customer_feed(spark, tables_dir).where(F.col("updated_at").isNotNull())
    lag = seconds_between("commit_ts", "updated_at")
    agg = feed.groupBy(utc_date("commit_ts").alias("commit_date")).agg(
        F.count("*").alias("rows"), F.percentile_approx(lag, [0.5, 0.9], accuracy).alias("__p"))
    return agg.select("commit_date", "rows", F.col("__p")[0].alias("p50_lag_seconds"),
                      F.col("__p")[1].alias("p90_lag_seconds"))


def approx_daily_active_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    feed = customer_feed(spark, tables_dir).where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    return (feed.groupBy(utc_date("updated_at").alias("change_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers")))


def late_arrivals_by_file(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    feed = customer_feed(spark, tables_dir)
    lag = F.when(F.col("updated_at").isNotNull(), seconds_between("commit_ts", "updated_at"))
    return feed.groupBy("file_name").agg(F.count("*").alias("rows"),
                                         F.count_if(lag >= threshold_seconds).alias("late_rows"),
                                         F.max(lag).alias("max_lag_seconds"))


def future_dated_rows(spark: SparkSession, tables_dir: str,
                      as_of: dt.datetime = dt.datetime(2026, 7, 8, tzinfo=UTC)) -> DataFrame:
    """Customer rows created after ``as_of``, from the export and the change feed."""
    cutoff = F.lit(as_of)
    export = customer_export(spark, tables_dir).where(F.col("created_at") > cutoff).select(
        F.lit("customer_full_load").alias("table_name"), "customer_id",
        F.lit(None).cast("string").alias("change_seq"), "created_at", "updated_at")
    feed = customer_feed(spark, tables_dir).where(F.col("created_at") > cutoff).select(
        F.lit("customer_cdc").alias("table_name"), "customer_id", "change_seq", "created_at", "updated_at")
    return export.unionByName(feed)
