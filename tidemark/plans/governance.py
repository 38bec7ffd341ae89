"""Silver and governance jobs: cleansing, matching, grants, masking, extracts and curated rollups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.email import strict_email
from tidemark.functions.text import nfkc, normalized_email_key, normalized_phone_key, strip_chars
from tidemark.operators import cleanse, matching, privacy
from tidemark.plans import customers
from tidemark.session import Tables, scratch_dir
from tidemark.sources.sinks import overwrite

log = logging.getLogger(__name__)

SILVER_COLUMNS = ["customer_id", "company_id", "name", "email", "phone", "status", "balance", "tags",
                  "created_at", "updated_at"]


# ---- cleansing -----------------------------------------------------------------------------------

def cleanse_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = Tables(spark, tables_dir)("customer_full_load").select("customer_id", "birth_date")
    return cleanse.cast_dates(export, ["birth_date"]).select("customer_id", "birth_date_raw", "birth_date",
                                                             "birth_date_invalid")


def cleanse_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = Tables(spark, tables_dir)("customer_full_load")
    out = cleanse.clean_nulls(export, ["name", "email", "phone", "status", "birth_date"],
                              {"status": F.lit("unknown"), "tags": cleanse.empty_list()})
    return out.select("customer_id", "name", "email", "phone", "status", "birth_date", "tags")


def cleanse_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    addresses = customers.current_addresses(spark, tables_dir)
    return cleanse.standardize_address(addresses).select(
        "customer_id", "address_no", "postal_code", "prefecture", "city", "line1", "line2")


# ---- matching ------------------------------------------------------------------------------------

def record_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = customers.current_customers_with_export(spark, tables_dir)
    return matching.match_records(live, "customer_id", normalized_email_key("email"), "updated_at")


def customer_entity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = customers.current_customers_with_export(spark, tables_dir)
    return matching.entity_groups(live, "customer_id",
                                  [normalized_email_key("email"), normalized_phone_key("phone")])


# ---- grants, masking, silver -----------------------------------------------------------------------

def grant_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company, distinct principals that may read it by type; grants to unknown companies flagged."""
    t = Tables(spark, tables_dir)
    known = t("companies").select("company_id").distinct().withColumn("known", F.lit(True))
    g = t("access_grants")
    per = g.groupBy("company_id").agg(
        F.count_distinct("principal").alias("principals"),
        F.count_distinct(F.when(F.col("principal_type") == "group", F.col("principal"))).alias("groups"),
        F.count_distinct(F.when(F.col("principal_type") == "user", F.col("principal"))).alias("users"),
        F.count_distinct(F.when(F.col("principal_type") == "recipient", F.col("principal"))).alias("recipients"))
    j = known.join(per, "company_id", "full_outer")
    zero = F.lit(0).cast("long")
    return j.select("company_id", F.coalesce("known", F.lit(False)).alias("known"),
                    *[F.coalesce(F.col(c), zero).alias(c) for c in ("principals", "groups", "users", "recipients")])


def tenant_row_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = customers.current_customers_with_export(spark, tables_dir).select("customer_id", "company_id")
    grants = Tables(spark, tables_dir)("access_grants")
    return privacy.readable_rows(live, grants).select("principal", "customer_id")


def column_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy = privacy.mask_policy(Tables(spark, tables_dir)("mask_rules"), "customer")
    return privacy.mask_columns(customers.current_customers(spark, tables_dir), policy)


def cleansed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customers from export plus changes, with placeholders nulled and contacts normalized."""
    live = customers.current_customers_with_export(spark, tables_dir)
    cleaned = cleanse.clean_nulls(live, ["name", "email", "phone", "status"])
    cleaned = (cleaned.withColumn("email", F.lower(nfkc("email")))
               .withColumn("phone", nfkc("phone"))
               .withColumn("status", F.coalesce(F.lower(strip_chars("status")), F.lit("unknown")))
               .withColumn("tags", F.coalesce("tags", cleanse.empty_list())))
    return cleaned.select(*SILVER_COLUMNS)


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers: cleansed, then masked by policy."""
    policy = privacy.mask_policy(Tables(spark, tables_dir)("mask_rules"), "customer")
    return privacy.mask_columns(cleansed_customers(spark, tables_dir), policy)


def silver_customer_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the silver customer table (same key as its source) and return it read back."""
    out_dir = out_dir or scratch_dir(spark, "silver_customers")
    silver_customers(spark, tables_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def recipient_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per external recipient, silver customers of the companies granted to it, written by recipient."""
    out_dir = out_dir or scratch_dir(spark, "recipient_extract")
    grants = Tables(spark, tables_dir)("access_grants").where(F.col("principal_type") == "recipient")
    rows = privacy.readable_rows(silver_customers(spark, tables_dir), grants)
    extract = rows.select(F.col("principal").alias("recipient"), *SILVER_COLUMNS)
    back = spark.read.parquet(privacy.write_extracts(extract, out_dir))
    return back.select("recipient", *SILVER_COLUMNS)


def data_exposure_test(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every principal and silver column, how many customers' values it sees in clear and how many masked.

    The report is stored; the test as a whole passes, and says so in the log, only if no row fails.
    """
    t = Tables(spark, tables_dir)
    policy = privacy.mask_policy(t("mask_rules"), "customer")
    report = privacy.exposure(cleansed_customers(spark, tables_dir), t("access_grants"), policy)
    stored = overwrite(report, out_dir or scratch_dir(spark, "data_exposure"))
    failed = stored.where("result = 'FAIL'").count()
    log.log(logging.WARNING if failed else logging.INFO, "data exposure test %s: %d columns of principals in clear",
            "failed" if failed else "passed", failed)
    return stored


# ---- curated rollups -----------------------------------------------------------------------------

def address_current_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    addresses = customers.current_addresses(spark, tables_dir)
    flagged = F.coalesce(F.col("is_primary"), F.lit(False))
    best = F.min(F.struct((~flagged).alias("p"), F.col("address_no"), F.col("postal_code"),
                          F.col("prefecture"), F.col("city"), flagged.alias("flagged")))
    return (addresses.groupBy("customer_id").agg(best.alias("__b"))
            .select("customer_id", "__b.address_no", "__b.postal_code", "__b.prefecture", "__b.city", "__b.flagged"))


def company_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = customers.current_customers_with_export(spark, tables_dir)
    per = live.groupBy("company_id").agg(F.count("*").alias("live_customers"), F.sum("balance").alias("total_balance"),
                                         F.count_if(strict_email("email")).alias("valid_emails"))
    companies = Tables(spark, tables_dir)("companies").select("company_id", "company_code")
    j = companies.join(per, "company_id", "full_outer")
    return j.select("company_id", "company_code", F.coalesce("live_customers", F.lit(0)).cast("long").alias("live_customers"),
                    F.col("total_balance").cast("decimal(22,2)").alias("total_balance"),
                    F.coalesce("valid_emails", F.lit(0)).cast("long").alias("valid_emails"))


def company_group_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = customers.current_customers_with_export(spark, tables_dir).where(F.col("company_id").isNotNull())
    parents = Tables(spark, tables_dir)("companies").select("company_id", "parent_company_id")
    j = live.join(parents, "company_id", "left")
    return (j.groupBy(F.coalesce("parent_company_id", "company_id").alias("group_id"))
            .agg(F.count_distinct("company_id").alias("companies"), F.count("*").alias("live_customers"),
                 F.sum("balance").cast("decimal(22,2)").alias("total_balance")))


def orphan_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    addresses = customers.current_addresses(spark, tables_dir).select("customer_id", "address_no")
    live = customers.current_customers_with_export(spark, tables_dir).select("customer_id")
    feed = customers.customer_feed(spark, tables_dir)
    deleted = (feed.where((F.col("Op") == "D") & F.col("updated_at").isNotNull() & F.col("customer_id").isNotNull())
               .select("customer_id").distinct().withColumn("__d", F.lit(True)))
    orphans = addresses.join(live, "customer_id", "left_anti").join(deleted, "customer_id", "left")
    return orphans.select("customer_id", "address_no",
                          F.when(F.col("__d"), "deleted").otherwise("unknown").alias("reason"))


def customer_with_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = customers.current_customers_with_export(spark, tables_dir).select("customer_id", "company_id", "email")
    addresses = customers.current_addresses(spark, tables_dir)
    lists = addresses.groupBy("customer_id").agg(F.array_sort(F.collect_list(
        F.struct("address_no", "kind", "postal_code", "prefecture", "city"))).alias("addresses"))
    empty = F.array().cast("array<struct<address_no:int,kind:string,postal_code:string,prefecture:string,city:string>>")
    return (live.join(lists, "customer_id", "left")
            .select("customer_id", "company_id", "email", F.coalesce("addresses", empty).alias("addresses")))
