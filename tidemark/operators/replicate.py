"""Replicate many tables from one mixed log of JSON changes, driven by configuration.

The fields of a table are not known beforehand and may grow. So the state of a row is kept field by
field: for each field the latest non-NULL value and its place in the order of changes, and two more
entries for the latest upsert and the latest delete. Each entry is a maximum, so states of any slices
of the log merge in any order, and copies of a change make no difference. A key that receives most
changes costs one entry per field and task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.records import json_object, record_fields

ROW = ["source_table", "row_key"]
ENTRY = [*ROW, "deleted", "name"]


def read_changes(changes: DataFrame, tables: DataFrame) -> DataFrame:
    """Match changes with the configuration of their table; ``skipped`` tells why one can't be applied.

    ``tables`` names each table's key, sequence and operation fields and its delete code, and
    whether it is enabled. Names and codes compare exactly.
    """
    config = tables.select("source_table", "key_columns", "sequence_column", "operation_column", "delete_code", "enabled")
    read = changes.select("source_table", "change_seq", record_fields("record").alias("fields")).join(config, "source_table", "left")
    keys = F.transform("key_columns", lambda name: F.try_element_at("fields", name).try_cast("string"))
    sequence = F.to_json(F.try_element_at("fields", "sequence_column"))
    read = read.withColumn("row_key", keys) \
        .withColumn("sequence", F.when(sequence.rlike("^-?[0-9]+$"), sequence.try_cast("decimal(38,0)"))) \
        .withColumn("deleted", F.try_element_at("fields", "operation_column").try_cast("string").eqNullSafe(F.col("delete_code")))
    return read.withColumn(
        "skipped", F.when(F.col("enabled").isNull(), "table not listed").when(~F.col("enabled"), "table disabled")
        .when(F.col("fields").isNull(), "not a JSON object")
        .when(F.size("row_key") == 0, "no key columns").when(F.exists("row_key", lambda k: k.isNull()), "key missing")
        .when(F.col("sequence").isNull(), "sequence is no whole number"))


def field_states(read: DataFrame) -> DataFrame:
    """State entries of the changes that can be applied: the latest of each row's fields, upserts and deletes."""
    usable = read.where("skipped IS NULL")
    marker = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("value")))
    values = F.transform(
        F.map_entries(F.map_filter("fields", lambda name, value: (name != F.col("operation_column")) & ~F.is_variant_null(value))),
        lambda e: F.struct(e["key"].alias("name"), F.to_json(e["value"]).alias("value")))
    place = F.struct("sequence", "deleted", "change_seq")
    entries = usable.select(*ROW, "deleted", place.alias("place"),
                            F.explode(F.when(F.col("deleted"), marker).otherwise(F.concat(marker, values))).alias("entry"))
    return merged_states(entries.select(*ROW, "deleted", "entry.name", F.struct("place", "entry.value").alias("latest")))


def merged_states(states: DataFrame) -> DataFrame:
    """One entry for each row and field from any number of partial ones."""
    return states.groupBy(*ENTRY).agg(F.max("latest").alias("latest"))


def current_rows(states: DataFrame) -> DataFrame:
    """``source_table``, ``row_key`` and ``current_row`` (JSON object) of every live row."""
    gone = F.max(F.when(F.col("deleted"), F.col("latest.place")))
    kept = F.max(F.when(~F.col("deleted") & F.col("name").isNull(), F.col("latest.place")))
    values = F.collect_list(F.when(F.col("name").isNotNull(), F.struct("name", "latest")))
    rows = states.groupBy(*ROW).agg(gone.alias("gone"), kept.alias("kept"), values.alias("values"))
    after = F.filter("values", lambda v: F.col("gone").isNull() | (v["latest"]["place"] > F.col("gone")))
    fields = F.transform(F.array_sort(after), lambda v: F.struct(v["name"].alias("name"), v["latest"]["value"].alias("value")))
    return rows.where("kept IS NOT NULL AND (gone IS NULL OR kept > gone)").select(*ROW, json_object(fields).alias("current_row"))
