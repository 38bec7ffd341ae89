"""Bronze CSV landing: bind landed records to ``(id, text)`` by header name and rescue the rest.

Landed files carry different headers (``id,text``, ``text,id``, ``ID,Text``, extra columns) and
broken lines. Binding by position would silently swap columns, so each record is bound through its
own file's header, ignoring case. Whatever does not fit the ``id INT, text STRING`` schema is kept in
``_rescued_data``, a JSON object holding

* the values of other header columns,
* the raw ``id`` when it is not empty and not an integer,
* ``_corrupt_record``: the raw record when its field count differs from the header's.

It is NULL for a record that fits. All of this is Spark expressions over the records of
:func:`tidemark.sources.csv_records.csv_records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import parse_int
from tidemark.sources.csv_records import csv_records

BOUND_COLUMNS = ("id", "text")


def binary_files(spark: SparkSession, path: str, stream: bool = False, **options) -> DataFrame:
    """Files under ``path`` as ``file_path, modified_at, size_bytes, content`` (batch or stream)."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("binaryFile").options(**options).load(path)
    return df.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"),
                     F.col("length").alias("size_bytes"), F.col("content"))


def earliest_versions(files: DataFrame) -> DataFrame:
    """Each file path's first version only (least ``modified_at``).

    The versions are found on the small metadata columns; the semi-join back to the file contents
    is planned by AQE, which broadcasts the list of versions when its runtime size is small, so the
    contents are not shuffled. A path and time identify one file, so no copies remain.
    """
    first = files.groupBy("file_path").agg(F.min("modified_at").alias("modified_at"))
    return files.join(first, ["file_path", "modified_at"], "left_semi")


def _field(name: str) -> Column:
    """The record's field under header ``name`` (case ignored); NULL when absent."""
    lowered = F.transform(F.col("names"), lambda x: F.lower(x))
    pos = F.array_position(lowered, F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def raw_id() -> Column:
    return _field("id")


def distinct_keys(entries: Column) -> Column:
    """Number the repeats of a key by their place (``note``, ``note#4``), so that no value is lost.

    A file may itself hold a column called ``note#4``; going over the entries again settles that, too.
    """
    keys = F.transform(entries, lambda e: e["key"])
    return F.transform(entries, lambda e, i: F.struct(
        F.when(F.array_position(keys, e["key"]) == i + 1, e["key"])
        .otherwise(F.concat(e["key"], F.lit("#"), (i + 1).cast("string"))).alias("key"), e["value"].alias("value")))


def bound_records(records: DataFrame) -> DataFrame:
    """Data records with ``id``, ``text``, ``_rescued_data`` and the raw id in ``_raw_id``."""
    data = records.where(F.col("record_no") >= 1)
    rid = raw_id()
    id_value = parse_int(rid)
    text = F.nullif(_field("text"), F.lit(""))
    idx = F.sequence(F.lit(1), F.size("names"))
    lowered = F.transform(F.col("names"), lambda x: F.lower(x))
    bound = F.array(*[F.array_position(lowered, F.lit(c)).cast("int") for c in BOUND_COLUMNS])
    others = F.filter(
        F.transform(idx, lambda i: F.struct(
            F.element_at("names", i).alias("key"),
            F.try_element_at(F.col("fields"), i).alias("value"),
            i.alias("pos"))),
        lambda e: ~F.array_contains(bound, e["pos"]) & (e["pos"] <= F.size("fields")))
    entries = F.transform(others, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    bad_id = F.when(rid.isNotNull() & (rid != F.lit("")) & id_value.isNull(),
                    F.array(F.struct(F.lit("id").alias("key"), rid.alias("value"))))
    corrupt = F.when(F.size("fields") != F.size("names"),
                     F.array(F.struct(F.lit("_corrupt_record").alias("key"), F.col("raw").alias("value"))))
    empty = F.array().cast("array<struct<key:string,value:string>>")
    all_entries = F.concat(entries, F.coalesce(bad_id, empty), F.coalesce(corrupt, empty))
    rescued = F.when(F.size(all_entries) > 0, F.to_json(F.map_from_entries(distinct_keys(distinct_keys(all_entries)))))
    return data.select(
        id_value.alias("id"), text.alias("text"), rescued.alias("_rescued_data"),
        F.col("file_path").alias("_source_file"), F.col("modified_at").alias("_source_modified_at"),
        F.col("record_no"), rid.alias("_raw_id"))


def bronze_csv(files: DataFrame, first_versions_only: bool = True, ingested_at: Column | None = None) -> DataFrame:
    """The bronze CSV table of landed files: ``id, text, _rescued_data, _source_file, _ingested_at``."""
    src = earliest_versions(files) if first_versions_only else files
    bound = bound_records(csv_records(src))
    stamp = F.current_timestamp() if ingested_at is None else ingested_at
    return bound.select("id", "text", "_rescued_data", "_source_file", stamp.alias("_ingested_at"))
