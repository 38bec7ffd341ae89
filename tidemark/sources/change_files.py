"""Reading change files into a stored schema without losing what does not fit it.

Files change over time: fields are added, renamed or written in another type. Each file is read in its
own columns and types. A value that its stored column can hold as it is lands there; any other value
goes into ``_rescued_data``, a JSON object of the original values by field name. So does every field
that the stored schema lacks, and ``_corrupt_record`` holds a line that is no record at all.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import SourceConfig
from tidemark.functions.records import fitted, json_object, record_fields
from tidemark.sources.csv_records import csv_records
from tidemark.sources.landing import distinct_keys
from tidemark.sources.sinks import is_file

RESCUED = "_rescued_data"
LINE = "value"


def _entry(name: Column | str, value: Column) -> Column:
    return F.struct((F.lit(name) if isinstance(name, str) else name).alias("name"), value.alias("value"))


def _rescued(entries: Column) -> Column:
    return F.when(F.size(entries) > 0, json_object(entries)).alias(RESCUED)


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _below(spark: SparkSession, source: SourceConfig) -> dict[str, str]:
    """Option that makes the folders between the landing folder and a file columns (``region=eu``)."""
    return {} if is_file(spark, source.path) else {"basePath": source.path}


def json_rows(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of JSON lines (column ``value``) that are not blank; further columns come from folder names.

    Field names compare exactly. What fits is told by :func:`tidemark.functions.records.fitted`: text only
    into text, whole numbers only into integers, and times only if written as in ISO 8601 with ``Z``.
    """
    folders = [c for c in lines.columns if c != LINE]
    own = [f for f in schema.fields if f.name not in folders]

    def value(name: Column | str) -> Column:
        return F.try_element_at("__fields", F.lit(name) if isinstance(name, str) else name)

    rows = lines.where(F.col(LINE).rlike(r"\S")).select(F.col(LINE).alias("__line"), record_fields(LINE).alias("__fields"), *map(_quoted, folders))
    columns = [(_quoted(f.name).try_cast(f.dataType) if f.name in folders else fitted(value(f.name), f.dataType)).alias(f.name)
               for f in schema.fields]
    typed = rows.select("__line", "__fields", *columns)

    # Most records land whole, with as many values as fields; only the others are searched for fields to rescue.
    landed = sum((_quoted(f.name).isNotNull().cast("int") for f in own), F.lit(0))
    names = F.array(*[F.lit(f.name) for f in own]).cast("array<string>")
    given = F.map_entries(F.map_filter("__fields", lambda _, v: ~F.is_variant_null(v)))
    others = F.transform(F.filter(given, lambda e: ~F.array_contains(names, e["key"])), lambda e: _entry(e["key"], F.to_json(e["value"])))
    empty = F.array(*[F.when(_quoted(f.name).isNull(), F.lit(f.name)) for f in own]).cast("array<string>")
    unfit = F.transform(F.filter(empty, lambda n: value(n).isNotNull() & ~F.is_variant_null(value(n))), lambda n: _entry(n, F.to_json(value(n))))
    corrupt = F.array(_entry("_corrupt_record", F.to_json(F.col("__line").cast("variant"))))
    rescued = F.when(F.col("__fields").isNull(), json_object(corrupt)) \
        .when(F.size("__fields") > landed, _rescued(F.concat(others, unfit)))
    return typed.select(*[_quoted(f.name) for f in schema.fields], rescued.alias(RESCUED))


def typed_rows(df: DataFrame, schema: T.StructType, leave: tuple[str, ...] = ()) -> DataFrame:
    """Rows of files that carry their own types. A value fits if it comes back the same from the stored type.

    Names compare ignoring case, as Spark reads columns. Columns named in ``leave`` are dropped.
    """
    found = {f.name.lower(): f for f in df.schema.fields}
    columns, odd = [], []
    for f in schema.fields:
        own = found.pop(f.name.lower(), None)
        if own is None:
            columns.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif own.dataType == f.dataType:
            columns.append(_quoted(own.name).alias(f.name))
        elif "map<" in own.dataType.simpleString():  # maps can't be compared
            columns.append(F.lit(None).cast(f.dataType).alias(f.name))
            odd.append(_quoted(own.name).alias(f.name))
        else:
            value = _quoted(own.name).try_cast(f.dataType)
            same = F.coalesce(value.try_cast(own.dataType) == _quoted(own.name), F.lit(False))
            columns.append(F.when(same, value).alias(f.name))
            odd.append(F.when(~same, _quoted(own.name)).alias(f.name))
    odd += [_quoted(f.name) for f in found.values() if f.name not in leave]
    rescued = F.nullif(F.to_json(F.struct(*odd)), F.lit("{}")) if odd else F.lit(None).cast("string")
    return df.select(*columns, rescued.alias(RESCUED))


def csv_rows(files: DataFrame, schema: T.StructType, source: SourceConfig) -> DataFrame:
    """Rows of whole CSV files, bound by each file's own header; further columns come from folder names."""
    folders = [c for c in files.columns if c not in ("file_path", "modified_at", "size_bytes", "content")]
    rows = csv_records(files).where("record_no >= 1").select("file_path", "names", "fields", "raw")
    if folders:
        rows = rows.join(files.select("file_path", *folders).withColumnRenamed("file_path", "__path"), F.col("file_path") == F.col("__path"))
    options = source.reader_options()
    names = F.transform("names", lambda n: F.lower(n))

    def text(name: str) -> Column:
        place = F.array_position(names, F.lit(name.lower()))
        return F.nullif(F.when(place > 0, F.get("fields", (place - 1).cast("int"))), F.lit(options.get("nullValue", "")))

    def typed(f: T.StructField) -> Column:
        if isinstance(f.dataType, T.TimestampType) and "timestampFormat" in options:
            return F.try_to_timestamp(text(f.name), F.lit(options["timestampFormat"]))
        return text(f.name) if isinstance(f.dataType, T.StringType) else F.trim(text(f.name)).try_cast(f.dataType)

    own = [f for f in schema.fields if f.name not in folders]
    bound = F.array(*[F.array_position(names, F.lit(f.name.lower())).cast("int") for f in own]).cast("array<int>")
    given = F.filter(F.transform("fields", lambda v, i: F.struct(F.get("names", i).alias("key"), v.alias("value"), (i + 1).alias("place"))),
                     lambda e: e["key"].isNotNull() & ~F.array_contains(bound, e["place"]))
    entries = F.transform(given, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))

    def also(condition: Column, key: str, value: Column) -> Column:
        entry = F.struct(F.lit(key).alias("key"), value.alias("value"))
        return F.when(condition, F.array(entry)).otherwise(F.array().cast("array<struct<key:string,value:string>>"))

    unfit = [also((F.trim(text(f.name)) != "") & typed(f).isNull(), f.name, text(f.name)) for f in own]
    broken = also(F.size("fields") != F.size("names"), "_corrupt_record", F.col("raw"))
    every = distinct_keys(distinct_keys(F.concat(entries, *unfit, broken)))
    columns = [(_quoted(f.name).try_cast(f.dataType) if f.name in folders else typed(f)).alias(f.name) for f in schema.fields]
    return rows.select(*columns, F.when(F.size(every) > 0, F.to_json(F.map_from_entries(every))).alias(RESCUED))


def _merging(spark: SparkSession, source: SourceConfig, paths: list[str]) -> list[DataFrame]:
    """The files as few DataFrames, each of files whose types agree: lists that don't merge are halved."""
    try:
        reader = spark.read.format(source.format).options(**source.reader_options()).options(**_below(spark, source))
        return [reader.option("mergeSchema", "true").load(paths)]
    except PySparkException:
        if len(paths) == 1:
            raise
        half = len(paths) // 2
        return _merging(spark, source, paths[:half]) + _merging(spark, source, paths[half:])


def read_change_files(spark: SparkSession, source: SourceConfig, paths: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the files at ``paths`` in the columns of ``schema`` and ``_rescued_data``."""
    leave = (source.file_column,) if source.file_column else ()
    if source.format == "json":
        whole = source.options.get("multiLine", "false").lower() == "true"
        return json_rows(spark.read.options(**_below(spark, source)).text(paths, wholetext=whole).drop(*set(leave) - set(schema.names)), schema)
    if source.format == "csv":
        files = spark.read.format("binaryFile").options(**_below(spark, source)).load(paths) \
            .withColumnsRenamed({"path": "file_path", "modificationTime": "modified_at", "length": "size_bytes"})
        return csv_rows(files, schema, source)
    out = None
    for df in _merging(spark, source, sorted(paths)):
        rows = typed_rows(df, schema, leave)
        out = rows if out is None else out.unionByName(rows)
    return out


def grown_schema(spark: SparkSession, source: SourceConfig) -> T.StructType:
    """The configured columns, and a column for every further field that the files hold now.

    A field whose name differs from a column's in case only gets none. JSON fields take the type that
    all their values share, or STRING.
    """
    known = list(source.schema.fields) if source.schema is not None else []
    if source.format == "json":
        lines = spark.read.options(**_below(spark, source)).text(source.path)
        found = [f for f in lines.schema.fields if f.name != LINE]
        fields = lines.select(F.explode(F.map_entries(record_fields(LINE))).alias("e")).where(~F.is_variant_null("e.value"))
        types = fields.groupBy("e.key").agg(F.schema_of_variant_agg("e.value").alias("type")).orderBy("key").collect()
        found += [T.StructField(r.key, _column_type(r.type)) for r in types]
    else:
        reader = spark.read.format(source.format).options(**source.reader_options())
        found = reader.load(source.path).schema.fields
    for f in found:
        if f.name.lower() not in {k.name.lower() for k in known} and (source.schema is None or f.name != source.file_column):
            known.append(f)
    return T.StructType(known)


def _column_type(variant: str) -> T.DataType:
    """Column type for the type that a field's values share."""
    if "VARIANT" in variant or "VOID" in variant:
        return T.StringType()
    kind = T.StructType.fromDDL(f"x {variant.replace('OBJECT<', 'STRUCT<')}")[0].dataType
    return T.DecimalType(38, kind.scale) if isinstance(kind, T.DecimalType) else kind
