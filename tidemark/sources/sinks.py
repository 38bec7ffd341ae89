"""Writers: declared target tables, overwritten materialized views and appended bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def declare_table(spark: SparkSession, name: str, path: str, schema: T.StructType, comment: str) -> None:
    """Register an external Parquet table at ``path`` with a comment, before anything is written.

    Dropping an earlier registration of the same name only forgets its metadata; no data is removed.
    A plain name is taken in the current database, so a temporary view of that name is left alone.
    """
    if "." not in name:
        name = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema, description=comment)


def register_table(spark: SparkSession, name: str, path: str, comment: str) -> None:
    """Give the Parquet table stored at ``path`` a name in the catalog, taking it from an older one.

    Only the older registration is dropped; its files stay.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    quoted = [text.replace("\\", "\\\\").replace("'", "\\'") for text in (comment, path)]
    spark.sql(f"CREATE TABLE {name} USING parquet COMMENT '{quoted[0]}' LOCATION '{quoted[1]}'")
    if any("=" in folder for folder in subfolders(spark, path)):
        spark.catalog.recoverPartitions(name)


def overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` over ``path`` and return the stored table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that hold a completed Spark write."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for st in fs.listStatus(hpath):
        if st.isDirectory():
            name = st.getPath().getName()
            if not name.startswith(("_", ".")) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, such as those of a partitioned write."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark names files in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options for a file stream over ``path``.

    File streams watch folders; a single file is watched as its folder filtered to that file name.
    """
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, {"pathGlobFilter": name}
    return path, {}
