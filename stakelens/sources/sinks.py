"""Writers for the job outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding data files or partition folders.

    Checked through the Hadoop file system of the path, so it works for any
    cluster storage.  Names starting with ``_`` or ``.`` (commit markers,
    checksums) do not count.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def is_partitioned(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the table at ``path`` has a folder for each value of ``column``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return any(f.getPath().getName().startswith(f"{column}=") for f in files)


def newest_finished(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The highest number of the finished tables ``<path>/<number>``, below ``before`` if given; null if there is none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    numbers = sorted((int(name) for name in names if name.isdigit() and (before is None or int(name) < before)), reverse=True)
    return next((n for n in numbers if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))), None)


def write_parquet(df: DataFrame, path: str, *, skip_empty: bool = False, mode: str = "overwrite",
                  partition_by: Sequence[str] = (), compression: str = "snappy") -> bool:
    """Write ``df`` as Parquet; with ``skip_empty`` nothing is written for no rows.

    Returns whether anything was written.
    """
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def write_csv(df: DataFrame, path: str, *, date_columns: Sequence[str] = (), single_file: bool = True) -> None:
    """CSV with a header row and no index column, overwriting.

    Date columns are written as midnight UTC timestamps
    (``YYYY-MM-DD 00:00:00+00:00``), the form the daily series has always
    used.  ``single_file`` is for period-level series (one row per day); its
    rows are in order of the date columns.
    """
    out = df.coalesce(1).sortWithinPartitions(*date_columns) if single_file and date_columns else df
    for c in date_columns:
        out = out.withColumn(c, F.concat(F.date_format(F.col(c), "yyyy-MM-dd"), F.lit(" 00:00:00+00:00")))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
