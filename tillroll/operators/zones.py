"""Storage zones under one root: raw CSV, curated Parquet, date-partitioned landing.

A storage root (a local folder, HDFS or object-store URI) holds zones as
top-level prefixes: ``raw/`` for data as it arrived, ``staging/`` for
landed lines and ``curated/`` for the aggregate. Publishing replaces a
zone's content; landing appends into ``year=/month=/day=`` folders so
readers prune partitions by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.files import overwrite_parquet, read_csv_text, write_csv

ZONES = ("raw", "staging", "curated")
PARTITION_COLUMNS = ["year", "month", "day"]
MAX_RECORDS_PER_FILE = 5_000_000


def zone_path(root: str, zone: str) -> str:
    return f"{root.rstrip('/')}/{zone}"


def publish_zones(
    raw: DataFrame, curated: DataFrame, root: str, raw_name: str = "invoice_lines",
    curated_name: str = "daily_country",
) -> DataFrame:
    """Write ``raw`` as CSV under ``root/raw/`` and ``curated`` as Parquet under ``root/curated/``.

    Each write replaces the dataset, so a rerun never adds rows. Read the raw
    zone with ``empty_text`` to get back exactly what was written. Returns one
    row per zone with the number of rows read back from it.
    """
    spark = raw.sparkSession
    raw_at = f"{zone_path(root, 'raw')}/{raw_name}"
    curated_at = f"{zone_path(root, 'curated')}/{curated_name}"
    write_csv(raw, raw_at)
    overwrite_parquet(curated, curated_at)
    raw_back = read_csv_text(spark, raw_at, columns=raw.columns, multi_line=True, empty_text=True)
    curated_back = spark.read.parquet(curated_at)
    return raw_back.agg(F.lit("raw").alias("zone"), F.count(F.lit(1)).alias("row_count")).unionByName(
        curated_back.agg(F.lit("curated").alias("zone"), F.count(F.lit(1)).alias("row_count"))
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _zone_files(spark: SparkSession, path: str) -> DataFrame:
    # binaryFile lists files with Spark's parallel file index and skips
    # hidden and marker files (names starting with '.' or '_'); the content
    # column is not selected, so no file is read.
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def zone_inventory(spark: SparkSession, root: str, zones: tuple[str, ...] = ZONES) -> DataFrame:
    """For each zone: status (Ready or Missing), files, bytes and last change.

    A zone is Ready when it holds at least one data file; a Missing zone
    reports 0 files, 0 bytes and a NULL time.
    """
    parts = []
    for zone in zones:
        path = zone_path(root, zone)
        if _exists(spark, path):
            files = _zone_files(spark, path)
            summary = files.agg(
                F.count(F.lit(1)).alias("files"),
                F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
                F.max("modificationTime").cast("timestamp_ntz").alias("last_modified"),
            )
        else:
            summary = spark.range(1).select(
                F.lit(0).cast("bigint").alias("files"),
                F.lit(0).cast("bigint").alias("bytes"),
                F.lit(None).cast("timestamp_ntz").alias("last_modified"),
            )
        parts.append(
            summary.select(
                F.lit(zone).alias("zone"),
                F.when(F.col("files") > 0, "Ready").otherwise("Missing").alias("status"),
                "files",
                "bytes",
                F.when(F.col("files") > 0, F.col("last_modified")).alias("last_modified"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_date_partitions(df: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` of ``date_col``; NULL for a NULL date."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def land_by_date(df: DataFrame, location: str, date_col: str = "invoice_date") -> None:
    """Append rows into ``year=YYYY/month=MM/day=DD`` folders of their date.

    Month and day folders are zero-padded. Rows with a NULL date land in
    Spark's default NULL partition. Earlier partitions are kept.
    """
    d = F.col(date_col)
    out = df.withColumns(
        {
            "year": F.year(d).cast("string"),
            "month": F.lpad(F.month(d).cast("string"), 2, "0"),
            "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        }
    )
    # Rebalance on the partition columns so each day is written by few tasks
    # (few files per folder); adaptive execution splits a day too big for one.
    (
        out.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(location)
    )


def _partition_schema(data_schema: T.StructType) -> T.StructType:
    fields = [f for f in data_schema.fields if f.name not in PARTITION_COLUMNS]
    return T.StructType(fields + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS])


def _day_of(year: Column, month: Column, day: Column) -> Column:
    return F.make_date(year, month, day)


def read_date_range(
    spark: SparkSession,
    location: str,
    data_schema: T.StructType,
    start: dt.date,
    end: dt.date,
    date_col: str = "invoice_date",
) -> DataFrame:
    """Rows landed by :func:`land_by_date` whose date lies in ``[start, end]``.

    The range is also stated on the partition columns, so only the folders
    of those days are listed and read.
    """
    df = spark.read.schema(_partition_schema(data_schema)).parquet(location)
    part_day = _day_of(F.col("year"), F.col("month"), F.col("day"))
    in_folders = part_day.between(F.lit(start), F.lit(end))
    return df.where(in_folders & F.col(date_col).between(F.lit(start), F.lit(end)))
