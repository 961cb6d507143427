"""Keep the per-country daily aggregate current as invoice files land.

Invoice files arrive in a landing folder over time, and a late file can
add lines to days already reported. Exact distinct invoice counts cannot be
updated by adding per-file counts (an invoice may span files), so each
micro-batch is handled in ``foreachBatch`` in four idempotent steps:

1. the batch's clean lines are reduced to one partial row per
   ``(invoice_date, country, invoice_no)`` (its line count and exact revenue
   parts) and written to a partial store partitioned by
   ``(invoice_month, batch_id, kind)``, overwriting only those partitions; a
   month folder per batch keeps the file count low even when late lines
   touch many days;
2. a touched month holding more than ``compact_after`` live batch folders is
   compacted: its live partials are merged into one row per invoice and day
   and written as the month's ``kind=compact`` folder of this batch, which
   supersedes that month's folders of this and earlier batches, so the
   folders read per month stay bounded however long the stream runs;
3. the days the batch touches are re-aggregated from the store, reading
   only the live folders of their months and then only those days' rows:
   revenue parts merge exactly, line counts add up, and invoices are
   counted distinct across batches;
4. the months of those days, with their other days as they were, are written
   to new folders of the output. Then a small index is written that names the
   folder in force for each month. Folders are never changed once an index
   names them, and readers take the latest complete index, so they see whole
   updates only.

A batch whose index is complete is not processed again. Replaying one that
failed earlier writes the same folders with the same rows, and the file
source's checkpoint records which files were taken, so a restart continues
where it stopped. A source file delivered again, under whatever name, is
recognised by its source_file and the checksum of its rows, and left out; the
register of deliveries lies beside the store. The checkpoint, the store and the
output belong together: batch ids restart at 0 with a new checkpoint.
Superseded folders are never read again; a retention rule of the storage may
remove them once no reader is older than they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import exact_sum_parts, merge_exact_sums
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.normalize import prepare_lines
from tillroll.schemas import CURATED_COLUMNS, CURATED_SCHEMA, LANDED_SCHEMA
from tillroll.sources.files import hadoop_fs

STORE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue_exact", T.DecimalType(38, 8)),
        T.StructField("revenue_special", T.DoubleType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("invoice_month", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
    ]
)

# Which deliveries of source files each batch took (kind "own"), or all up to that batch ("all").
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("checksum", T.DecimalType(38, 0)),
        T.StructField("_landed_as", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
LANDED_AS = "_landed_as"

# The output's index: the version (batch) that wrote each month's current rows.
INDEX_SCHEMA = T.StructType(
    [T.StructField("invoice_month", T.StringType()), T.StructField("month_version", T.LongType())]
)

STORE_PARTITIONS = ["invoice_month", "batch_id", "kind"]

# A month is compacted once it holds more than this many live batch folders.
COMPACT_AFTER = 16
# Files this much older than the newest one still count; Spark's own default is a week.
MAX_FILE_AGE = "3650d"


def _dynamic_overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    # Rebalance on the partition columns so each partition gets few files;
    # adaptive execution splits a partition too big for one task.
    (
        df.hint("rebalance", *partitions)
        .sortWithinPartitions(*partitions, "invoice_date")  # lets readers of a day skip row groups
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def invoice_partials(lines: DataFrame) -> DataFrame:
    """Clean lines reduced to one row per day, country and invoice."""
    clean = clean_lines(prepare_lines(lines))
    return clean.groupBy("invoice_date", "country", "invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        *exact_sum_parts("line_revenue", "revenue_exact", "revenue_special"),
    )


def aggregate_partials(partials: DataFrame) -> DataFrame:
    """Partials of any number of batches merged into the daily aggregate."""
    return (
        partials.groupBy("country", "invoice_date")
        .agg(
            merge_exact_sums("revenue_exact", "revenue_special").alias("total_revenue"),
            F.count_distinct("invoice_no").alias("order_count"),
            F.sum("lines").cast("bigint").alias("line_count"),
        )
        .select(*CURATED_COLUMNS)
    )


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def merge_partials(partials: DataFrame) -> DataFrame:
    """Partials of several batches merged into one row per day, country and invoice.

    Decimal parts add exactly and special parts keep IEEE semantics, so the
    merged rows aggregate to the same totals as the rows they replace.
    """
    return partials.groupBy("invoice_date", "country", "invoice_no").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue_exact").cast("decimal(38,8)").alias("revenue_exact"),
        F.sum("revenue_special").alias("revenue_special"),
    )


def _store_rows(spark: SparkSession, store: str, months: list[str]) -> DataFrame:
    paths = [f"{store.rstrip('/')}/invoice_month={m}" for m in months]
    return spark.read.option("basePath", store).schema(STORE_SCHEMA).parquet(*paths)


def _live_folders(spark: SparkSession, store: str, months: list[str]) -> dict[str, tuple[int, set]]:
    """Per month, the batch of its latest compaction (-1 if none) and its live batches."""
    found = {}
    for month in months:
        # Folder names tell all, so no row is read.
        fs, pattern, _ = hadoop_fs(spark, f"{store.rstrip('/')}/invoice_month={month}/batch_id=*/kind=*")
        batches = {"batch": set(), "compact": {-1}}
        for status in fs.globStatus(pattern):
            folder = status.getPath()
            kind = folder.getName().removeprefix("kind=")
            batches[kind].add(int(folder.getParent().getName().removeprefix("batch_id=")))
        compacted = max(batches["compact"])
        found[month] = (compacted, {b for b in batches["batch"] if b > compacted})
    return found


def _live_rows(store_rows: DataFrame, folders: dict[str, tuple[int, set]]) -> DataFrame:
    month, batch, kind = F.col("invoice_month"), F.col("batch_id"), F.col("kind")
    keep = F.lit(False)
    for m, (compacted, _) in folders.items():
        in_force = ((kind == "compact") & (batch == compacted)) | ((kind == "batch") & (batch > compacted))
        keep = keep | ((month == m) & in_force)
    # Partition filters only: folders that are not live are never opened.
    return store_rows.where(keep)


def _compact(spark: SparkSession, store: str, batch_id: int, folders: dict, compact_after: int) -> dict:
    crowded = sorted(m for m, (_, live) in folders.items() if len(live) > compact_after)
    if not crowded:
        return folders
    live = _live_rows(_store_rows(spark, store, crowded), {m: folders[m] for m in crowded})
    merged = merge_partials(live).withColumns(
        {
            "invoice_month": _month(F.col("invoice_date")),
            "batch_id": F.lit(batch_id).cast("bigint"),
            "kind": F.lit("compact"),
        }
    )
    _dynamic_overwrite(merged.select(*STORE_SCHEMA.names), store, *STORE_PARTITIONS)
    return {**folders, **{m: (batch_id, set()) for m in crowded}}


def _known_deliveries(spark: SparkSession, register: str, batch_id: int) -> DataFrame:
    """Deliveries of all batches before ``batch_id``."""
    fs, pattern, _ = hadoop_fs(spark, f"{register}/kind=all/batch_id=*")
    merged = [int(s.getPath().getName().removeprefix("batch_id=")) for s in fs.globStatus(pattern) or []]
    latest = max((b for b in merged if b < batch_id), default=-1)
    in_force = ((F.col("kind") == "all") & (F.col("batch_id") == latest)) | (
        (F.col("kind") == "own") & (F.col("batch_id") > latest) & (F.col("batch_id") < batch_id)
    )
    return spark.read.schema(DELIVERY_SCHEMA).parquet(register).where(in_force)


def _note_deliveries(deliveries: DataFrame, batch_id: int, kind: str, register: str) -> None:
    named = deliveries.withColumns({"kind": F.lit(kind), "batch_id": F.lit(batch_id).cast("bigint")})
    writer = named.select(*DELIVERY_SCHEMA.names).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("kind", "batch_id").parquet(register)


def _new_deliveries(batch: DataFrame, batch_id: int, register: str, merge_after: int) -> DataFrame:
    """Lines of the source files that were not delivered before with the same rows.

    Earlier deliveries are looked up in ``register``, which gets those of this
    batch as well. Of two deliveries in the batch itself, told apart by the
    file that they landed in, the first by name stays. Every ``merge_after``
    batches the register is merged into one folder, so few folders are read.
    """
    spark = batch.sparkSession
    if LANDED_AS not in batch.columns:
        batch = batch.withColumn(LANDED_AS, F.lit(""))
    row = F.xxhash64(*[c for c in batch.columns if c != LANDED_AS]).cast("decimal(38,0)")
    sums = [F.count(F.lit(1)).alias("lines"), F.sum(row).alias("checksum")]
    delivered = (
        batch.groupBy("source_file", LANDED_AS).agg(*sums)
        .groupBy("source_file", "lines", "checksum").agg(F.min(LANDED_AS).alias(LANDED_AS))
    )
    _note_deliveries(delivered, batch_id, "own", register)
    own = spark.read.schema(DELIVERY_SCHEMA).parquet(register).where(
        (F.col("kind") == "own") & (F.col("batch_id") == batch_id)
    )
    known = _known_deliveries(spark, register, batch_id)
    if batch_id % merge_after == merge_after - 1:
        _note_deliveries(known.unionByName(own), batch_id, "all", register)
    new = own.join(known, ["source_file", "lines", "checksum"], "left_anti").select("source_file", LANDED_AS)
    mine = new.select(F.col("source_file").alias("_source"), F.col(LANDED_AS).alias("_landed"))
    same = F.col("source_file").eqNullSafe(F.col("_source")) & (F.col(LANDED_AS) == F.col("_landed"))
    return batch.join(mine, same, "left_semi").drop(LANDED_AS)


def _complete_versions(spark: SparkSession, output: str) -> list[int]:
    """Batches whose index of the output is complete."""
    fs, pattern, _ = hadoop_fs(spark, f"{output.rstrip('/')}/index/version=*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return sorted(int(s.getPath().getParent().getName().removeprefix("version=")) for s in found)


def _months_in_force(spark: SparkSession, output: str) -> dict[str, int]:
    """For each month, the version whose folder holds its current rows."""
    versions = _complete_versions(spark, output)
    if not versions:
        return {}
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{output.rstrip('/')}/index/version={versions[-1]}")
    return {r.invoice_month: r.month_version for r in index.collect()}


def _month_rows(spark: SparkSession, output: str, months: dict[str, int]) -> DataFrame:
    if not months:
        return spark.createDataFrame([], CURATED_SCHEMA)
    folders = [f"{output.rstrip('/')}/months/version={v}/invoice_month={m}" for m, v in sorted(months.items())]
    return spark.read.schema(CURATED_SCHEMA).parquet(*folders).select(*CURATED_COLUMNS)


def _publish(daily: DataFrame, days: list[dt.date], batch_id: int, output: str) -> None:
    """Show readers ``daily`` as the rows of ``days``, all at once."""
    spark = daily.sparkSession
    in_force = _months_in_force(spark, output)
    touched = {d.strftime("%Y-%m") for d in days}
    before = _month_rows(spark, output, {m: v for m, v in in_force.items() if m in touched})
    rows = before.where(~F.col("invoice_date").isin(days)).unionByName(daily)
    # A month has one row per country and day, so it fits a task.
    (
        rows.withColumn("invoice_month", _month(F.col("invoice_date")))
        .repartition(min(len(touched), spark.sparkContext.defaultParallelism), "invoice_month")
        .write.mode("overwrite")
        .partitionBy("invoice_month")
        .parquet(f"{output.rstrip('/')}/months/version={batch_id}")
    )
    index = sorted({**in_force, **{m: batch_id for m in touched}}.items())
    spark.createDataFrame(index, INDEX_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{output.rstrip('/')}/index/version={batch_id}"
    )


def process_batch(
    batch: DataFrame, batch_id: int, store: str, output: str, compact_after: int = COMPACT_AFTER
) -> None:
    """Fold one batch of landed lines into the store and publish the days that it changes."""
    spark = batch.sparkSession
    if batch_id in _complete_versions(spark, output):
        return
    fresh = _new_deliveries(batch, batch_id, f"{store.rstrip('/')}-deliveries", compact_after)
    partials = invoice_partials(fresh).withColumns(
        {
            "invoice_month": _month(F.col("invoice_date")),
            "batch_id": F.lit(batch_id).cast("bigint"),
            "kind": F.lit("batch"),
        }
    )
    partials = partials.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # At most one value per calendar day in the batch's data.
        days = [r.invoice_date for r in partials.select("invoice_date").distinct().collect()]
        if not days:
            return
        _dynamic_overwrite(partials.select(*STORE_SCHEMA.names), store, *STORE_PARTITIONS)
    finally:
        partials.unpersist()
    months = sorted({d.strftime("%Y-%m") for d in days})
    folders = _compact(spark, store, batch_id, _live_folders(spark, store, months), compact_after)
    rows = _live_rows(_store_rows(spark, store, months), folders)
    _publish(aggregate_partials(rows.where(F.col("invoice_date").isin(days))), days, batch_id, output)


def start(
    spark: SparkSession,
    landing: str,
    store: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    compact_after: int = COMPACT_AFTER,
    max_file_age: str = MAX_FILE_AGE,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the stream over Parquet files landing at ``landing``.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running and picks up new files every ``interval``. A month's store
    folders are compacted once more than ``compact_after`` batches have
    written to it since its last compaction.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing).select("*", F.col("_metadata.file_path").alias(LANDED_AS))
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: process_batch(df, bid, store, output, compact_after)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """The daily aggregate as the latest finished update left it; empty before the first one.

    The rows stay those of that update, however late they are read.
    """
    return _month_rows(spark, output, _months_in_force(spark, output))
