"""Land clickstream events into a date-partitioned raw zone, each event once.

Events are read as a stream of files in the order they were received. In
each micro-batch the first receipt of every ``event_id`` is kept, and
events already stored are removed with an anti join on ``event_id`` alone,
since a redelivery may be dated another day. Stored files are sorted by
``event_id`` and only the range of the batch's ids is read back, so row
groups of older ids are skipped where ids grow with time. The batch is then
appended under ``year=/month=/day=`` of ``event_ts``, so a late event goes to
the day it happened. A replayed batch finds its events stored and adds none.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.clickstream import distinct_events
from tillroll.schemas import WEB_EVENT_SCHEMA
from tillroll.sources.files import hadoop_fs
from tillroll.streaming.incremental import MAX_FILE_AGE

PARTITIONS = ["year", "month", "day"]

LANDED_EVENT_SCHEMA = T.StructType(
    WEB_EVENT_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in PARTITIONS]
)


def _with_day(df: DataFrame) -> DataFrame:
    ts = F.col("event_ts")
    return df.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})


def read_landed(spark: SparkSession, zone: str) -> DataFrame:
    """All stored events with integer partition columns."""
    return spark.read.schema(LANDED_EVENT_SCHEMA).parquet(zone)


def process_batch(batch: DataFrame, batch_id: int, zone: str) -> None:
    """Append the batch's new events to the zone."""
    spark = batch.sparkSession
    fresh = _with_day(distinct_events(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lowest, highest = fresh.agg(F.min("event_id"), F.max("event_id")).first()
        new = fresh
        fs, at, _ = hadoop_fs(spark, zone)
        if fs.exists(at):
            stored = read_landed(spark, zone).where(F.col("event_id").between(lowest, highest))
            new = fresh.join(stored.select("event_id"), "event_id", "left_anti")
        out = new.select(*LANDED_EVENT_SCHEMA.names).hint("rebalance", *PARTITIONS)
        out = out.sortWithinPartitions(*PARTITIONS, "event_id")
        out.write.mode("append").partitionBy(*PARTITIONS).parquet(zone)
    finally:
        fresh.unpersist()


def start(
    spark: SparkSession,
    source: str,
    zone: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1_000,
    max_file_age: str = MAX_FILE_AGE,
) -> StreamingQuery:
    """Start landing events from Parquet files arriving at ``source``.

    A backlog is taken ``max_files_per_trigger`` files at a time.
    """
    reader = spark.readStream.schema(WEB_EVENT_SCHEMA).option("maxFileAge", max_file_age)
    events = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: process_batch(df, bid, zone)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
