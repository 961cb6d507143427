"""Shuffling a corpus into shards with a two-pass external shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.catalog import work_dir

#: Bytes of text that one task shuffles in memory.
BUCKET_BYTES = 32 * 2**20


def _draws(key: Column, first: int, last: int, seed: int) -> Column:
    """For each shard number from ``first`` to ``last``, a random draw by key, with the number."""
    return F.transform(
        F.sequence(F.lit(first), F.lit(last)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("draw"), s.alias("shard")),
    )


def shuffle_to_shards(
    docs: DataFrame,
    shards: int,
    path: str | None = None,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` in a random order, spread over ``shards`` folders.

    ``docs`` has ``doc_id`` and ``text``; all columns are written. The first
    pass scatters rows into buckets by seeded hashes. Each shard has as many
    buckets as keep one near ``bucket_bytes``, so a bucket fits into a task's
    memory at any corpus size. The second pass puts each bucket into a random
    order (Fisher-Yates, seeded by the bucket) and writes it to ``path`` (by
    default a new folder in the cluster's shared one), partitioned by shard.

    The shard depends only on doc_id, ``shards`` and ``seed``: every shard
    draws a number for the id and the highest draw wins. With one more shard,
    rows move only into the new one, and ``grown_shard`` tells which.

    Returns the written table, one row per document: doc (the whole row), size
    (bytes of text plus 16 of framing), text_crc32, shard, slot (place in the
    shard, from 0 without gaps), grown_shard. Null texts count as empty. Rows
    without an id share one shard, spread over its buckets by text.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = int(total / shards // bucket_bytes) + 1

    key = F.col("doc_id")
    best = F.array_max(_draws(key, 0, shards - 1, seed))
    added = _draws(key, shards, shards, seed)[0]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        best.alias("best"),
        added.alias("added"),
    ).select(
        "doc",
        "size",
        "text_crc32",
        F.col("best.shard").alias("shard"),
        F.greatest("best", "added")["shard"].alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "doc.doc_id", "text_crc32"), F.lit(buckets))
        .cast("int")
        .alias("bucket"),
    )

    def in_random_order(bucket: pa.Table) -> pa.Table:
        # Rows arrive in any order; a fixed one first makes reruns agree.
        ids = bucket.column("doc").combine_chunks().field("doc_id")
        order = pa.table({"id": ids, "crc": bucket.column("text_crc32")})
        order = pc.sort_indices(order, sort_keys=[("id", "ascending"), ("crc", "ascending")])
        name = [seed, bucket.column("shard")[0].as_py(), bucket.column("bucket")[0].as_py()]
        places = np.random.default_rng(name).permutation(len(bucket))
        return bucket.take(order.take(pa.array(places))).append_column(
            "position", pa.array(np.arange(len(bucket), dtype=np.int64))
        )

    schema = StructType([*rows.schema, StructField("position", LongType())])
    path = path or work_dir(spark, "shards")
    rows.groupBy("shard", "bucket").applyInArrow(in_random_order, schema).write.partitionBy(
        "shard"
    ).parquet(path)

    written = spark.read.schema(schema).parquet(path)
    before = Window.partitionBy("in_shard").orderBy("in_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        written.groupBy(F.col("shard").alias("in_shard"), F.col("bucket").alias("in_bucket"))
        .count()
        .withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    )
    return written.join(
        starts, (F.col("shard") == F.col("in_shard")) & (F.col("bucket") == F.col("in_bucket"))
    ).select(
        "doc", "size", "text_crc32", "shard", (F.col("start") + F.col("position")).alias("slot"), "grown_shard"
    )
