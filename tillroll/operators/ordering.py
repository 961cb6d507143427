"""Global row positions for sorted output without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned and sorted by Spark, each
partition is saved as it is, its row count is taken (one small row per partition), and a
row's position is the number of rows in earlier partitions plus its index
within its own partition. The only driver-side data is the per-partition
count table, whose size is the partition count, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.catalog import shared_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` by ``order`` and add a 1-based bigint ``name`` column.

    Rows that tie on ``order`` take consecutive positions in an unspecified
    order among themselves. The broadcast join keeps the sorted partitions
    in place, so rows come out in position order without a second sort.
    """
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    # Sorted twice, rows could fall into other partitions the second time.
    tagged = (
        df.orderBy(*order)
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = counts.withColumn(
        "_pos_offset",
        F.coalesce(
            F.sum("_pos_n").over(
                Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pos_part", "_pos_offset")
    local_index = F.col("_pos_id") - F.shiftleft(F.col("_pos_part").cast("bigint"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, (F.col("_pos_offset") + local_index + 1).cast("bigint"))
        .drop("_pos_part", "_pos_id", "_pos_offset")
    )
