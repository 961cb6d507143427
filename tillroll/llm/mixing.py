"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.llm.staging import running_total, word_count

#: Rows that one task orders at a time, on average.
ROWS_PER_RANGE = 50_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float], budget_ratio: float, max_repeats: int
) -> DataFrame:
    """The number of words that each source gives to the mix.

    ``sizes`` has one row per source: source, source_size. Sources take the
    ``weights`` in turn, in code point order with null last, and share
    ``budget_ratio`` times all words in proportion. No source gives more than
    ``max_repeats`` times its words; what it can't give goes to the others by
    weight. Sources are filled up in the order in which they reach that limit,
    so one pass over the (one row per source) table settles all targets.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_ratio)))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(onwards),
        )
        .withColumn("order", F.row_number().over(by_limit))
    )
    # From the first source on that stays below its limit, all do, at its level.
    below = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("order", "level"))
    filled = filled.withColumn("first_open", F.min(below).over(everything))
    return filled.select(
        "source",
        "source_size",
        F.when(F.col("order") >= F.col("first_open.order"), F.col("first_open.level") * F.col("weight"))
        .otherwise(F.col("limit"))
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_ratio: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    row_id: Column | None = None,
) -> DataFrame:
    """Choose how often each document enters a mix with the wanted shares of sources.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Targets come from :func:`source_targets`. Each source queues its documents
    in a seeded random order, up to ``max_repeats`` times over. A document's
    virtual finish time is the number of words its source has queued through
    its middle word, divided by the source's target. All queues are then merged
    by finish time, and the merged queue ends where it reaches the budget.
    Documents go in whole, so a source ends about half a document from its
    target at most.

    Returns one row per input row: doc_id, size (words), source_size, target,
    taken (words, repeats counted), finish_time (of the first copy; null where
    the source has no words), row_id. Null texts and texts without words have
    size 0 and add nothing. Null is a source of its own. Results depend only
    on the rows and ``seed``, not on how the rows are partitioned.
    """
    row_id = F.monotonically_increasing_id() if row_id is None else row_id
    rows = save(
        docs.select(
            row_id.alias("row_id"),
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text").alias("place"),
        ),
        "document-sizes",
    )
    n_ranges = rows.count() // ROWS_PER_RANGE + 1
    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = save(source_targets(by_source, weights, budget_ratio, max_repeats), "source-targets")
    # The upper 32 bits of the random place, cut into equal ranges.
    slot = F.floor((F.shiftright("place", 32) + F.lit(2**31)) * F.lit(n_ranges) / F.lit(2.0**32))
    queued = running_total(
        rows.withColumn("slot", slot), "source", "slot", ["place", "doc_id", "row_id"], "size"
    )
    named = targets.withColumnRenamed("source", "name")
    queued = save(
        queued.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
            "row_id", "doc_id", "size", "place", "source_size", "target", "through"
        ),
        "queues",
    )
    finish_time = (F.col("through") - F.col("size") / 2) / F.col("target")
    copies = (
        queued.where("size > 0 AND target > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("copy"))
        .withColumn("finish", finish_time + F.col("copy") * F.col("source_size") / F.col("target"))
        # Finish times beyond 1 are past the source's target; the last range holds them all.
        .withColumn("range", F.floor(F.least("finish", F.lit(1.5)) * F.lit(100 * n_ranges)))
    )
    budget = budget_ratio * (targets.agg(F.sum("source_size")).first()[0] or 0)
    ends = Window.orderBy("range")
    end = (
        copies.groupBy("range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("range_end", F.sum("range_size").over(ends))
        .select("range", (F.lit(float(budget)) - F.col("range_end") + F.col("range_size")).alias("room"))
        .where("room > 0")
        .agg(F.max(F.struct("range", "room")).alias("end"))
        .first()
        .end
    )
    last_range, room = (end.range, end.room) if end else (0, 0.0)
    in_order = Window.partitionBy("range").orderBy("finish", "place", "doc_id", "row_id", "copy")
    # The merged queue ends within this one range, at the document nearest to the budget.
    at_the_end = (
        copies.where(F.col("range") == last_range)
        .withColumn("queued", F.sum("size").over(in_order) - F.col("size") / 2)
        .where(F.col("queued") <= room)
    )
    taken = (
        copies.where(F.col("range") < last_range)
        .select("row_id", "size")
        .unionByName(at_the_end.select("row_id", "size"))
        .groupBy("row_id")
        .agg(F.sum("size").alias("taken"))
    )
    return queued.join(taken, "row_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.when(F.col("target") > 0, finish_time).alias("finish_time"),
        "row_id",
    )
