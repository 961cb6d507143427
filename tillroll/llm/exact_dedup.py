"""Exact duplicates, combined locally, then by salted digest, then globally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.llm.staging import WHITE_SPACE


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE + "+", " ")


def exact_duplicates(docs: DataFrame, row_id: Column | None = None, salts: int = 16) -> DataFrame:
    """Group documents whose normalised texts are identical and pick one of each group.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``row_id`` names a row when the caller has saved such ids with the rows.

    The combination runs in three steps, each of which compares whole
    contents, not just digests:

    1. every task reduces its own rows to one per text;
    2. these meet under their digest and one of ``salts`` salts, so that a
       text held by a third of all rows is spread over many tasks;
    3. the winners of the salts, at most ``salts`` rows per text, meet under
       the digest.

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the
    group), group_size, kept, text_sha256, row_id. Null ids come last: keep_id
    is null only where no row of the group has an id. When the smallest id is
    repeated within a group, just one of its rows is kept.
    """
    row_id = F.monotonically_increasing_id() if row_id is None else row_id
    content = normalised(F.col("text"))
    rows = save(
        docs.select(
            row_id.alias("row_id"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.sha2(content, 256).alias("text_sha256"),
        ),
        "text-digests",
    )
    salted = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content"))
        .groupBy(
            F.xxhash64("content").alias("digest"),
            F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
            "content",
        )
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    winners = (
        salted.groupBy("digest", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    first_rows = rows.groupBy(
        F.col("text_sha256").alias("sha"), F.col("doc_id").alias("first_id")
    ).agg(F.min("row_id").alias("keep_row"))
    winners = winners.join(
        first_rows,
        (F.col("text_sha256") == F.col("sha")) & F.col("keep_id").eqNullSafe(F.col("first_id")),
    ).select("text_sha256", "keep_id", "group_size", "keep_row")
    return rows.join(winners, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row_id") == F.col("keep_row")).alias("kept"),
        "text_sha256",
        "row_id",
    )
