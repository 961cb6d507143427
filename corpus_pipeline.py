"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` was read from
Parquet files, and works on all documents that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.catalog import read_table, save
from tillroll.llm import exact_dedup, jaccard_join, mixing, queries, toxicity


def _row_name() -> Column:
    """Where a row stands in its files: the same whenever they are read, also for repeated rows."""
    return F.concat_ws("#", "_metadata.file_name", "_metadata.row_index")


def _rows_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole rows of ``docs`` that ``wanted`` (row_id) names, as often as it does."""
    whole = docs.select(_row_name().alias("name"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return whole.join(wanted.select("row_id"), F.col("name") == F.col("row_id")).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects, at the same bound as its query."""
    model = queries.toxicity_model(spark, folder)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    return toxicity.score_toxicity(whole, model).where(F.col("score") < queries.TOXIC_FROM).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _rows_of(docs, exact_dedup.exact_duplicates(docs, _row_name()).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shingles of 5 words connect at 80 %."""
    groups = save(jaccard_join.near_duplicates(docs, words=5, percent=80, row_id=_row_name()), "near-duplicates")
    # Documents without words, or whose whole group has no id, are groups of their own here.
    grouped = groups.where("component_id IS NOT NULL AND n_shingles > 0")
    alone = groups.where("component_id IS NULL OR n_shingles = 0").select("row_id")
    first = grouped.where("doc_id = component_id").groupBy("component_id").agg(F.min("row_id").alias("row_id"))
    return _rows_of(docs, first.select("row_id").unionByName(alone))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by the weights of their sources, some of them twice."""
    mix = mixing.mix_sources(docs, row_id=_row_name()).where("taken > 0")
    copies = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return _rows_of(docs, mix.select("row_id", F.explode(copies)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 4096 tokens."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is saved as Parquet."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
