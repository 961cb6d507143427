"""The corpus operators over the tables of a data folder.

Each function takes ``(spark, folder)``, where the folder holds the tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.catalog import read_table, save
from tillroll.llm import exact_dedup, jaccard_join, line_dedup, mixing, nearest, packing
from tillroll.llm import periodic_runs, pseudonyms, sharding, simhash, toxicity, url_filter, url_labels, vector_codes

#: Verdicts on hosts with all their subdomains and the starts of paths there.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by URL_RULES, or by what a classifier learned from urls labelled by hand."""
    labelled = url_filter.labelled_urls(spark, url_labels.ALLOWED, url_labels.BLOCKED)
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES, labelled)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, and its place there, after shuffling all into 40 shards."""
    shuffled = sharding.shuffle_to_shards(read_table(spark, folder, "documents"), shards=40)
    return shuffled.select(
        "doc.doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` in sequences of 4096; the tokenizer's folder defaults to TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(docs, f"{tokenizer_dir}/word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of 4096 tokens."""
    return pack(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, by shingles of 4 words that agree to 85 %."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)


#: Probability from which a text counts as toxic.
TOXIC_FROM = 0.3


def _held_out() -> Column:
    """Documents whose labels are never learned from, so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of the labels of all documents that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~_held_out())
    texts = toxicity.labelled_sample(read_table(spark, folder, "documents"), labels)
    return toxicity.train_toxicity(save(texts, "labelled-texts"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings to each one whose id is divisible by 50."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal numbers and dates under pseudonyms.

    Without a ``key``, a random one is drawn: pseudonyms then link the
    documents of this run, but not those of another.
    """
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), key or secrets.token_hex(16))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of 50 words or more that an earlier place has."""
    return line_dedup.delete_repeated_runs(read_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of documents that differ in 4 bits or fewer."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"), words=4, radius=4)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of its periodic runs, the longest one, and digests of all runs and of the text left.

    Ties for the longest run go to the smallest start, then the smallest period.
    """
    runs = periodic_runs.find_periodic_runs(docs)
    by_length = F.array_sort(
        F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start, r.period, r.length))
    )
    line = lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    return runs.withColumn("longest", F.get(by_length, F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, the error of its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    of_label = codes.groupBy(F.col("row.label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("row.label").eqNullSafe(F.col("of_label"))).select(
        "row.vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
