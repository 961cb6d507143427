"""Which rows each stage of the corpus pipeline keeps, on small made-up documents."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _saved(spark, folder, rows, name="documents"):
    """The rows as a table of documents; stages tell rows apart by their place in its files."""
    docs = [(i, t, "en", s, len(t or "")) for i, t, s in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _words(rng, n):
    return [f"w{rng.randrange(2000)}" for _ in range(n)]


def _ids(docs):
    return Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_toxic_documents_go_and_others_stay(spark, scratch_dir):
    rng = random.Random(1)
    usual = ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(6)) for _ in range(200)]
    # "zwoxqyv" stands for an insult.
    text = lambda toxic: " ".join(rng.choices(usual, k=20) + ["zwoxqyv"] * toxic)
    rows = [(i, text(i % 4 == 1), "a") for i in range(400)] + [(900, None, None), (900, None, None), (901, "", "b")]
    docs = _saved(spark, scratch_dir, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 1), 1) for i in range(300)], "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert _ids(kept) == Counter({i: 1 for i in range(400) if i % 4 != 1} | {900: 2, 901: 1})


def test_one_of_equal_texts_stays(spark, scratch_dir):
    rows = [(3, "a b", "x"), (2, "a  b", "x"), (2, "a b", "x"), (5, None, "x"), (4, "", None), (None, "c", "x"), (None, "c", "x")]
    kept = corpus_pipeline.drop_exact_copies(spark, _saved(spark, scratch_dir, rows), scratch_dir)
    assert _ids(kept) == Counter([2, 4, None])


def test_one_of_near_copies_stays(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(500, None, "x"), (501, "", "x"), (502, " ", "x"), (503, "two words", "x"), (504, "two words", "x")]
    for group in range(5):
        words = _words(rng, 120)
        rows += [(10 * group + n, " ".join([*words[:60], f"new{n}", *words[60:]]), "x") for n in range(4, 0, -1)]
    rows.append(rows[-1])
    kept = corpus_pipeline.drop_near_copies(spark, _saved(spark, scratch_dir, rows), scratch_dir)
    assert _ids(kept) == Counter([1, 11, 21, 31, 41, 500, 501, 502, 503])


def test_mix_takes_whole_documents(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(i, " ".join(_words(rng, 40)), "ab"[i % 5 == 0]) for i in range(500)] + [(900, None, None), (1, "x y", "a")]
    docs = _saved(spark, scratch_dir, rows)
    mixed = corpus_pipeline.mix_by_weight(spark, docs, scratch_dir)
    assert mixed.columns == docs.columns and mixed.distinct().exceptAll(docs.distinct()).isEmpty()
    assert max(mixed.groupBy("doc_id", "text").count().toPandas()["count"]) == 2
    assert 1.4 * 500 < mixed.count() < 1.6 * 500


def test_packing_keeps_every_document(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, "some words " * (i % 30), "a") for i in range(60)] + [(1, "some words ", "a"), (70, None, None)]
    packed = corpus_pipeline.pack(spark, _saved(spark, scratch_dir, rows), scratch_dir)
    assert _ids(packed) == Counter(i for i, _, _ in rows)
