"""Empty tables, repeated rows and very long texts, for the operators that others tests show on usual rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.jaccard_join import near_duplicates
from tillroll.llm.line_dedup import delete_repeated_runs
from tillroll.llm.mixing import mix_sources
from tillroll.llm.nearest import nearest_neighbours
from tillroll.llm.packing import pack_documents
from tillroll.llm.sharding import shuffle_to_shards

LONG = " ".join(f"w{n * 7919 % 100_003}" for n in range(100_000))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "a") for i, t in texts], "doc_id int, text string, source string")


def test_mix(spark):
    rows = [(1, LONG), (2, "one two"), (2, "one two"), (None, "x")]
    got = mix_sources(_docs(spark, rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r.size for r in got), abs=100_000)
    assert all(r.taken <= 2 * r.size for r in got)
    assert mix_sources(_docs(spark, [])).count() == 0


def test_shards(spark):
    rows = [(1, LONG), (2, "a"), (2, "a"), (3, None)]
    got = shuffle_to_shards(_docs(spark, rows), shards=3, bucket_bytes=1_000).collect()
    assert sorted((r.doc.doc_id, r.size) for r in got) == [(1, len(LONG) + 16), (2, 17), (2, 17), (3, 16)]
    assert shuffle_to_shards(_docs(spark, []), shards=3).count() == 0


def test_packing_has_the_tokens_of_the_tokenizer(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = f"{folder}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = [(1, LONG[:100_000]), (2, "Ünïcode – text\n\tand \"quotes\" 👍🏽 1234.5"), (2, "same"), (2, "same"), (3, None), (4, "")]
    expected = Counter()
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            piece = np.array(ids[at : at + 4096], dtype="<u4")
            expected[i, at // 4096, at, len(piece), zlib.crc32(piece.tobytes())] += 1
    got = pack_documents(_docs(spark, rows), path).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert Counter(map(tuple, got)) == expected
    assert pack_documents(_docs(spark, []), path).count() == 0


def test_near_copies(spark):
    changed = LONG.replace("w7919 ", "other ")
    rows = [(5, LONG), (5, LONG), (3, changed), (7, "a b c"), (7, "a b c"), (None, "a b c")]
    got = near_duplicates(_docs(spark, rows), 4, 85).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == {(5, 3): 2, (3, 3): 1, (7, 7): 2, (None, 7): 1}


def test_neighbours_of_repeated_vectors(spark):
    vectors = [(i, [1.0, float(i % 2)]) for i in range(12)]
    table = spark.createDataFrame(vectors, "vec_id int, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") < 2).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [2, 4, 6, 8, 10], 1: [3, 5, 7, 9, 11]}
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_repeated_runs_of_long_texts(spark):
    rows = [(1, LONG), (2, "so " + LONG[:90_000] + " end"), (3, LONG)]
    got = {r.doc_id: r.text for r in delete_repeated_runs(_docs(spark, rows)).collect()}
    cut = LONG[:90_000].split()
    last = cut[-1] if cut[-1] == LONG.split()[len(cut) - 1] else None
    assert got == {1: LONG, 2: "so end" if last else f"so {cut[-1]} end", 3: ""}
