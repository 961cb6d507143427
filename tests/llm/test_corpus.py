"""Mixing, sharding, packing, filters, pseudonyms and neighbours on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix_sources
from tillroll.llm.nearest import nearest_neighbours
from tillroll.llm.packing import pack_documents, packing_plan
from tillroll.llm.pseudonyms import pseudonymise
from tillroll.llm.sharding import shuffle_to_shards
from tillroll.llm.toxicity import score_toxicity, train_toxicity
from tillroll.llm import url_labels
from tillroll.llm.url_filter import filter_urls, labelled_urls


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "abcd"[min(i % 7, 3)], "w " * (1 + i % 30), 0) for i in range(3000)]
    rows += [(3000, None, "x y", 0), (3001, "a", None, 0), (3002, "a", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, size int")
    mix = mix_sources(docs, row_id=F.col("doc_id")).collect()
    assert sorted(r.doc_id for r in mix) == list(range(3003))
    assert all(0 <= r.taken <= 2 * r.size for r in mix)
    taken, target = {}, {}
    source = {r[0]: r[1] for r in rows}
    for r in mix:
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mix))
    assert sorted(mix_sources(docs.repartition(5), row_id=F.col("doc_id")).collect()) == sorted(mix)


def test_shards_hold_every_row_once_without_gaps(spark):
    rows = [(i % 900, "same" if i % 3 else f"text {i}", i) for i in range(1000)] + [(None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard int")
    got = shuffle_to_shards(docs, shards=7).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 7)
        assert r.text_crc32 == zlib.crc32((r.doc.text or "").encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def _best_fit(counts, room):
    """How many sequences plain best-fit packing needs, the longest pieces first."""
    gaps = []
    for length in range(room, 0, -1):
        for _ in range(counts[length]):
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                gap = room
            else:
                gaps.remove(gap)
            gaps.append(gap - length)
    return len(gaps)


def test_packing_plan_places_every_piece():
    rng = random.Random(1)
    counts = [0] + [rng.randrange(4) for _ in range(64)]
    placed, sequences = [0] * 65, 0
    for parts, times in packing_plan({i: n for i, n in enumerate(counts) if n}, 64):
        assert sum(length * n for length, n in parts.items()) <= 64
        sequences += times
        for length, n in parts.items():
            placed[length] += n * times
    assert placed == counts
    assert sequences <= _best_fit(counts, 64) + 1


def test_packed_documents_fill_sequences(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, "some words " * (i % 40), 0) for i in range(200)] + [(200, None, 0), (201, "long text " * 9000, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int")
    got = pack_documents(docs, f"{folder}/word_bpe_49k.json").collect()
    assert {r.doc_id for r in got} == set(range(202))
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_longest_url_rule_wins(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://Example.COM/en/a?x", "https://www.example.com/en/", "http://notexample.com", "x", None,
            "http://example.com/en#/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labelled = spark.createDataFrame(
        [("casino.net", f"/win{i}", 1.0) for i in range(20)] + [("school.org", f"/learn{i}", 0.0) for i in range(20)],
        "host string, path string, label double",
    )
    got = {r.page_id: r for r in filter_urls(pages, rules, labelled).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("example.com", "/en/a", rules[1][1], "block")
    assert (got[1].rule, got[1].verdict) == (rules[2][1], "allow")
    assert got[2].rule is None and got[5].rule == "com/"
    assert [(got[i].host, got[i].path, got[i].rule) for i in (3, 4)] == [("", "", None)] * 2
    unseen = spark.createDataFrame([(1, "http://casino.net/win99"), (2, "http://school.org/learn99")], pages.schema)
    assert [r.verdict for r in filter_urls(unseen, rules, labelled).orderBy("page_id").collect()] == ["block", "allow"]


def test_held_out_urls_get_their_labels(spark):
    right = total = 0
    for fold in range(4):
        kept = [[u for n, u in enumerate(urls) if n % 4 != fold] for urls in (url_labels.ALLOWED, url_labels.BLOCKED)]
        unseen = [(f"{v}{n}", u) for v, urls in (("allow", url_labels.ALLOWED), ("block", url_labels.BLOCKED))
                  for n, u in enumerate(urls) if n % 4 == fold]
        pages = spark.createDataFrame(unseen, "page_id string, url string")
        for r in filter_urls(pages, [], labelled_urls(spark, *kept)).collect():
            right, total = right + r.page_id.startswith(r.verdict), total + 1
    assert total == 80 and right >= 0.85 * total, right


def test_odd_urls(spark):
    labelled = labelled_urls(spark, url_labels.ALLOWED, url_labels.BLOCKED)
    rows = [(1, "http://a.com/" + "x" * 100_000, 2), (1, None, 2), (1, None, 2), (None, "://", 3)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host int")
    got = filter_urls(pages, [("block", "com/")], labelled).collect()
    assert sorted(len(r.path) for r in got) == [0, 0, 0, 100_001]
    assert len({(r.verdict, r.block_score) for r in got if not r.path}) == 1
    assert filter_urls(pages.limit(0), [], labelled).count() == 0


def test_gapped_insults_count_as_toxic(spark):
    rng = random.Random(2)
    usual = ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(6)) for _ in range(200)]
    text = lambda *more: " ".join([*rng.choices(usual, k=20), *more])
    rows = [(text(), 0) for _ in range(300)] + [(text(rng.choice(["zwoxqyv", "vqezkyx"])), 1) for _ in range(150)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    tests = [(1, text("zwoxqyv"), 0.0), (2, text("zwo.xqyv"), 0.0), (3, text("zwoxiqyv"), 0.0),
             (4, text(), 0.0), (5, "", 0.0), (6, None, 0.0)]
    docs = spark.createDataFrame(tests, "doc_id int, text string, other double")
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert min(score[i] for i in (1, 2, 3)) >= 0.3 > max(score[i] for i in (4, 5, 6))
    assert all(0 <= s <= 1 for s in score.values())


def test_pseudonyms_keep_format_and_links(spark):
    # All numbers and addresses are made up for the test.
    rows = [(1, "card 4111 1111 1111 1111 on 2024-02-29"), (2, "4111111111111111 and 4111111111111112"),
            (3, None), (4, ""), (5, "never on 2024-02-30")]
    got = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "k").collect()}
    card, date = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}) on (\d{4}-\d\d-\d\d)", got[1].text).groups()
    assert card != "4111 1111 1111 1111" and date != "2024-02-29"
    assert got[2].text == f"{card.replace(' ', '')} and 4111111111111112"
    assert (got[3].text, got[4].text, got[5].text) == (None, "", rows[4][1])


def _brute_permuted(value, high, low, key):
    a, b = divmod(value, low)
    for step in range(1, 9):
        mixed = int(hashlib.sha256(f"{key}|{high}|{low}|{step}|{b}".encode()).hexdigest()[:15], 16)
        a, b, high, low = b, (a + mixed) % high, low, high
    return a * low + b


def _with_check_digit(payload):
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return payload + str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def test_long_numbers_keep_distinct_pseudonyms(spark):
    # All numbers are made up for the test.
    rng = random.Random(4)
    payloads = [str(rng.randrange(10 ** (n - 2), 10 ** (n - 1))) for n in range(13, 20) for _ in range(150)]
    rows = [(i, f"no {_with_check_digit(p)}.") for i, p in enumerate(payloads)]
    got = {r.doc_id: r.text for r in pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "k").collect()}
    for i, payload in enumerate(payloads):
        low = len(payload) // 2
        new = _brute_permuted(int(payload), 10 ** (len(payload) - low), 10**low, "k")
        assert got[i] == f"no {_with_check_digit(str(new).zfill(len(payload)))}."
    assert len(set(got.values())) == len(set(payloads))


def test_pseudonyms_of_odd_texts(spark):
    texts = ["a@b" + ".b" * 20_000, "1." * 30_000, "x" * 300_000, "10.0.0.1", "10.0.0.1", "10.0.0.1.1"]
    rows = [(i % 5, t, 7, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, replaced int, found string")
    got = sorted(pseudonymise(docs, "k").collect(), key=lambda r: (r.doc_id, r.text))
    new = ".".join(str(_brute_permuted(10 * 2**24 + 1, 2**16, 2**16, "k") >> s & 255) for s in (24, 16, 8, 0))
    assert [r.text for r in got if r.doc_id in (3, 4)] == [new, new]
    assert sorted(r.replaced for r in got) == [0, 0, 0, 1, 1, 1]
    assert pseudonymise(docs.limit(0), "k").count() == 0


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(40)]
    vectors = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 40]]) for i in range(2000)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [math.nan] * 16), (5150, [None] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id int, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    hits = 0
    for q in range(0, 2000, 50):
        best = sorted((i for i, _ in vectors if i != q), key=lambda i: (-cosine(vectors[q][1], vectors[i][1]), i))[:5]
        hits += len(set(best) & set(got[q]))
    assert set(got) == set(range(0, 2000, 50))
    assert hits >= 0.9 * 5 * 40


def test_neighbours_of_small_tables_are_all_other_vectors(spark):
    axes = [[float(sign * (i == axis)) for i in range(8)] for axis in range(2) for sign in (1, -1)]
    table = spark.createDataFrame(list(enumerate(axes)), "vec_id int, embedding array<double>")
    got = [tuple(r) for r in nearest_neighbours(table, F.lit(True)).orderBy("query_id", "rank").collect()]
    others = {0: [2, 3, 1], 1: [2, 3, 0], 2: [0, 1, 3], 3: [0, 1, 2]}
    assert got == [(q, n + 1, v, (0.0, 0.0, -1.0)[n]) for q in others for n, v in enumerate(others[q])]
