"""Fingerprint groups, periodic runs and vector codes against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from itertools import combinations

import numpy as np
import xxhash

from tillroll.llm import periodic_runs, queries, simhash, vector_codes


def _brute_fingerprint(text, words):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not w:
        return 0
    shingles = [b" ".join(w[i : i + words]) for i in range(max(1, len(w) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_some_mask_leaves_out_any_four_bits():
    masks = np.array(simhash.covering_masks(list(range(64)), 4), dtype=np.uint64)
    fours = np.array([sum(1 << b for b in bits) for bits in combinations(range(64), 4)], dtype=np.uint64)
    assert all(((fours[at : at + 50_000, None] & masks) == 0).any(axis=1).all() for at in range(0, len(fours), 50_000))


def _brute_groups(prints, radius):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def _near_texts():
    rng = random.Random(6)
    texts = {900: None, 901: "", 902: " \n", 903: "One two", 904: "one\tTWO", 905: "wörd " * 30_000}
    for group in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([30, 150, 400]))]
        for copy in range(12):
            texts[group * 12 + copy] = " ".join(words)
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
    return texts


def test_fingerprint_groups_equal_all_pairs(spark, monkeypatch):
    texts = _near_texts()
    prints = {i: _brute_fingerprint(t, 4) for i, t in texts.items()}
    expected = {i: (f"{prints[i]:016x}", c) for i, c in _brute_groups(prints, 4).items()}
    assert 10 < len({c for _, c in expected.values()}) < len(texts) - 10
    rows = [(i, t, 1, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[8], (None, "", 1, "x")], "doc_id int, text string, component int, node string")
    for crowded in (simhash.CROWDED, 2):  # with 2, nearly all shared buckets are cut up
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        got = [tuple(r) for r in simhash.simhash_groups(docs).collect()]
        wanted = [(i, *row) for i, row in expected.items()]
        wanted += [wanted[8], (None, "0" * 16, expected[901][1])]
        assert sorted(got, key=str) == sorted(wanted, key=str)


def test_links_connect_large_buckets():
    rng = random.Random(1)
    prints = np.array(sorted({rng.getrandbits(12) for _ in range(300)}), dtype=np.uint64)
    links = [(int(u), int(v)) for us, vs in simhash._spanning_links(prints, 1) for u, v in zip(us, vs)]
    group = _brute_groups({int(p): int(p) for p in prints}, 1)
    assert len(links) == len(prints) - len(set(group.values()))
    assert all((u ^ v).bit_count() <= 1 for u, v in links)


def _brute_runs(words, shortest, repeats):
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        i = period
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            start, length = first - period, i - first + period
            if length >= max(shortest, repeats * period):
                runs.setdefault((start, length), period)
            i = max(i, first) + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def test_periodic_runs_equal_brute_force():
    rng = random.Random(12)
    for case in range(600):
        words = []
        while len(words) < rng.randrange(1, 160):
            part = [rng.choice([b"a", b"b", b"c"][: rng.randint(1, 3)]) for _ in range(rng.randint(1, 14))]
            words += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[: rng.randrange(len(part) + 1)]
        for shortest, repeats in ((6, 4), (20, 4), (2, 3)):
            assert periodic_runs.periodic_runs(words, shortest, repeats) == _brute_runs(words, shortest, repeats)


def test_run_report(spark):
    texts = {1: "so a b a b a b a b a c c c c c c\nend", 2: None, 3: " ", 4: "x " * 40_000, 5: "one two three", 6: "A a A a A a A a"}
    rows = [(i, t, 0) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a", 0)], "doc_id int, text string, runs int")
    got = {r.doc_id: tuple(r)[1:] for r in queries.run_report(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    none = (0, None, None, None, None, sha(""))
    assert got == {
        1: (2, 1, 9, 2, 4500, sha("1,9,2\n10,6,1\n"), sha("so a b c end")),
        2: (*none, sha("")), 3: (*none, sha("")), 5: (*none, sha("one two three")), None: (*none, sha("a")),
        4: (1, 0, 40_000, 1, 40_000_000, sha("0,40000,1\n"), sha("x")),
        6: (1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("A a")),
    }
    assert queries.run_report(docs).count() == len(texts) + 2


def _brute_codes(vectors, parts, entries, rounds):
    """Codebooks, codes and errors for whole vectors in the order of their ids."""
    size = len(vectors[0]) // parts
    cut = [[tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (away(v[p], books[p][e]), e))
    for _ in range(rounds):
        codes = [[nearest(v, p) for p in range(parts)] for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, code in zip(cut, codes) if code[p] == e]
                if own:
                    books[p][e] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = [[nearest(v, p) for p in range(parts)] for v in cut]
    return books, [(bytes(c), sum(away(v[p], books[p][c[p]]) for p in range(parts))) for v, c in zip(cut, codes)]


def test_vector_codes_equal_brute_force(spark):
    rng = random.Random(13)
    # Few values for a component, so that many distances are equal.
    vectors = {i: [rng.choice([-1.0, -0.3, 0.0, 0.2, 0.25]) for _ in range(48)] for i in range(300)}
    rows = [(i, v, i % 5 if i % 7 else None, "x") for i, v in vectors.items()]
    odd = [(-1, None), (-2, [math.nan] * 48), (-3, [None] * 48), (-4, [math.inf] * 48)]
    uncoded = [(400, [1e30] * 48), (401, [0.5] * 47), (402, [])]
    table = spark.createDataFrame(
        [*rows, *[(i, v, 1, "x") for i, v in odd + uncoded]], "vec_id int, embedding array<double>, label int, code string"
    )
    coded, books = vector_codes.compress(table.repartition(5))
    whole = [[math.floor(256 * x) for x in v] for v in vectors.values()]
    expected_books, expected = _brute_codes(whole, 16, 64, 2)
    assert [[tuple(e) for e in book] for book in books.tolist()] == expected_books
    got = {r.row.vec_id: (r.code and bytes(r.code), r.error) for r in coded.collect()}
    assert got == dict(zip(vectors, expected)) | {i: (None, None) for i, _ in uncoded}


def test_tables_without_vectors_or_texts(spark):
    vectors = spark.createDataFrame([(1, None, 1)], "vec_id int, embedding array<float>, label int")
    assert vector_codes.compress(vectors)[0].count() == 0
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert simhash.simhash_groups(docs).count() == queries.run_report(docs).count() == 0
