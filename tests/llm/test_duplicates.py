"""Exact copies, near copies and repeated passages against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re

from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.jaccard_join import near_duplicates
from tillroll.llm.line_dedup import delete_repeated_runs

SCHEMA = "doc_id int, text string, size int, row_id string, count int"


def _docs(spark, texts):
    """Rows of (doc_id, text) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts], SCHEMA)


def _words(rng, n):
    return [f"w{rng.randrange(400)}" for _ in range(n)]


def test_exact_duplicates_keep_the_smallest_id(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, None), (2, ""), (7, "A b"), (8, "long " * 50_000)]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(_docs(spark, texts)).collect()}
    assert got == {
        5: (3, 3, False), 3: (3, 3, True), 9: (3, 3, False),
        4: (2, 2, False), 2: (2, 2, True), 7: (7, 1, True), 8: (8, 1, True),
    }


def test_exact_duplicates_of_repeated_rows_keep_one(spark):
    rows = exact_duplicates(_docs(spark, [(1, "a")] * 300)).collect()
    assert len(rows) == 300
    assert sum(r.kept for r in rows) == 1


def _brute_components(texts, n, percent):
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [(100, None), (101, ""), (102, " \n"), (103, "One two"), (104, "one TWO")]
    for group in range(8):
        words = _words(rng, rng.choice([12, 60, 150]))
        for copy in range(5):
            texts.append((group * 5 + copy, " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(_docs(spark, texts), 4, 85).collect()}
    assert got == _brute_components(texts, 4, 85)


def _brute_passages(texts, min_words):
    seen, left = set(), {}
    for i, text in sorted(texts):
        words, deleted = text.split(), set()
        for start in range(len(words) - min_words + 1):
            run = tuple(words[start : start + min_words])
            if run in seen:
                deleted.update(range(start, start + min_words))
            seen.add(run)
        pieces = re.findall(r"(?:^\s+)?\S+\s*", text)
        left[i] = "".join(p for k, p in enumerate(pieces) if k not in deleted) if deleted else text
    return left


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(3)
    bag = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 7))) for _ in range(14)]
    texts = [(i, "\n".join(rng.choice(bag) for _ in range(rng.randint(1, 18)))) for i in range(30)]
    texts += [(50, "x1\n" + texts[3][1] + "\ny2"), (51, texts[3][1]), (54, "")]
    got = {r.doc_id: r.text for r in delete_repeated_runs(_docs(spark, texts + [(60, None)]), 12).collect()}
    assert got.pop(60) is None
    assert got == _brute_passages(texts, 12)


def test_passages_in_mid_line_are_deleted_from_later_texts(spark):
    rng = random.Random(8)
    words = _words(rng, 51)
    passage, wrapped = " ".join(words), "\n".join([" ".join(words[:20]), " ".join(words[20:])])
    short = " ".join(_words(rng, 49))
    texts = [(1, f"one {passage} two\n{short}"), (2, f"three\nfour {wrapped} five\nsix {short} seven"), (3, f" {passage}")]
    got = {r.doc_id: (r.text, r.removed_words) for r in delete_repeated_runs(_docs(spark, texts)).collect()}
    assert got == {1: (texts[0][1], 0), 2: (f"three\nfour five\nsix {short} seven", 51), 3: ("", 51)}


def test_whole_copies_keep_the_first_text(spark):
    text = " ".join(_words(random.Random(9), 60))
    texts = [(4, text), (None, text), (4, text), (5, "a b"), (6, "a b")]
    got = [(r.doc_id, r.text) for r in delete_repeated_runs(_docs(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted([(4, ""), (None, text), (4, ""), (5, "a b"), (6, "a b")], key=str)


def test_empty_tables(spark):
    none = _docs(spark, [])
    for result in (exact_duplicates(none), near_duplicates(none), delete_repeated_runs(none)):
        assert result.count() == 0


def test_white_space_is_ascii_only(spark):
    texts = [(1, "a b"), (2, "a b")]
    assert all(r.kept for r in exact_duplicates(_docs(spark, texts)).collect())
    assert re.fullmatch(r"[0-9a-f]{64}", exact_duplicates(_docs(spark, texts)).first().text_sha256)
