"""Stretches of text that repeat themselves: the same few words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shingles import in_slices

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _contexts(n: int, shortest: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """(context, least period, greatest period) so that all periods of runs in n words are covered.

    A context of at least two periods occurs nowhere nearer than one period
    back, within a run of that (smallest) period. It must leave room for that
    earlier occurrence in the shortest run of each of its periods.
    """
    room = lambda period: max(shortest, repeats * period) - period
    least = 1
    while room(least) + least <= n:
        greatest, context = least, room(least)
        while 2 * (greatest + 1) <= min(context, room(greatest + 1)):
            greatest += 1
            context = min(context, room(greatest))
        yield context, least, greatest
        least = greatest + 1


def _may_repeat(words: list[bytes], context: int) -> bool:
    """Whether any ``context`` words in a row may occur twice; equal ones always have equal hashes."""
    if len(words) <= context:
        return False
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    total = np.zeros(len(words) - context + 1, np.int64)
    for k in range(context):
        total = total * 0x5851F42D4C957F2D + hashes[k : k + len(total)]
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def periodic_runs(words: list[bytes], shortest: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs in ``words`` as (start, length, period), by start, then period.

    A run is a longest stretch whose smallest period is q (words q apart are
    equal) and that has at least ``repeats`` * q and ``shortest`` words.

    Each word, taken with some words before it as its context, looks up its
    latest earlier occurrence. How far back that lies is its lag, a diagonal of
    the table that compares the text with itself. A word with the same lag as
    the one before it makes the match on that diagonal longer by one. Where the
    lag changes, the diagonal ends, and its match is a run if it is long
    enough. Contexts grow with the period, so one lag per word and context is
    enough: work grows with n log n, also where one word fills the whole text.
    """
    runs: list[tuple[int, int, int]] = []
    number = {word: n for n, word in enumerate(words)}
    names, width = np.fromiter(map(number.__getitem__, words), np.int64, len(words)), 1
    for context, least, greatest in _contexts(len(words), shortest, repeats):
        while 2 * width <= context:  # name stretches of twice as many words by pairs of names
            pairs = names[:-width] * len(words) + names[width:]
            names, width = np.unique(pairs, return_inverse=True)[1], 2 * width
        reach = len(words) - context + 1
        here = names[:reach] * len(words) + names[context - width : context - width + reach]
        order = np.argsort(here, kind="stable")
        again = here[order[1:]] == here[order[:-1]]
        if not again.any():
            break  # nothing longer can occur twice either
        lags = np.zeros(reach, np.int64)
        lags[order[1:][again]] = (order[1:] - order[:-1])[again]
        starts = np.flatnonzero(np.append(True, lags[1:] != lags[:-1]))
        matched, lag = np.diff(starts, append=reach), lags[starts]
        length = matched + lag + context - 1
        found = (lag >= least) & (lag <= greatest) & (length >= np.maximum(shortest, repeats * lag))
        runs += zip((starts - lag)[found].tolist(), length[found].tolist(), lag[found].tolist())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_periodic_runs(docs: DataFrame, shortest: int = 6, repeats: int = 4) -> DataFrame:
    """Find the runs of every document, and its text with each run cut down to one period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words end
    at ASCII white space. Returns one row per input row: doc_id, runs (see
    :func:`periodic_runs`), collapsed (the words left, joined by one space).
    Texts that are null, empty or blank have no runs and an empty ``collapsed``.
    """
    first_context = next(_contexts(shortest + repeats, shortest, repeats))[0]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found, left = [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                runs = periodic_runs(words, shortest, repeats) if _may_repeat(words, first_context) else []
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs:
                        keep[start + period : start + length] = False
                    words = [words[n] for n in np.flatnonzero(keep)]
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                left.append(b" ".join(words))
            collapsed = pa.array(left, pa.binary()).cast(pa.string())
            columns = [batch.column("doc_id"), pa.array(found, _RUNS), collapsed]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    run = "array<struct<start: long, length: long, period: long>>"
    return rows.mapInArrow(searched, f"doc_id {rows.dtypes[0][1]}, runs {run}, collapsed string")
