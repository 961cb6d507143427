"""Packing tokenized documents into training sequences by exact complements."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.llm.staging import running_total

#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 500_000
#: Pieces that one task ranks at a time, on average.
PIECES_PER_SLOT = 50_000

_PLAIN = re.compile(rb"([a-z]+)([.,;:!?%&#*$]*)")


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers in bytes.

    For a tokenizer that never joins characters across white space. The ids of
    a text are then those of its words, and most words have been seen before.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2] and plain[2] != word:
            ids = self[plain[1]] + self[plain[2]]
        elif plain:
            ids = array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        else:
            found = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False)
            ids = array("I", found.ids).tobytes()
        self[word] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        # Only the names of special tokens, like <|endoftext|>, depend on case.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those beyond ``length`` tokens.

    Returns one row per piece: row_id, doc_id, piece, start, length, ids_crc32.
    The file must be readable at the same path on every executor.
    """
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for row_id, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = word_ids.of_text(text or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((row_id, doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["row_id", "doc_id", "piece", "start", "length", "ids_crc32"],
                )

    texts = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        cut, "row_id long, doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class Stock:
    """How many pieces of each length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: dict[int, int], room: int):
        self.counts = np.zeros(room + 1, dtype=np.int64)
        for length, count in counts.items():
            self.counts[length] = count
        self.there = self.counts > 0
        # pairs[s]: ordered pairs of available lengths with the sum s.
        self.pairs = np.zeros(2 * room + 1, dtype=np.int64)
        for length in np.flatnonzero(self.there):
            self.pairs[length : length + room + 1] += self.there

    def take(self, parts: dict[int, int], times: int) -> None:
        for length, copies in parts.items():
            self.counts[length] -= copies * times
            if not self.counts[length]:
                n = len(self.there)
                self.pairs[length : length + n] -= 2 * self.there
                self.pairs[2 * length] += 1
                self.there[length] = False

    def _allows(self, *lengths: int) -> bool:
        return all(self.counts[x] >= lengths.count(x) for x in lengths)

    def pair(self, total: int, *beside: int) -> tuple[int, ...] | None:
        """Two lengths of this sum, the larger as large as possible."""
        longer = np.arange((total + 1) // 2, total)
        for a in longer[self.there[longer] & self.there[total - longer]][::-1]:
            if self._allows(*beside, found := int(a), total - found):
                return found, total - found
        return None

    def filling(self, gap: int, anchor: int) -> tuple[int, ...] | None:
        """One, two or three lengths that fill ``gap`` exactly beside ``anchor``."""
        if gap > 0 and self._allows(anchor, gap):
            return (gap,)
        if gap > 1 and self.pairs[gap] and (two := self.pair(gap, anchor)):
            return two
        first = np.arange(gap - 2, 0, -1)
        for a in first[self.there[first] & (self.pairs[gap - first] > 0)]:
            if two := self.pair(gap - int(a), anchor, int(a)):
                return int(a), *two
        return None


def packing_plan(counts: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Kinds of sequences, each as its lengths with their copies and how many there are of it.

    ``counts`` has the number of pieces by length. From the longest length on,
    gaps are filled exactly by one, two or three other lengths, as often as
    there are pieces for it. What finds no complement is packed best-fit, the
    longest first. Both work on counts, so the cost depends on ``room``, not on
    the number of pieces.
    """
    stock, plan = Stock(counts, room), []
    for anchor in range(room, 0, -1):
        while stock.counts[anchor]:
            parts = (anchor,) if anchor == room else stock.filling(room - anchor, anchor)
            if parts is None:
                break
            kind: dict[int, int] = defaultdict(int)
            for length in parts if anchor == room else (anchor, *parts):
                kind[length] += 1
            times = min(int(stock.counts[x]) // c for x, c in kind.items())
            stock.take(kind, times)
            plan.append((dict(kind), times))

    # Open sequences by the room left in them: the same contents are kept together.
    open_by_gap: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    gaps = np.zeros(room + 1, dtype=bool)
    for length in range(room, 0, -1):
        left = int(stock.counts[length])
        while left:
            fitting = np.flatnonzero(gaps[length:])
            if len(fitting):
                gap = length + int(fitting[0])
                kind, times = open_by_gap[gap].pop()
                copies = min(gap // length, left)
                used = min(times, left // copies)
            else:
                gap, kind = room, {}
                copies = min(room // length, left)
                used = times = left // copies
            left -= copies * used
            if times > used:
                open_by_gap[gap].append((kind, times - used))
            open_by_gap[gap - copies * length].append((kind | {length: copies}, used))
            gaps[gap], gaps[gap - copies * length] = bool(open_by_gap[gap]), True
    return plan + [x for same_gap in open_by_gap.values() for x in same_gap]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1
) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``length`` tokens as it can.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Documents are tokenized by ``tokenizer_file``, a tokenizer that never joins
    characters across white space, and end with ``end_id``. Only those longer
    than a sequence are cut. :func:`packing_plan` decides from the number of
    pieces of each length, at most ``length`` numbers at any corpus size. The
    pieces of a length are then numbered and take the places made for it.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Null and empty texts consist of ``end_id`` alone.
    """
    pieces = save(token_pieces(docs, tokenizer_file, length, end_id), "token-pieces")
    by_length = pieces.groupBy("length").count().collect()
    counts = {r["length"]: r["count"] for r in by_length}

    # Places, in the order of length and of the pieces' numbers within it.
    taken: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for kind, times in packing_plan(counts, length):
        offset = 0
        for size, copies in kind.items():
            places.append((size, taken[size], sequence, copies, offset))
            taken[size] += copies * times
            offset += copies * size
        sequence += times
    places = np.array(sorted(places), dtype=np.int64).reshape(-1, 5)
    starts = places[:, 0] * 2**48 + places[:, 1]

    n_slots = sum(counts.values()) // PIECES_PER_SLOT + 1
    slot = F.pmod(F.xxhash64("row_id", "piece"), F.lit(n_slots))
    ranked = running_total(
        pieces.withColumn("slot", slot).withColumn("one", F.lit(1)), "length", "slot", ["row_id", "piece"], "one"
    )
    shape = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, first, sequence_id, copies, offset = places[
                np.searchsorted(starts, size * 2**48 + number, side="right") - 1
            ].T
            nth = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence_id + nth // copies), pa.array(offset + nth % copies * size)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("through") - 1).alias("number")
    ).mapInArrow(place, shape + ", sequence_id long, offset long")
