"""Compress vectors to one byte per part: product quantisation with exact whole-number arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.catalog import save


#: Components are stored as whole numbers of 1 / SCALE.
SCALE = 256
#: Components from this size on are not coded: their squares would not fit 64 bits.
TOO_LARGE = 2**18
#: Vectors that are looked up at a time.
_AT_ONCE = 2_000


class RangeTree:
    """A geometric near-neighbour access tree (GNAT) over points of whole numbers.

    A node holds some split points far from each other. Every other point goes
    to the child of its nearest split point. For each split point and child the
    node keeps the range of distances between them. A query at distance d from
    a split point and r from the best point so far needs no child whose range
    lies outside d - r to d + r.
    """

    def __init__(self, points: np.ndarray, numbers: np.ndarray, splits: int = 6):
        chosen, distance = [0], self._squares(points, points[0])
        while len(chosen) < min(splits, len(points)):
            distance[chosen] = -1  # equal points are chosen one by one as well
            chosen.append(int(distance.argmax()))
            distance = np.minimum(distance, self._squares(points, points[chosen[-1]]))
        self.points, self.numbers = points[chosen], numbers[chosen]
        squares = np.stack([self._squares(points, split) for split in self.points])
        home = squares.argmin(axis=0)
        home[chosen] = np.arange(len(chosen))
        distances = np.sqrt(squares)
        members = [home == child for child in range(len(chosen))]
        self.nearest = np.stack([distances[:, own].min(axis=1) for own in members], axis=1)
        self.farthest = np.stack([distances[:, own].max(axis=1) for own in members], axis=1)
        rest = np.ones(len(points), bool)
        rest[chosen] = False
        self.children = [
            RangeTree(points[own & rest], numbers[own & rest], splits) if (own & rest).any() else None for own in members
        ]

    @staticmethod
    def _squares(points: np.ndarray, other: np.ndarray) -> np.ndarray:
        return ((points - other) ** 2).sum(axis=-1)

    def nearest_to(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest point to each query and its squared distance; ties go to the lower number."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), best, number)
        return number, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Improve ``best`` and ``number`` for the queries in ``rows``."""
        open_ = np.ones((len(rows), len(self.points)), bool)
        for split, point in enumerate(self.points):
            asking = np.flatnonzero(open_[:, split])
            at = rows[asking]
            squares = self._squares(queries[at], point)
            better = (squares < best[at]) | ((squares == best[at]) & (self.numbers[split] < number[at]))
            best[at[better]], number[at[better]] = squares[better], self.numbers[split]
            away, radius = np.sqrt(squares), np.sqrt(best[at])
            # Distances are rounded, so that a child is only left out if it is clearly farther. Ties stay.
            radius += 1e-9 * (1 + away + radius)
            open_[asking] &= self.farthest[split] >= (away - radius)[:, None]
            open_[asking] &= self.nearest[split] <= (away + radius)[:, None]
        for child, subtree in enumerate(self.children):
            if subtree and open_[:, child].any():
                subtree._search(queries, rows[open_[:, child]], best, number)


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch by part, vector and component."""
    values = batch.column("vector").flatten().to_numpy()
    return values.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def _looked_up(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of record batches with their parts, and each part's nearest entry and its squared distance."""
    trees = [RangeTree(book, np.arange(len(book))) for book in codebooks]
    for batch in batches:
        for at in range(0, batch.num_rows, _AT_ONCE):
            part = batch.slice(at, _AT_ONCE)
            vectors = _parts(part, len(codebooks))
            found = [tree.nearest_to(own) for tree, own in zip(trees, vectors)]
            yield part, vectors, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def whole_vectors(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """All columns of ``vectors`` in a struct ``row``, and ``vector``: its components as floor(SCALE * x).

    Rows whose vector is null or holds null or non-finite components are left out.
    """
    value = F.transform(F.col(embedding), lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    fits = F.forall(value, lambda x: F.abs(x) < TOO_LARGE)
    whole = F.when(fits, F.transform(value, lambda x: F.floor(x * SCALE)))
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns])
    return vectors.where(finite).select(row.alias("row"), whole.alias("vector"))


def train_codebooks(
    whole: DataFrame, order: Column, parts: int = 16, entries: int = 64, rounds: int = 2
) -> np.ndarray:
    """One codebook for each of ``parts`` equal parts of the vectors, as part x entry x component.

    ``whole`` comes from :func:`whole_vectors`. The entries start as the parts
    of the first ``entries`` vectors by ``order`` (equal ones by their
    components). In each round every part of every vector is assigned to its
    nearest entry, and each entry in use becomes the floor of its parts' mean.
    Tasks add up their own vectors; only sums for each entry reach Spark's
    driver. Without vectors that can be cut into ``parts``, there are no entries.
    """
    length = F.size("vector")
    usable = whole.where((length > 0) & (length % parts == 0))
    first = usable.orderBy(order.asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    size = len(first[0].vector)
    first = [r.vector for r in first if len(r.vector) == size]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = np.zeros(codebooks.shape, np.int64)
        count = np.zeros(codebooks.shape[:2], np.int64)
        for _, vectors, numbers, _ in _looked_up(batches, codebooks):
            for part, (own, number) in enumerate(zip(vectors, numbers)):
                np.add.at(total[part], number, own)
                count[part] += np.bincount(number, minlength=len(count[part]))
        place = np.arange(total.size)
        each = np.repeat(count.reshape(-1), total.shape[2])
        columns = [pa.array(x) for x in (place, total.reshape(-1), each)]
        yield pa.RecordBatch.from_arrays(columns, ["place", "total", "count"])

    for _ in range(rounds):
        summed = (
            usable.where(length == size)
            .select("vector")
            .mapInArrow(lambda batches, now=codebooks: sums(batches, now), "place long, total long, count long")
            .groupBy("place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("count").alias("count"))
        )
        flat = codebooks.reshape(-1).copy()
        for place, total, count in summed.where("count > 0").collect():
            flat[place] = int(total) // count
        codebooks = flat.reshape(codebooks.shape)
    return codebooks


def encode(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add each vector's ``code``, one byte per part, and ``error``, the squared distance to what it stands for.

    Both are null for vectors of another length than the codebooks' and for
    those with a component of TOO_LARGE or more.
    """
    parts, entries, size = codebooks.shape
    if entries > 256:
        raise ValueError("a code has one byte per part, so a codebook can't have over 256 entries")
    fits = F.coalesce(F.size("vector") == parts * size, F.lit(False)) & F.lit(entries > 0)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, numbers, squares in _looked_up(batches, codebooks):
            codes = pa.array([code.tobytes() for code in numbers.T.astype(np.uint8)], pa.binary())
            columns = [part.column("row"), codes, pa.array(squares.sum(axis=0))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    none = whole.where(~fits).select("row", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return whole.where(fits).mapInArrow(coded, none.schema).unionByName(none)


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all ``vectors`` (vec_id, embedding, and any others) and encode them.

    Returns (row, code, error), with the whole input row in ``row``, and the codebooks.
    """
    whole = save(whole_vectors(vectors), "whole-vectors")
    codebooks = train_codebooks(whole, F.col("row.vec_id"))
    return save(encode(whole, codebooks), "vector-codes"), codebooks
