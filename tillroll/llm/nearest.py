"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.catalog import save



#: Vectors of a bucket that one task compares with the queries that visit it.
BUCKET_VECTORS = 5_000


class StableHash:
    """Tables of buckets along random (Gaussian, so 2-stable) directions.

    Each table cuts ``cuts`` directions into steps of ``width`` and names a
    bucket by its steps. Vectors of length 1 at a small angle tend to share
    buckets. Where they don't, they are mostly one step apart along one or two
    directions, on the side that the query lies closer to.
    """

    def __init__(self, dimensions: int, tables: int, cuts: int, width: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tables, self.cuts, self.width = tables, cuts, width
        self.directions = rng.standard_normal((dimensions, tables * cuts))
        self.shifts = rng.uniform(0, width, tables * cuts)
        self.factors = rng.integers(1, 2**62, cuts, dtype=np.int64) | 1

    def _steps(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Step along each direction, and how far into it the vector lies, from 0 to 1."""
        places = (vectors @ self.directions + self.shifts) / self.width
        steps = np.floor(places)
        shape = (len(vectors), self.tables, self.cuts)
        return steps.astype(np.int64).reshape(shape), (places - steps).reshape(shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table."""
        return (self._steps(vectors)[0] * self.factors).sum(axis=2)

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """For each vector and table, the ``count`` likeliest buckets of near vectors, likeliest first.

        A bucket's score is the sum of the squared distances to the borders
        that lead there; buckets up to three borders away are considered.
        """
        steps, inside = self._steps(vectors)
        moves = [()] + [
            tuple(zip(where, signs))
            for n in (1, 2, 3)
            for where in combinations(range(self.cuts), n)
            for signs in product((-1, 1), repeat=n)
        ]
        change = np.zeros((len(moves), self.cuts), dtype=np.int64)
        for row, move in enumerate(moves):
            for cut, sign in move:
                change[row, cut] = sign
        down, up = inside**2, (1 - inside) ** 2
        cost = down @ (change < 0).T + up @ (change > 0).T
        best = np.argsort(cost, axis=2, kind="stable")[:, :, :count]
        home = (steps * self.factors).sum(axis=2)
        return home[:, :, None] + (change @ self.factors)[best]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # very large components would overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    tables: int = 8,
    cuts: int = 8,
    width: float = 2.5,
    probes: int = 24,
) -> DataFrame:
    """The ``k`` vectors of largest cosine to each query, among those that hashing finds.

    ``vectors`` has ``vec_id`` (unique) and ``embedding`` (numbers, all of one
    length); other columns are ignored. ``is_query`` is a condition on them that
    picks the queries. Every vector is entered into each table of
    :class:`StableHash`; a query visits its ``probes`` likeliest buckets there.
    Bucket by bucket, the vectors found are ranked by their exact cosine in
    double precision, and the best of all buckets are merged. Ties go to the
    smaller id; the query's own row is left out. Buckets of more than
    BUCKET_VECTORS vectors are dealt over several tasks. Queries that find
    fewer than ``k`` vectors this way are compared with all vectors.

    Equal vectors are entered once, with their ``k`` + 1 smallest ids: no
    other of their ids can be in an answer. Vectors that are null, zero or
    have null or non-finite components take no part.

    Returns query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    some = F.exists(value, lambda x: x != 0)
    rows = save(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"), is_query.alias("asks")).where(
            usable & some
        ),
        "vectors",
    )
    first = rows.first()
    if first is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing = StableHash(len(first.vector), tables, cuts, width)

    def places(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                unit = _unit(_matrix(part.column("vector")))
                found = hashing.probes(unit, count) if count else hashing.buckets(unit)[:, :, None]
                n, _, each = found.shape
                repeated = part.take(pa.array(np.repeat(np.arange(n), tables * each)))
                table = pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), each), n))
                yield pa.RecordBatch.from_arrays(
                    [*repeated.columns, table, pa.array(found.reshape(-1))], ["name", "vector", "table", "bucket"]
                )

    def best_of_bucket(asking: pa.Table, there: pa.Table) -> pa.Table:
        ids, names = (x.column("name").to_numpy() for x in (asking, there))
        queries, scores = [], []
        if len(ids) and len(names):
            order = np.argsort(names)  # so that ties go to the smaller id
            names, vectors = names[order], _unit(_matrix(there.column("vector"))[order])
            for query, vector in zip(ids, _unit(_matrix(asking.column("vector")))):
                cosines = vectors @ vector
                best = np.argsort(-cosines, kind="stable")[: k + 1]
                queries.append(np.stack([np.full(len(best), query), names[best]]))
                scores.append(cosines[best])
        found = np.concatenate(queries, axis=1) if queries else np.empty((2, 0), dtype=np.int64)
        score = np.concatenate(scores) if scores else np.empty(0)
        return pa.table({"query_id": found[0], "name": found[1], "score": score})

    # Equal vectors under the least of their ids, and their first k + 1 ids.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    first_ids = rows.select("vector", "vec_id", F.row_number().over(alike).alias("n")).where(F.col("n") <= k + 1)
    members = save(
        first_ids.groupBy("vector").agg(F.min("vec_id").alias("name"), F.collect_set("vec_id").alias("ids")),
        "distinct-vectors",
    )
    shape = "name long, vector array<double>, table int, bucket long"
    entered = save(members.select("name", "vector").mapInArrow(lambda b: places(b, 0), shape), "vector-buckets")
    in_parts = F.ceil(F.count("*") / BUCKET_VECTORS).cast("int").alias("parts")
    parts = save(entered.groupBy("table", "bucket").agg(in_parts), "bucket-parts")
    sizes = parts.select(*[F.col(c).alias(f"{c}_") for c in parts.columns])
    index = entered.join(sizes, (F.col("table") == F.col("table_")) & (F.col("bucket") == F.col("bucket_"))).select(
        "name", "vector", "table", "bucket", F.pmod(F.xxhash64("name"), "parts_").cast("int").alias("part")
    )
    visits = (
        rows.where("asks")
        .select(F.col("vec_id").alias("name"), "vector")
        .mapInArrow(lambda b: places(b, probes), shape)
        .join(parts, ["table", "bucket"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )

    def ranked(asking: DataFrame, there: DataFrame, key: list[str]) -> DataFrame:
        """The ``k`` best answers to each query among the vectors that share a ``key`` with it."""
        found = (
            asking.groupBy(*key)
            .cogroup(there.groupBy(*key))
            .applyInArrow(best_of_bucket, "query_id long, name long, score double")
            .groupBy("query_id", "name")
            .agg(F.max("score").alias("score"))
        )
        nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "name")
        short = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
        answers = short.join(members.select("name", F.explode("ids").alias("vec_id")), "name").where("vec_id <> query_id")
        final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            answers.withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    probed = save(ranked(visits, index, ["table", "bucket", "part"]), "probed-neighbours")
    answered = probed.where(F.col("rank") == k).select("query_id")
    queries = rows.where("asks").select(F.col("vec_id").alias("name"), "vector")
    unfilled = save(queries.join(answered, F.col("name") == F.col("query_id"), "left_anti"), "unfilled-queries")
    n_unfilled = unfilled.count()
    if not n_unfilled:
        return probed
    # Every block of these queries meets every block of vectors.
    blocks, parts_of_all = (-(-n // BUCKET_VECTORS) for n in (n_unfilled, members.count()))
    block_of = lambda n: F.pmod(F.xxhash64("name"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = unfilled.withColumn("block", block_of(blocks)).withColumn("part", every(parts_of_all))
    there = members.select("name", "vector").withColumn("part", block_of(parts_of_all)).withColumn("block", every(blocks))
    return probed.join(answered, "query_id", "left_semi").unionByName(ranked(asking, there, ["block", "part"]))
