"""Near-duplicate documents by an exact Jaccard join over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.llm.components import connected_components
from tillroll.llm.prefix_tree import PrefixTree, needed_overlap
from tillroll.llm.shingles import in_slices, set_hash, shingle_sets

#: Shingles are counted by the upper bits of their hashes, in 2 ** COUNT_BITS counters.
COUNT_BITS = 18
#: Sets that one task compares with each other. Larger blocks are compared part by part.
BLOCK_SETS = 2_000

_COUNTER = np.uint64(64 - COUNT_BITS)


def _profile_bits(size: int) -> int:
    """Bits of a set's profile, so that a counter stands for two to four members."""
    return max(5, size.bit_length() - 2)


def _profile(shingles: np.ndarray) -> bytes:
    """Members by the upper bits of their hashes. Sets can't have more in common than their counters."""
    bits = _profile_bits(len(shingles))
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits)
    return counts.astype(np.uint16).tobytes()


def _set_rows(texts: DataFrame, words: int) -> DataFrame:
    """Each document's set: row_id, doc_id, text_key, set_id, size, profile."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            columns = {
                "row_id": batch.column("row_id"),
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "set_id": pa.array([set_hash(s) for s in sets], pa.int64()),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "profile": pa.array([_profile(s) for s in sets], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    shape = "row_id string, doc_id long, text_key long, set_id long, size long, profile binary"
    return texts.mapInArrow(describe, shape)


def _frequent_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each counter are: 0 for usual, more for frequent ones.

    All shingles of all documents are counted. Only counters well above the
    mean reach the driver, at most a quarter of the fixed number of counters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNT_BITS, dtype=np.int64)
        for batch in in_slices(batches):
            for shingles in shingle_sets(batch.column("text"), words):
                np.add.at(counts, (shingles >> _COUNTER).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"counter": pa.array(used), "n": pa.array(counts[used])})

    counters = save(
        texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")),
        "shingle-counts",
    )
    mean = (counters.agg(F.sum("n")).first()[0] or 0) / 2**COUNT_BITS
    levels = np.zeros(2**COUNT_BITS, dtype=np.uint8)
    for counter, n in counters.where(F.col("n") > 4 * mean + 4).collect():
        levels[counter] = np.log2(n / (mean + 1)) + 1
    return levels


def _prefixes(texts: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The rarest shingles of each set, as many as make similar sets share one: token, set_id, size."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a partition count once
        for batch in in_slices(batches):
            tokens, names, sizes, lengths = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                if not len(shingles) or (name := set_hash(shingles)) in seen:
                    continue
                seen.add(name)
                level = levels[(shingles >> _COUNTER).astype(np.int64)]
                n = len(shingles)
                tokens.append(shingles[np.argsort(level, kind="stable")][: n + 1 + (-percent * n) // 100])
                names.append(name)
                sizes.append(n)
                lengths.append(len(tokens[-1]))
            if tokens:
                columns = {
                    "token": pa.array(np.concatenate(tokens).view(np.int64)),
                    "set_id": pa.array(np.repeat(np.array(names, dtype=np.int64), lengths)),
                    "size": pa.array(np.repeat(np.array(sizes, dtype=np.int64), lengths)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return texts.select("text").mapInArrow(rarest, "token long, set_id long, size long")


def _blocks(prefixes: DataFrame, percent: int) -> DataFrame:
    """Blocks of sets such that any two similar sets are in one: block, set_id.

    Sets that share a token are lined up by size and cut where the next is too
    large to be similar. The first set of each line names the block, so the
    many tokens that near copies share lead to the same few blocks.
    """
    line = Window.partitionBy("token").orderBy("size", "set_id")
    too_large = lambda small, large: F.col(small) * 100 < F.col(large) * percent
    lined = prefixes.select(
        "*", F.lag("size").over(line).alias("before"), F.lead("size").over(line).alias("after")
    ).where(~(F.coalesce(too_large("before", "size"), F.lit(True)) & F.coalesce(too_large("size", "after"), F.lit(True))))
    first = F.when(F.coalesce(too_large("before", "size"), F.lit(True)), F.col("set_id"))
    return lined.select(F.last(first, ignorenulls=True).over(line).alias("block"), "set_id").distinct()


def _in_parts(blocks: DataFrame) -> DataFrame:
    """Spread large blocks over tasks: block, left, right, side, set_id.

    A block of up to BLOCK_SETS sets is one task. A larger one is dealt into
    parts of that size, and each two of its parts meet in a task.
    """
    sizes = blocks.groupBy(F.col("block").alias("b")).agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts"))
    parts = F.sequence(F.lit(0), F.col("parts").cast("int") - 1)
    return (
        blocks.join(sizes, F.col("block") == F.col("b"))
        .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
        .select("block", "set_id", "own", F.explode(parts).alias("other"))
        .select("block", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "set_id")
    )


def _could_match(sizes: np.ndarray, profiles: list[bytes], percent: int) -> np.ndarray:
    """Which sets of a block have a partner that is similar as far as profiles tell."""
    bits = np.array([_profile_bits(int(n)) for n in sizes])
    counts = [np.frombuffer(p, dtype=np.uint16).astype(np.int32) for p in profiles]
    matched = np.zeros(len(sizes), dtype=bool)
    by_size = np.argsort(sizes, kind="stable")
    for level in np.unique(bits):
        # Partners of the sets of this level have as many counters or a few times more.
        rows = by_size[bits[by_size] >= level]
        rows = rows[sizes[rows] * percent <= 100 * sizes[bits == level].max()]
        folded = np.stack([counts[r].reshape(2**level, -1).sum(axis=1) for r in rows])
        own = sizes[rows]
        for i in np.flatnonzero(bits[rows] == level):
            end = np.searchsorted(own * percent, 100 * own[i], side="right")
            common = np.minimum(folded[i], folded[i + 1 : end]).sum(axis=1)
            partners = common >= needed_overlap(own[i], own[i + 1 : end], percent)
            if partners.any():
                matched[rows[i]] = True
                matched[rows[i + 1 : end][partners]] = True
    return matched


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, row_id: Column | None = None) -> DataFrame:
    """Group documents that a chain of similar documents connects.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Two documents are linked when the Jaccard similarity of their sets of
    shingles of ``words`` words is at least ``percent`` %. No link is missed:

    1. Equal sets are taken together.
    2. Sets are ordered by one global order, rare shingles first. Similar sets
       share one of their first few shingles, which leads them to a block.
    3. In each block, profiles (counters of members) rule out sets that have
       no partner there. This needs no shingles and leaves few sets.
    4. The sets left go to their blocks in full. A prefix tree over each block
       finds links that connect all its similar sets.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id in reach, its own included), row_id. Null, blank and empty texts
    have no shingles and are linked with nothing. Shingles and sets are told
    apart by 64-bit hashes.
    """
    row_id = F.monotonically_increasing_id() if row_id is None else row_id
    texts = docs.select(
        row_id.cast("string").alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    rows = save(_set_rows(texts, words), "shingle-sets")
    sets = rows.where("size > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"),
        F.min(F.struct("doc_id", "text_key", "size", "profile")).alias("one"),
    )
    prefixes = _prefixes(texts, words, percent, _frequent_levels(texts, words))
    blocks = save(_in_parts(save(_blocks(prefixes, percent), "blocks")), "block-parts")

    def by_profile(block: pa.Table) -> pa.Table:
        keep = _could_match(block.column("size").to_numpy(), block.column("profile").to_pylist(), percent)
        return block.filter(pa.array(keep)).select(["block", "left", "right", "set_id"])

    candidates = save(
        blocks.join(sets.select("set_id", "one.size", "one.profile"), "set_id")
        .groupBy("block", "left", "right")
        .applyInArrow(by_profile, "block long, left int, right int, set_id long"),
        "candidates",
    )

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_slices(batches):
            found = {set_hash(s): s.tobytes() for s in shingle_sets(batch.column("text"), words)}
            found = {name: s for name, s in found.items() if name not in seen}
            seen |= found.keys()
            columns = {"set_id": pa.array(found, pa.int64()), "shingles": pa.array(found.values(), pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    def by_tree(block: pa.Table) -> pa.Table:
        names = block.column("set_id").to_pylist()
        tree = PrefixTree([np.frombuffer(s, dtype=np.uint64) for s in block.column("shingles").to_pylist()])
        u, v = zip(*found) if (found := tree.links(percent)) else ((), ())
        return pa.table({"u": pa.array([names[i] for i in u], pa.int64()), "v": pa.array([names[i] for i in v], pa.int64())})

    # One document of each set that is left is read again; repeated rows bring theirs twice.
    wanted = sets.join(candidates.select("set_id").distinct(), "set_id").select(
        F.col("one.doc_id").alias("id"), F.col("one.text_key").alias("key")
    )
    one_text = (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    shingles = (
        texts.join(wanted, one_text)
        .select("text")
        .mapInArrow(full_sets, "set_id long, shingles binary")
        .dropDuplicates(["set_id"])
    )
    links = (
        candidates.join(shingles, "set_id")
        .groupBy("block", "left", "right")
        .applyInArrow(by_tree, "u long, v long")
    )
    components = connected_components(links)
    named = sets.join(components, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), "first_doc"
    )
    named = save(named, "components")
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = named.join(first, "component").select("set_id", "component_id")
    return rows.drop("profile", "text_key").join(named, "set_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "row_id",
    )
