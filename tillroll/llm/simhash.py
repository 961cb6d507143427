"""Near copies by 64-bit fingerprints of word shingles, found with covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.llm.components import connected_components
from tillroll.llm.shingles import in_slices

#: Fingerprints from which a bucket is cut up by finer masks.
CROWDED = 4_096
#: Shingles of a text whose bits are counted at a time.
_AT_ONCE = 100_000


def fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit number.

    A bit is 1 if it is set in over half of the XXH64 hashes (seed 42) of all
    shingles of ``words`` words, repeated ones included. Letters A to Z count
    as lower case and words end at ASCII white space. A text of fewer words is
    one shingle as a whole; without words the fingerprint is 0.
    """
    split = (text or b"").lower().split()
    if not split:
        return 0
    line = b" ".join(split)
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    ends = ends[min(words, len(split)) - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), _AT_ONCE):
        spans = zip(starts[at : at + _AT_ONCE].tolist(), ends[at : at + _AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big", signed=True)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits``, one of which leaves out any ``radius`` of them.

    Every bit gets a non-zero code of ``radius`` + 1 binary digits. For each
    such code v there is a mask of the bits whose codes have an odd number of
    digits in common with v. ``radius`` codes can't span all the digits, so
    some v has an even number in common with each of them. A mask keeps about
    half of the bits.
    """
    codes = 2 ** (radius + 1)
    coded = [(bit, 1 + n % (codes - 1)) for n, bit in enumerate(bits)]
    return [sum(1 << bit for bit, code in coded if (code & v).bit_count() % 2) for v in range(1, codes)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _spanning_links(members: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of at most ``radius`` bits that connect all ``members`` that such links can connect.

    Whatever is near to a member that was reached is reached as well and not
    compared again, so members that are all alike take few comparisons.
    """
    while len(members):
        reached, members = [members[0]], members[1:]
        while reached and len(members):
            one = reached.pop()
            near = np.bitwise_count(members ^ one) <= radius
            if near.any():
                found, members = members[near], members[~near]
                reached.extend(found)
                yield np.full(len(found), one), found


def _links(buckets: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets, which are runs of rows with equal mask and masked value."""
    held = np.empty((3, 0), np.int64)

    def linked(rows: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        prints, sizes = rows[2].view(np.uint64), np.diff(starts, append=rows.shape[1])
        small = sizes <= 32
        for start, size in zip(starts[~small], sizes[~small]):
            yield from _spanning_links(prints[start : start + size], radius)
        # Small buckets all at once: each row with the next one, with the one after it, and so on.
        ends = np.repeat(np.where(small, starts + sizes, 0), sizes)
        left = np.arange(len(prints))
        for step in range(1, 32):
            left = left[left + step < ends[left]]
            near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= radius]
            yield prints[near], prints[near + step]

    def batches(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for ends in linked(rows, starts):
            if len(ends[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["u", "v"])

    for batch in buckets:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
        held = rows[:, starts[-1] :]  # the last bucket may go on in the next batch
        yield from batches(rows[:, : starts[-1]], starts[:-1])
    if held.shape[1]:
        yield from batches(held, np.zeros(1, np.int64))


def simhash_groups(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Each distinct fingerprint is entered once under every mask of
    :func:`covering_masks`, so no pair within the radius is missed. A bucket
    with more than CROWDED fingerprints is cut up by masks over the bits that
    its own mask leaves out. About 16 bits are then left free, so no bucket has
    more than some 65,000 fingerprints, however many near copies there are.
    Buckets return links that connect their members, not all pairs.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits),
    component_id (smallest doc_id of the group). Texts that are null, empty or
    blank have fingerprint 0 and are linked like any other. Null ids are passed
    over: component_id is null only where no row of the group has an id.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            prints = pa.array([fingerprint(text.as_py(), words) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = save(rows.mapInArrow(hashed, "doc_id long, fingerprint long"), "fingerprints")
    distinct = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")

    masks = covering_masks(list(range(64)), radius)
    finer = {
        mask: [mask | more for more in covering_masks([b for b in range(64) if not mask >> b & 1], radius)]
        for mask in masks
    }
    longs = lambda numbers: F.array(*[F.lit(_signed(n)).cast("long") for n in numbers])
    under = lambda mask: F.col("fingerprint").bitwiseAND(F.col(mask)).alias("masked")
    entered = distinct.select(F.explode(longs(masks)).alias("mask"), "fingerprint").select(
        "mask", under("mask"), "fingerprint"
    )
    sizes = entered.groupBy("mask", "masked").agg(F.count("*").alias("members"))
    crowded = save(sizes.where(F.col("members") > CROWDED).select("mask", "masked"), "crowded-buckets")
    all_finer = F.create_map(*[x for mask in masks for x in (F.lit(_signed(mask)).cast("long"), longs(finer[mask]))])
    cut_up = (
        entered.join(crowded, ["mask", "masked"], "left_semi")
        .select(F.explode(F.element_at(all_finer, F.col("mask"))).alias("mask"), "fingerprint")
        .select("mask", under("mask"), "fingerprint")
    )
    buckets = entered.join(crowded, ["mask", "masked"], "left_anti").unionByName(cut_up)
    links = (
        buckets.repartition("mask", "masked")
        .sortWithinPartitions("mask", "masked")
        .mapInArrow(lambda batches: _links(batches, radius), "u long, v long")
    )

    linked = connected_components(links)
    members = save(
        distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
        ),
        "fingerprint-components",
    )
    groups = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(groups, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
