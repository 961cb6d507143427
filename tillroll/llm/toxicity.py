"""Toxic texts by a support vector machine over a gap-weighted subsequence kernel."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.llm.shingles import in_slices

#: Words whose scores a Python worker remembers.
REMEMBERED_WORDS = 500_000

#: Letters of a subsequence, the most letters that it may span, and what each skipped letter leaves of its weight.
ORDER, SPAN, GAP_DECAY = 4, 6, 0.6
#: Places of a subsequence's letters, counted from its first.
_SHAPES = [(0, *places) for places in combinations(range(1, SPAN), ORDER - 1)]

#: Digits that stand for letters they look like.
_LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_SPACE = b" \t\n\r\x0b\x0c"
_LOWER = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + "".join(_LOOKALIKES).encode(),
    b"abcdefghijklmnopqrstuvwxyz" + "".join(_LOOKALIKES.values()).encode(),
)
_DROPPED = bytes(b for b in range(128) if not chr(b).isalnum() and b not in _SPACE) + b"2689"
_SPELLED_OUT = re.compile(rb"(?<!\S)[a-z](?: [a-z]){3,}(?!\S)")

#: Letters a to z, then other bytes of UTF-8 letters; 0 marks both ends of a word.
_CODE = np.array([b - 96 if 97 <= b <= 122 else 27 + b % 36 if b >= 128 else 0 for b in range(256)], dtype=np.int64)
#: Subsequences are counted by a hash of this many bits.
_FEATURE_BITS = 20


def words_of(text: bytes) -> list[bytes]:
    """Words as letters alone; a word spelled out in single letters also counts in one piece."""
    clean = text.translate(_LOWER, _DROPPED)
    spelled = [m.replace(b" ", b"") for m in _SPELLED_OUT.findall(clean)]
    return clean.split() + spelled


def _subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, feature, weight) of every subsequence of ORDER letters or ends of words.

    A word's weights have the length 1, so that a product of two words is at most about 1.
    """
    data = np.frombuffer(b"".join(b"^^" + w + b"$$" for w in words), dtype=np.uint8)
    code = _CODE[data]
    number = np.repeat(np.arange(len(words)), [len(w) + 4 for w in words])
    owners, features, weights = [], [], []
    for shape in _SHAPES:
        n = max(0, len(code) - shape[-1])
        same = np.flatnonzero(number[:n] == number[shape[-1] :])
        feature = np.zeros(len(same), dtype=np.int64)
        for place in shape:
            feature = feature * 64 + code[same + place]
        owners.append(number[same])
        features.append(feature * 0x9E3779B1 % 2**32 >> 32 - _FEATURE_BITS)
        weights.append(np.full(len(same), GAP_DECAY ** (shape[-1] + 1 - ORDER)))
    owner, feature, weight = (np.concatenate(x) for x in (owners, features, weights))
    norm = np.sqrt(np.bincount(owner, weight**2, minlength=len(words)))
    return owner, feature, weight / norm[owner]


def word_scores(words: list[bytes], machine: np.ndarray) -> np.ndarray:
    """The kernel expansion ``machine``, a weight per subsequence, applied to each word."""
    out = np.empty(len(words))
    for at in range(0, len(words), 20_000):
        part = words[at : at + 20_000]
        owner, feature, weight = _subsequences(part)
        out[at : at + len(part)] = np.bincount(owner, weight * machine[feature], minlength=len(part))
    return out


def _kernels(words: list[bytes], marks: list[bytes]) -> np.ndarray:
    """The kernel of each word with each landmark."""
    owner, feature, weight = _subsequences(marks)
    used, row = np.unique(feature, return_inverse=True)
    table = np.zeros((len(used), len(marks)), np.float32)
    np.add.at(table, (row, owner), weight)
    place = np.full(2**_FEATURE_BITS, -1)
    place[used] = np.arange(len(used))
    out = np.zeros((len(words), len(marks)), np.float32)
    for at in range(0, len(words), 5_000):
        owner, feature, weight = _subsequences(words[at : at + 5_000])
        shared = np.flatnonzero(place[feature] >= 0)
        shared = shared[np.argsort(owner[shared], kind="stable")]
        owner, row, weight = owner[shared], place[feature[shared]], weight[shared, None].astype(np.float32)
        starts = np.flatnonzero(np.append(True, owner[1:] > owner[:-1])[: len(owner)])
        for first in range(0, len(starts), 40):  # few words at a time stay in the processor's cache
            some = starts[first : first + 41]
            end = some[40] if len(some) > 40 else len(owner)
            products = table[row[some[0] : end]] * weight[some[0] : end]
            out[at + owner[some[:40]]] = np.add.reduceat(products, some[:40] - some[0], axis=0)
    return out


def _expansion(words: list[bytes], factors: np.ndarray) -> np.ndarray:
    """The weight per subsequence of a sum of kernels with ``words``."""
    owner, feature, weight = _subsequences(words)
    return np.bincount(feature, weight * factors[owner], minlength=2**_FEATURE_BITS)


def _svm(
    x: np.ndarray, norm: np.ndarray, toxic: np.ndarray, clean: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """A support vector machine under squared hinge loss, by Newton steps: a factor for each landmark, and the bias.

    ``x`` has the kernels of each word with the landmarks, ``norm`` those among
    the landmarks. Each word was seen ``toxic`` times under label 1 and
    ``clean`` times under label 0.
    """
    n = x.shape[1]
    ridge = np.zeros((n + 1, n + 1))
    ridge[:n, :n], ridge[n, n] = norm + 1e-6 * np.eye(n), 1e-3
    w = np.zeros(n + 1)
    for _ in range(30):
        margin = x @ w[:-1].astype(np.float32) + w[-1]
        up, down = toxic * (margin < 1), clean * (margin > -1)
        hessian, gradient = ridge.copy(), np.zeros(n + 1)
        inside = np.flatnonzero(up + down)  # rows that are far on their right side have no say
        for at in range(0, len(inside), 5_000):
            rows = inside[at : at + 5_000]
            part = np.hstack([x[rows], np.ones((len(rows), 1))])
            hessian += cost * (part.T * (up + down)[rows]) @ part
            gradient += cost * part.T @ (up - down)[rows]
        before, w = w, np.linalg.solve(hessian, gradient)
        if np.abs(x @ (w - before)[:-1].astype(np.float32)).max() < 1e-3:
            break
    return w[:-1], float(w[-1])


def landmarks_of(words: list[bytes], toxic: np.ndarray, clean: np.ndarray, count: int) -> list[bytes]:
    """Words to compare all others with: two thirds the most telling of toxic texts, one third the most common of clean ones."""
    share = toxic.sum() / (toxic.sum() + clean.sum())
    telling = np.argsort(-(toxic - (toxic + clean) * share) / np.sqrt(toxic + clean + 1), kind="stable")
    usual = np.argsort(-clean, kind="stable")
    return [words[n] for n in dict.fromkeys([*telling[: count * 2 // 3], *usual[: count // 3]])]


@dataclass
class ToxicityModel:
    """Scores texts by their most toxic word."""

    machine: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def worst_words(self, texts: list[bytes], known: dict[bytes, float]) -> list[tuple[float, bytes]]:
        """Each text's most toxic word after the machine's output for it; ``known`` keeps words' outputs."""
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        words = [words_of(t) or [b""] for t in texts]
        new = list({w for own in words for w in own if w not in known})
        known.update(zip(new, word_scores(new, self.machine).tolist()))
        worst = [max(own, key=lambda w: (known[w], w)) for own in words]
        return [(known[w] + self.bias, w) for w in worst]

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def _fit_probability(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (toxic - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def train_toxicity(texts: DataFrame, landmarks: int = 300) -> ToxicityModel:
    """Train on ``texts`` (text, toxic 0 or 1), a sample that the caller keeps bounded.

    Words are compared by the kernel of their subsequences, approximated from
    ``landmarks`` words (Nystroem). They are counted on the executors. All
    their counts, bounded like the sample, reach the driver, where the machine
    is trained. Without texts of both labels, the model gives every text the
    share of toxic ones.

    At first a toxic text's label is carried to all its words. Usual words then
    have both labels, and only insults come from toxic texts alone. The machine
    is trained again with each toxic text counted under its worst word only.
    """
    texts = texts.select(F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    seen = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not (seen.get(0) and seen.get(1)):
        always = 500.0 if seen.get(1) else -500.0
        return ToxicityModel(np.zeros(2**_FEATURE_BITS), 0.0, 0.0, always)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter[bytes](), Counter[bytes]()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update(set(words_of(text or b"")))
        words = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts[::-1])]
        yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "clean"])

    counts = (
        texts.mapInArrow(count, "word binary, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    counted = counts.orderBy("word").toArrow()  # in a fixed order, so that reruns agree
    toxic, clean = (counted.column(c).to_numpy().astype(float) for c in ("toxic", "clean"))
    words = counted.column("word").to_pylist()
    marks = landmarks_of(words, toxic, clean, landmarks)
    kernels, among_marks = _kernels(words, marks), _kernels(marks, marks)

    def machine(toxic: np.ndarray, cost: float) -> ToxicityModel:
        factors, bias = _svm(kernels, among_marks, toxic, clean, cost)
        return ToxicityModel(_expansion(marks, factors), bias)

    model = machine(toxic, cost=0.1)

    def pick(batches: Iterator[pa.RecordBatch], model: ToxicityModel = model) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in in_slices(batches):
            found = model.worst_words([t or b"" for t in batch.column(0).to_pylist()], known)
            yield pa.RecordBatch.from_arrays([pa.array([w for _, w in found], pa.binary())], ["word"])

    worst = texts.where("toxic = 1").select("text").mapInArrow(pick, "word binary").groupBy("word").count()
    times = {bytes(r.word): r["count"] for r in worst.collect()}
    toxic = np.array([times.get(w, 0) for w in words], dtype=float)
    model = machine(toxic, cost=1.0)
    labelled = score_toxicity(texts, model).select("margin", "toxic").toPandas()
    model.slope, model.offset = _fit_probability(labelled.margin.to_numpy(), labelled.toxic.to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``margin`` and ``score``, the probability that a text is toxic.

    Every word of the whole text is judged and the worst one counts. Other
    columns are kept, but for earlier ones named like the new ones. Null and
    empty texts are scored as a word without letters.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "margin", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in in_slices(batches):
            worst = model.worst_words([t or b"" for t in batch.column(len(others)).to_pylist()], known)
            margins = np.array([margin for margin, _ in worst])
            found = [pa.array(margins), pa.array(model.probability(margins))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*others, "margin", "score"])

    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, StructType([*rows.schema[:-1], StructField("margin", DoubleType()), StructField("score", DoubleType())]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 2_000) -> DataFrame:
    """Texts with label ``toxic``, up to ``per_label`` of each label in a fixed random order."""
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = [labels.where(F.col("toxic") == y).select("doc_id", "toxic").orderBy(*order).limit(per_label) for y in (0, 1)]
    # At most twice per_label rows are broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")
