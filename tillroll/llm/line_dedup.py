"""Repeated passages, found by prefix doubling over word ids, with later copies deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.llm.staging import WHITE_SPACE, WORD
from tillroll.operators.ordering import with_positions

#: A word with the white space after it, and for a text's first word also before it.
PIECE = rf"(?:^{WHITE_SPACE}+)?{WORD}{WHITE_SPACE}*"
#: One in so many short runs, picked by its first word, is looked up first to see where text is unique.
SAMPLED = 8
#: Bits of a place that hold the word's number; the text's number is above them.
WORD_BITS = 30


def _word_ids(text: str) -> Column:
    return F.transform(F.array_remove(F.split(text, f"{WHITE_SPACE}+"), ""), lambda word: F.xxhash64(word))


def _name_runs(rows: DataFrame, words: int) -> DataFrame:
    """Turn ``names`` from ids of single words into ids of the runs of ``words`` words from each on.

    Explode them with an outer generator: for an inner one, Spark tests their
    size below all the steps, where the expression has grown exponentially.
    """
    length = 1
    while length < words:
        step = min(length, words - length)  # the last two halves may overlap
        later = F.slice("names", F.lit(step + 1), F.greatest(F.size("names") - step, F.lit(0)))
        rows = rows.withColumn("names", F.transform(later, lambda name, at: F.xxhash64(F.get("names", at), name)))
        length += step
    return rows


def _stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """Parts of texts that can hold a repeated run of ``min_words`` words: cut_key (the text), stretches (from, size).

    A run that has a shorter run found nowhere else isn't repeated. Texts
    without such short runs are left out; all of them can be repeated. Equal
    texts count as one place.
    """
    short = 2 ** (max(min_words // 2, 1).bit_length() - 1)
    numbered = texts.select("text_key", _word_ids("text").alias("ids"))
    # The first word says whether a run is picked, so only one in so many is hashed.
    starts = F.slice("ids", F.lit(1), F.greatest(F.size("ids") - short + 1, F.lit(0)))
    picks = F.array_compact(F.transform(starts, lambda word, at: F.when(word % SAMPLED == 0, at)))
    picked = F.transform(
        picks, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice("ids", at + 1, F.lit(short))).alias("name"))
    )
    lone = (
        numbered.select("text_key", (F.size("ids") - short + 1).alias("n"), F.explode_outer(picked).alias("run"))
        .where("run IS NOT NULL")
        .select("text_key", "n", "run.*")
        .groupBy("name")
        .agg(
            *[F.max(c).alias(c) for c in ("text_key", "n", "at")],
            F.min("text_key").alias("least_key"),
            F.min("at").alias("least_at"),
        )
        .where("text_key = least_key and at = least_at")
        .groupBy("text_key")
        .agg(F.max("n").alias("n"), F.sort_array(F.collect_list("at")).alias("at"))
    )
    cuts = lone.select("text_key", F.concat(F.array(F.lit(-1)), "at", F.array("n")).alias("cuts"))
    between = F.transform(
        F.slice("cuts", F.lit(2), F.size("cuts") - 1),
        lambda cut, i: F.struct(
            (F.get("cuts", i) + 1).alias("from"), (cut - F.get("cuts", i) + short - 2).alias("size")
        ),
    )
    return cuts.select(
        F.col("text_key").alias("cut_key"), F.filter(between, lambda s: s["size"] >= min_words).alias("stretches")
    )


def _is_first() -> Column:
    """Whether a row of texts is the first of its equals, once joined to the distinct texts."""
    return (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("owner"))


def _repeated_spans(texts: DataFrame, distinct: DataFrame, min_words: int) -> DataFrame:
    """Spans of words that an earlier place has too: span_no (the text), begins, ends (exclusive)."""
    whole = F.array(F.struct(F.lit(0).alias("from"), F.lit(2**31 - 1).alias("size")))
    stretches = save(
        distinct.join(_stretches(texts, min_words), F.col("key") == F.col("cut_key"), "left")
        .select("key", "owner", "text_no", F.coalesce("stretches", whole).alias("stretches"))
        .where(F.size("stretches") > 0),
        "stretches",
    )
    candidates = (
        texts.join(stretches.hint("merge"), _is_first())
        .select("text_no", "stretches", _word_ids("text").alias("ids"))
        .select("text_no", "ids", F.explode("stretches").alias("part"))
        .select("text_no", "part.from", F.slice("ids", F.col("part.from") + 1, F.col("part.size")).alias("names"))
    )
    place = F.shiftleft("text_no", WORD_BITS) + F.col("from") + F.col("at")
    runs = save(
        _name_runs(candidates, min_words)
        .select("text_no", "from", F.posexplode_outer("names").alias("at", "run_id"))
        .where("run_id is not null")
        .select("run_id", place.alias("place")),
        "word-runs",
    )
    # Saved, so that the join below can split a run with very many places over several tasks.
    repeated = save(
        runs.groupBy(F.col("run_id").alias("name"))
        .agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
        .where("latest > earliest")
        .drop("latest"),
        "repeated-runs",
    )
    near = lambda a, b: F.coalesce(b - a <= min_words, F.lit(False))
    begins = F.filter("at", lambda at, i: ~near(F.get("at", i - 1), at))
    ends = F.filter("at", lambda at, i: ~near(at, F.get("at", i + 1)))
    return (
        runs.join(repeated, F.col("run_id") == F.col("name"))
        .where("place > earliest")
        .groupBy(F.shiftright("place", WORD_BITS).alias("span_no"))
        .agg(F.sort_array(F.collect_set(F.col("place").bitwiseAND(2**WORD_BITS - 1).cast("int"))).alias("at"))
        .select("span_no", begins.alias("begins"), F.transform(ends, lambda at: at + min_words).alias("ends"))
    )


def delete_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete each run of ``min_words`` words or more that an earlier place has too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A run may
    begin and end anywhere in a line. Words are compared exactly, the white
    space between them isn't; a deleted word takes the white space after it
    along. Places are ordered by doc_id (null first), then within the text.

    Prefix doubling names the runs of 1, 2, 4, ... words from every word, and
    two overlapping names the runs of ``min_words``. Suffixes of the corpus that
    begin with the same run are one interval of common prefixes in its suffix
    array, and such intervals are all that is needed; so they are gathered by
    name, and the array isn't sorted. Together these runs cover exactly the
    maximal repeated ones. Equal texts are searched once.

    What is known of texts grows with them, so it is joined to them by sorting
    at every size and never broadcast.

    Returns one row per input row: doc_id, text, removed_words. Null texts stay
    null. Rows repeated in full count as one and are treated alike.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    owner = F.struct("doc_id")  # unlike the bare id, a struct counts null as the least
    long_enough = texts.where(F.length("text") >= 2 * min_words - 1)
    distinct = (
        long_enough.groupBy(F.col("text_key").alias("key"))
        .agg(F.min(owner).alias("owner"), (F.min(owner) != F.max(owner)).alias("copied"))
        .select("key", F.col("owner.doc_id").alias("owner"), "copied")
    )
    distinct = save(with_positions(distinct, [F.col("owner"), F.col("key")], "text_no"), "distinct-texts")
    spans = _repeated_spans(long_enough, distinct, min_words)
    edits = save(
        distinct.join(spans, F.col("text_no") == F.col("span_no"), "left")
        .where(F.col("copied") | F.col("begins").isNotNull())
        .select("key", "owner", "begins", "ends"),
        "edits",
    )
    pieces = F.when(F.col("key").isNotNull(), F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)))
    size = F.size("pieces")
    # A later copy of a whole text is one span, if it is long enough.
    later_copy = ~F.col("doc_id").eqNullSafe(F.col("owner"))
    none = F.array().cast("array<int>")
    spanned = lambda own, all_of_it: F.when(later_copy, F.when(size >= min_words, F.array(all_of_it)).otherwise(none)).otherwise(
        F.coalesce(own, none)
    )
    kept = F.zip_with(
        F.concat(F.array(F.lit(0)), "ends"),
        F.concat("begins", F.array(size)),
        lambda start, end: F.array_join(F.slice("pieces", start + 1, end - start), ""),
    )
    removed = F.aggregate(F.zip_with("begins", "ends", lambda b, e: e - b), F.lit(0), lambda total, n: total + n)
    changed = F.col("key").isNotNull() & (F.size("begins") > 0)
    return (
        texts.join(edits.hint("merge"), F.col("text_key") == F.col("key"), "left")
        .withColumn("pieces", pieces)
        .withColumns({"begins": spanned(F.col("begins"), F.lit(0)), "ends": spanned(F.col("ends"), size)})
        .select(
            "doc_id",
            F.when(changed, F.array_join(kept, "")).otherwise(F.col("text")).alias("text"),
            F.when(changed, removed).otherwise(0).alias("removed_words"),
        )
    )
