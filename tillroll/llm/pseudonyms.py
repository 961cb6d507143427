"""Format-preserving pseudonyms for personal numbers and dates by a keyed Feistel network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]+)++"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
PHONE = r"(?<!\d)(?:\+\d{1,3}[ -]?)?(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
CARD = r"(?<!\d)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\d)"
PERSONAL = "|".join([EMAIL, ADDRESS, DATE, PHONE, SOCIAL, CARD])


def permuted(value: Column, high: Column, low: Column, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high`` * ``low`` - 1, as a Feistel network."""
    value, high, low = (c.cast("long") for c in (value, high, low))  # doubles would lose digits above 2**53
    start = F.struct(
        F.call_function("div", value, low).alias("a"), F.pmod(value, low).alias("b"), high.alias("m"), low.alias("n")
    )

    def turn(state: Column, step: Column) -> Column:
        mixed = F.sha2(F.concat_ws("|", F.lit(key), state.m, state.n, step, state.b).cast("binary"), 256)
        number = F.conv(F.substring(mixed, 1, 15), 16, 10).cast("long")
        return F.struct(
            state.b.alias("a"), F.pmod(state.a + F.pmod(number, state.m), state.m).alias("b"),
            state.n.alias("m"), state.m.alias("n"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s.a * s.n + s.b)


def _permuted_digits(digits: Column, key: str) -> Column:
    """Digits for digits: the same number of them, permuted as a whole."""
    low = F.floor(F.length(digits) / 2)
    ten = F.lit(10.0)
    number = permuted(digits.cast("long"), F.pow(ten, F.length(digits) - low), F.pow(ten, low), key)
    return F.lpad(number.cast("string"), F.length(digits), F.lit("0"))


def _luhn_sum(digits: Column) -> Column:
    """The sum of Luhn's check, counting the last digit once and the one before twice."""
    each = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, at: F.struct(d.cast("int").alias("d"), at.alias("at")))
    worth = lambda x: F.when(x.at % 2 == 0, x.d).otherwise(F.floor(x.d / 5).cast("int") + x.d * 2 % 10)
    return F.aggregate(each, F.lit(0), lambda total, x: total + worth(x))


def _in_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, one by one, by ``digits``."""
    characters = F.split(found, "(?!^)(?!$)")
    nth = lambda at: F.length(F.regexp_replace(F.substring(found, F.lit(1), at + 1), r"\D", ""))
    return F.array_join(
        F.transform(characters, lambda c, at: F.when(c.rlike(r"\d"), F.substring(digits, nth(at), F.lit(1))).otherwise(c)), ""
    )


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of PERSONAL, or the match itself if it isn't valid."""
    is_a = lambda pattern: found.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(found, r"\D", "")
    n = F.length(digits)
    days = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    date = F.date_add(F.lit("1900-01-01").cast("date"), permuted(days, F.lit(271), F.lit(271), key).cast("int"))
    parts = F.split(found, r"\.")
    address = F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total * 256 + x.cast("long"))
    new = permuted(address, F.lit(2**16), F.lit(2**16), key)
    dotted = F.concat_ws(".", *[F.shiftright(new, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)])
    phone = F.concat(F.substring(digits, F.lit(1), n - 10), _permuted_digits(F.right(digits, F.lit(10)), key))
    payload = _permuted_digits(F.substring(digits, F.lit(1), n - 1), key)
    card = F.concat(payload, F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string"))
    name = F.substring(F.sha2(F.concat(F.lit(key), F.lower(found)).cast("binary"), 256), 1, 12)
    return (
        F.when(found.contains("@"), F.concat(F.lit("user."), name, F.lit("@example.com")))
        .when(is_a(ADDRESS), dotted)
        .when(is_a(DATE), F.coalesce(date.cast("string"), found))
        .when(is_a(PHONE), _in_format(found, phone))
        .when(is_a(SOCIAL), _in_format(found, _permuted_digits(digits, key)))
        .when(_luhn_sum(digits) % 10 == 0, _in_format(found, card))
        .otherwise(found)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal numbers and dates in texts by others of the same format.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Card
    numbers (valid by Luhn's check, and valid again afterwards), phone and
    social security numbers, network addresses and ISO dates (which stay
    between 1900 and 2101) are permuted within their format by a Feistel
    network under ``key``. Equal values so have equal pseudonyms in all
    documents, however they are spaced, and different values different ones.
    An email address has no such format and becomes a keyed name.

    Who has the key can undo the numbers. It is part of the query's plan, which
    Spark writes to its event log: keep that log as safe as the key, or hide the
    key there with ``spark.redaction.string.regex``.

    Returns doc_id, text and replaced, the number of replacements. Null texts
    stay null with 0 replacements. Invalid numbers and impossible dates stay.
    """
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)).alias("found"))
    new = found.withColumn("new", F.transform("found", lambda m: pseudonym(m, key)))
    between = F.split("text", PERSONAL, -1)
    after = F.zip_with("new", F.slice(between, F.lit(2), F.size("new")), lambda a, b: F.concat(a, b))
    replaced = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return new.select(
        "doc_id",
        F.when(F.size("found") > 0, F.concat(between[0], F.array_join(after, ""))).otherwise(F.col("text")).alias("text"),
        F.when(F.size("found") > 0, replaced).otherwise(0).alias("replaced"),
    )
