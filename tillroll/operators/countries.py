"""One name for all spellings of a country."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plain_name(text: str) -> str:
    """``text`` without outer white space, case and accents, and with straight apostrophes."""
    decomposed = unicodedata.normalize("NFD", text.strip().replace("\u2019", "'").casefold())
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


def merge_spellings(lines: DataFrame) -> DataFrame:
    """Each spelling of a country with the spelling that most of its lines have.

    Spellings are of one country if :func:`plain_name` makes them equal. Ties go
    to the first in code-point order. Returns spelling, country, lines. Only
    distinct spellings are compared, not lines.
    """

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    spellings = lines.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    same = Window.partitionBy("plain").orderBy(F.desc("lines"), "spelling")
    return (
        spellings.select(F.col("country").alias("spelling"), "lines", plain("country").alias("plain"))
        .withColumn("country", F.first("spelling").over(same))
        .select("spelling", "country", "lines")
    )
