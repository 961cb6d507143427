"""CSV and Parquet readers and writers for invoice lines and curated tables.

CSV dialect, both ways: a header line, ``"`` as the quote and as its own
escape (a quote inside a quoted field is doubled), NULL as an empty field,
empty text as ``""``, and leading or trailing spaces kept. Ids are read as text, so ``007`` and
``7`` stay distinct; schema inference is never used, since it costs an
extra pass over the files and merges such ids.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import number_text

log = logging.getLogger(__name__)

SINGLE_FILE_NAME = "part-00000.parquet"
# Fields may hold line breaks, so one task reads a CSV file whole; this bounds its work.
CSV_ROWS_PER_FILE = 1_000_000

# Spark's reader gives this text to fields without any, which tells them from "".
NO_VALUE = "\x00"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


class OverwriteOwnInputError(ValueError):
    """Raised when a sink would replace the dataset it is reading from."""


def text_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The header names of CSV files at ``path``, read from the first line only."""
    first = spark.read.options(**CSV_READ_OPTIONS).csv(path).limit(0)
    return first.columns


def read_csv_text(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] | None = None,
    multi_line: bool = False,
    empty_text: bool = False,
) -> DataFrame:
    """Read CSV files with a header into text columns; an empty field is NULL.

    With ``empty_text``, ``""`` is empty text, as :func:`write_csv` writes it.
    Other programs may quote every field, so by default it is NULL as well.

    ``columns`` names the header fields; by default they are taken from the
    files' header. ``multi_line`` allows line breaks inside quoted fields,
    at the cost of reading each file in one task.
    """
    if columns is None:
        columns = csv_header(spark, path if isinstance(path, str) else path[0])
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if empty_text:
        reader = reader.option("nullValue", NO_VALUE)
    return reader.schema(text_schema(columns)).option("enforceSchema", "true").csv(path)


def as_csv_text(df: DataFrame) -> DataFrame:
    """Every column as its CSV text: dates ``YYYY-MM-DD``, times to the second."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = number_text(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False
) -> int:
    """Write UTF-8 CSV files with a header and return the number of rows written.

    The count comes from an :class:`Observation` on the write itself, so the
    data is not read twice. ``single_file`` writes one file through a
    one-partition shuffle, for small results only. Refuses to overwrite a
    dataset that ``df`` reads from, as :func:`overwrite_parquet` does.
    """
    if mode == "overwrite":
        _refuse_own_input(df, path)
    observation = Observation("csv_rows")
    out = as_csv_text(df).observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = out.repartition(1).write if single_file else out.write.option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
    writer.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    rows = int(observation.get["rows"])
    log.info("wrote %d rows as CSV to %s", rows, path)
    return rows


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether any input file of ``df`` lies at or under ``path``."""
    fs, target, jvm = hadoop_fs(df.sparkSession, path)
    target = fs.makeQualified(target).toUri().normalize()
    for name in df.inputFiles():
        file = jvm.java.net.URI(name)  # percent-encoded, unlike the path given
        if (file.getScheme() or "") != (target.getScheme() or ""):
            continue
        same_store = (file.getAuthority() or "") == (target.getAuthority() or "")
        if same_store and f"{file.getPath()}/".startswith(f"{target.getPath().rstrip('/')}/"):
            return True
    return False


def _refuse_own_input(df: DataFrame, path: str) -> None:
    if reads_from(df, path):
        raise OverwriteOwnInputError(f"refusing to overwrite {path}: it is an input of the data")


def overwrite_parquet(df: DataFrame, path: str) -> int:
    """Replace the Parquet dataset at ``path`` with ``df``; return rows written.

    Refuses, before writing anything, when ``df`` reads from ``path``:
    replacing a dataset while reading it would lose its rows.
    """
    _refuse_own_input(df, path)
    observation = Observation("parquet_rows")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(observation.get["rows"])
    log.info("wrote %d rows as Parquet to %s", rows, path)
    return rows


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read Parquet given as one file, a folder or a glob pattern.

    A location that matches nothing raises Spark's ``PATH_NOT_FOUND`` error.
    """
    return spark.read.parquet(location)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def write_single_parquet_file(
    df: DataFrame, folder: str, file_name: str = SINGLE_FILE_NAME
) -> str:
    """Write a small result as exactly one Parquet file ``folder/file_name``.

    The rows are shuffled into one partition (upstream work stays parallel)
    and written with Spark's overwrite mode, which replaces the folder's
    earlier content; the one data file just written is then renamed to the
    fixed name. Meant for aggregates that fit one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(folder)
    fs, folder_path, jvm = hadoop_fs(df.sparkSession, folder)
    parts = [
        s.getPath()
        for s in fs.listStatus(folder_path)
        if s.getPath().getName().endswith(".parquet")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in {folder}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    return target.toString()
