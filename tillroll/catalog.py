"""Locating input tables and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder laid out as ``<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark`` that tells column names apart by case.

    A result with both ``Quantity`` and ``quantity`` can only be saved or
    grouped in such a session. ``spark`` itself stays as it is.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate datasets.

    This is ``spark.checkpoint.dir`` when the session names one. Otherwise a
    folder under the session's warehouse location is registered as the
    checkpoint folder, so every executor sees the same place.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_tillroll_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run's outputs."""
    return f"{shared_dir(spark)}/tillroll-work/{label}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under :func:`shared_dir` and read it back.

    What several later steps read is so computed once, and a lost executor
    costs a few tasks instead of the whole history.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
