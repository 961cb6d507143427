"""Batch jobs of the retail pipeline: normalize, aggregate, publish and load.

The job functions take locations (any Hadoop-supported URI) and return
the number of rows written, counted by an ``Observation`` on the write so
no dataset is read twice. The ``(spark, root)`` functions run a job on the
tables of a data folder, writing under a fresh folder of the session's
shared working location, and return what a reader gets back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.catalog import read_table, work_dir
from tillroll.operators import cleaning, clickstream, filters, warehouse, zones
from tillroll.operators.aggregate import daily_country
from tillroll.operators.normalize import normalize_lines, prepare_lines
from tillroll.plans import clicks, lines
from tillroll.schemas import NORMALIZED_COLUMNS, NORMALIZED_SCHEMA
from tillroll.sources import files, workbook

log = logging.getLogger(__name__)

LANDING_RANGE = (dt.date(2024, 11, 1), dt.date(2024, 11, 30))

DAILY_TABLE = f"{warehouse.DEFAULT_SCHEMA}.daily_clickstream"

TYPED_CSV_OPTIONS = {
    **files.CSV_READ_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "multiLine": "true",
    "nullValue": files.NO_VALUE,
}


def read_normalized_csv(spark: SparkSession, location: str) -> DataFrame:
    """Normalized invoice lines saved as CSV, read back with their types."""
    return spark.read.options(**TYPED_CSV_OPTIONS).schema(NORMALIZED_SCHEMA).csv(location)


def normalize_extract_job(extract: DataFrame, out: str) -> int:
    """Normalize a raw eight-column extract and save it as one UTF-8 CSV dataset.

    Headers are trimmed and renamed, values typed; no row is dropped.
    Returns the number of rows written.
    """
    rows = files.write_csv(normalize_lines(extract).select(*NORMALIZED_COLUMNS), out)
    log.info("normalized %d invoice lines into %s", rows, out)
    return rows


def workbook_ingest_job(spark: SparkSession, archives: str, out: str) -> int:
    """Normalize the invoice lines of workbooks in ZIP archives and save them as one UTF-8 CSV dataset.

    Date and number cells keep their values, so nothing depends on how a
    workbook shows them. An archive without a workbook fails the job with an
    error that names it. Returns the number of rows written.
    """
    return normalize_extract_job(workbook.read_zip_workbooks(spark, archives), out)


def rejected_lines_job(lines: DataFrame, out: str) -> DataFrame:
    """Set the lines that the batch job rejects aside at ``out``, and count them per landing file.

    The saved lines have all their columns and ``reasons``. A rerun replaces them.
    """
    reasoned = cleaning.with_reasons(lines)
    rows = files.overwrite_parquet(reasoned.where(F.size("reasons") > 0), out)
    log.info("set %d rejected lines aside in %s", rows, out)
    return cleaning.rejections_by_file(reasoned)


def daily_clickstream_job(events: DataFrame, out: str, table: str = DAILY_TABLE, table_location: str | None = None) -> DataFrame:
    """Sum up web events per day, replace the Parquet at ``out`` and load it into ``table``.

    Missing columns fail the job before any row is read. A rerun replaces
    both outputs. Returns the table.
    """
    rows = files.overwrite_parquet(clickstream.daily_clickstream(events), out)
    log.info("wrote %d days of clickstream to %s", rows, out)
    return warehouse.replace_load(events.sparkSession, out, table, table_location)


def daily_country_job(lines: DataFrame, out: str) -> int:
    """Clean normalized lines, aggregate per country and day, replace the Parquet at ``out``.

    Missing required columns fail the job before any row is read; the
    invoice date and line revenue are derived only when absent.
    """
    rows = files.overwrite_parquet(daily_country(prepare_lines(lines)), out)
    log.info("wrote %d country-day rows to %s", rows, out)
    return rows


def retail_batch_run(
    extract: DataFrame,
    root: str,
    table: str = warehouse.DEFAULT_TABLE,
    table_location: str | None = None,
) -> DataFrame:
    """End to end: raw extract to typed lines, raw zone CSV, curated Parquet and the warehouse table.

    Reruns replace every output, so the table holds the same rows after
    any number of runs. The typed lines are saved in the staging zone, so the
    extract is parsed once. ``table_location`` keeps the table's files at a
    location of the caller's choosing instead of the catalog's warehouse.
    """
    spark = extract.sparkSession
    raw_at = f"{zones.zone_path(root, 'raw')}/invoice_lines"
    curated_at = f"{zones.zone_path(root, 'curated')}/daily_country"
    staged_at = f"{zones.zone_path(root, 'staging')}/invoice_lines"
    files.overwrite_parquet(normalize_lines(extract).select(*NORMALIZED_COLUMNS), staged_at)
    staged = spark.read.parquet(staged_at)
    files.write_csv(staged, raw_at)
    daily_country_job(staged, curated_at)
    return warehouse.recreate_load(spark, curated_at, table, table_location)


def normalize_extract(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "normalized")
    normalize_extract_job(read_table(spark, root, "source_lines"), out)
    return read_normalized_csv(spark, out)


def daily_country_batch(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "daily-country")
    daily_country_job(read_table(spark, root, "invoice_lines"), out)
    return spark.read.parquet(out)


def retail_batch(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end run under a fresh storage root that also holds the table's files."""
    run_root = work_dir(spark, "retail-run")
    return retail_batch_run(
        read_table(spark, root, "source_lines"),
        run_root,
        table_location=f"{run_root}/warehouse/agg_retail_daily_country",
    )


def daily_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """The daily clickstream table, with its files under a fresh working folder."""
    at = work_dir(spark, "daily-clickstream")
    return daily_clickstream_job(read_table(spark, root, "web_events"), f"{at}/days", table_location=f"{at}/table")


def rejected_lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected invoice lines per landing file; the lines go to a fresh working folder."""
    return rejected_lines_job(read_table(spark, root, "invoice_lines"), work_dir(spark, "rejected-lines"))


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines written as CSV and read back as text."""
    lines = read_table(spark, root, "invoice_lines")
    out = work_dir(spark, "csv-sink")
    files.write_csv(lines, out)
    return files.read_csv_text(spark, out, columns=lines.columns, multi_line=True, empty_text=True)


def parquet_single_file_sink(spark: SparkSession, root: str) -> DataFrame:
    """The curated table written as one fixed-name Parquet file and read back."""
    folder = work_dir(spark, "single-file")
    path = files.write_single_parquet_file(read_table(spark, root, "country_day_totals"), folder)
    return spark.read.parquet(path)


def filtered_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's filtered rows exported as one CSV file and read back as text."""
    rows = filters.analysis_filters(read_table(spark, root, "country_day_totals"))
    out = work_dir(spark, "export")
    files.write_csv(rows, out, single_file=True)
    return files.read_csv_text(spark, out, columns=rows.columns, multi_line=True, empty_text=True)


def zone_publish(spark: SparkSession, root: str) -> DataFrame:
    """Raw extract and curated table published under one storage root."""
    return zones.publish_zones(
        read_table(spark, root, "source_lines"),
        read_table(spark, root, "country_day_totals"),
        work_dir(spark, "zones"),
        raw_name="source_lines",
        curated_name="country_day_totals",
    )


def date_partitioned_landing(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines landed by invoice day, read back for November 2024."""
    lines = read_table(spark, root, "invoice_lines")
    at = work_dir(spark, "landing")
    zones.land_by_date(lines, at)
    return zones.read_date_range(spark, at, lines.schema, *LANDING_RANGE)



# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names; the tests compare the job queries above with these.
CURATED_ROWS_SQL = "SELECT * FROM country_day_totals"

ZONE_ROWS_SQL = """
SELECT 'raw' AS zone, COUNT(*) AS row_count FROM source_lines
UNION ALL
SELECT 'curated' AS zone, COUNT(*) AS row_count FROM country_day_totals
"""

LANDED_RANGE_SQL = f"""
SELECT *, CAST(year(invoice_date) AS INTEGER) AS year,
       CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(day(invoice_date) AS INTEGER) AS day
FROM invoice_lines
WHERE invoice_date BETWEEN DATE '{LANDING_RANGE[0]}' AND DATE '{LANDING_RANGE[1]}'
"""

NORMALIZE_EXTRACT_JOB_SQL = lines.NORMALIZE_LINES_SQL

REJECTED_LINES_BY_FILE_SQL = """
WITH r AS (
  SELECT source_file, invoice_no IS NULL AS no_invoice, invoice_date IS NULL AS no_date, country IS NULL AS no_country,
         COALESCE(starts_with(invoice_no, 'C'), false) AS cancelled,
         NOT COALESCE(quantity > 0 AND NOT isnan(quantity), false) AS no_quantity
  FROM invoice_lines)
SELECT source_file, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE no_invoice OR no_date OR no_country OR cancelled OR no_quantity) AS rejected,
       COUNT(*) FILTER (WHERE no_invoice) AS no_invoice, COUNT(*) FILTER (WHERE no_date) AS no_date,
       COUNT(*) FILTER (WHERE no_country) AS no_country, COUNT(*) FILTER (WHERE cancelled) AS cancelled,
       COUNT(*) FILTER (WHERE no_quantity) AS no_quantity
FROM r GROUP BY source_file
"""

DAILY_CLICKSTREAM_SQL = clicks.DAILY_CLICKSTREAM_SQL

RETAIL_BATCH_RUN_SQL = f"""
SELECT country, invoice_date, SUM(line_revenue) AS total_revenue,
       COUNT(DISTINCT invoice_no) AS order_count, COUNT(*) AS line_count
FROM ({lines.NORMALIZE_LINES_SQL})
WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
  AND NOT starts_with(invoice_no, 'C') AND quantity > 0
GROUP BY country, invoice_date
"""
