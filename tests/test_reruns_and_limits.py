"""Reruns, odd text and filters on small made-up rows, with expected values written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.functions import date_from_text, exact_sum, parse_datetime
from tillroll.functions.parsing import DAY_FIRST_PATTERN, ISO_TIME_PATTERN, to_whole_number
from tillroll.operators import filters, ordering, zones
from tillroll.plans import jobs, lines
from tillroll.schemas import CURATED_SCHEMA, LANDED_SCHEMA, WEB_EVENT_SCHEMA
from tillroll.sources import files
from tillroll.streaming import incremental, landing

DAY = dt.date(2024, 3, 1)
AT = dt.datetime(2024, 3, 1, 10, 0)


def _texts(spark, expression, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("t"))).collect()]


def test_times_dates_and_ids(spark):
    times = ["5/3/2024 14:07", "5/3/2024 14:07:60", "2024-03-05 14:07:09", "2024-03-05T14:07:09", "31/02/2024 10:00"]
    expected = [dt.datetime(2024, 3, 5, 14, 7), None, dt.datetime(2024, 3, 5, 14, 7, 9), None, None]
    assert _texts(spark, parse_datetime, times) == expected
    days = ["2024-01-01", "2024-01-01 99:99", "2024-01-01 23:59", "2023-02-30"]
    assert _texts(spark, date_from_text, days) == [dt.date(2024, 1, 1), None, dt.date(2024, 1, 1), None]
    ids = ["17850.0", "9007199254740993", "9223372036854775807", "9223372036854775808", "1.5", "x"]
    assert _texts(spark, to_whole_number, ids) == [17850, 9007199254740993, 9223372036854775807, None, None, None]


def test_times_are_parsed_with_few_expressions(spark):
    fractions = ["2024-03-05 14:07:09.5", "2024-12-31 23:59:59.9999995", "2024-03-05 14:07:09.1234564"]
    assert _texts(spark, parse_datetime, fractions) == [
        dt.datetime(2024, 3, 5, 14, 7, 9, 500_000), dt.datetime(2025, 1, 1), dt.datetime(2024, 3, 5, 14, 7, 9, 123_456)
    ]
    # One regular expression for each part of a time makes large extracts slow.
    plan = spark.range(1).select(F.lit("x").alias("t")).select(parse_datetime("t").alias("at"))._jdf.queryExecution().analyzed().toString()
    assert plan.count(DAY_FIRST_PATTERN) == plan.count(ISO_TIME_PATTERN) == 2


def test_numbers_can_be_saved_beside_their_text(spark, scratch_dir):
    spark.createDataFrame([("3", " 2.50 "), ("1d", None)], "Quantity string, UnitPrice string").write.parquet(
        f"{scratch_dir}/source_lines.parquet"
    )
    numbers = lines.to_number(spark, scratch_dir)
    numbers.withColumns({}).write.parquet(f"{scratch_dir}/numbers")
    back = numbers.sparkSession.read.parquet(f"{scratch_dir}/numbers")
    assert back.columns == ["Quantity", "UnitPrice", "quantity", "unit_price"]
    assert {tuple(r) for r in back.collect()} == {("3", " 2.50 ", 3.0, 2.5), ("1d", None, None, None)}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_sums_keep_large_and_small_values(spark):
    total = lambda xs: spark.createDataFrame([(x,) for x in xs], "x double").agg(exact_sum("x")).first()[0]
    assert total([1e30, 5.0]) == 1e30
    assert total([1e-9] * 4) == pytest.approx(4e-9)


def test_positions_over_many_partitions(spark):
    rows = spark.range(0, 20_000, 1, 7).select((F.col("id") * 7919 % 5003).alias("key"), F.lit("a").alias("text"))
    placed = ordering.with_positions(rows, [F.col("key")]).orderBy("position").collect()
    assert [r.position for r in placed] == list(range(1, 20_001))
    assert [r.key for r in placed] == sorted(r.key for r in placed)


def test_overwrite_refuses_other_spellings_of_its_input(spark, scratch_dir):
    at = f"{scratch_dir}/with space"
    spark.range(3).write.parquet(at)
    for spelling in (at, os.path.relpath(at), f"file:{at}", f"{scratch_dir}/x/../with space"):
        with pytest.raises(files.OverwriteOwnInputError):
            files.overwrite_parquet(spark.read.parquet(at), spelling)
    assert spark.read.parquet(at).count() == 3


def test_line_breaks_survive_csv(spark, scratch_dir):
    columns = "InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string"
    extract = spark.createDataFrame([("1", "S", 'two\nlines, "quoted"', "2", "5/3/2024 14:07", "1.5", "7", "UK")], columns)
    jobs.normalize_extract_job(extract, f"{scratch_dir}/lines")
    [line] = jobs.read_normalized_csv(spark, f"{scratch_dir}/lines").collect()
    assert (line.description, line.line_revenue, line.customer_id) == ('two\nlines, "quoted"', 3.0, 7)
    published = zones.publish_zones(extract, spark.range(2).toDF("n"), f"{scratch_dir}/zones").collect()
    assert sorted(tuple(r) for r in published) == [("curated", 2), ("raw", 1)]
    for _ in range(2):
        table = jobs.retail_batch_run(extract, f"{scratch_dir}/run", "rerun_batch", f"{scratch_dir}/batch-table")
        assert [r.total_revenue for r in table.collect()] == [3.0]


def test_filters_scan_little_and_skip_absent_columns(spark, scratch_dir):
    rows = [("UK", DAY, 1.0, 1, 1), ("UK", None, 2.0, 1, 1), ("FR", DAY, None, 1, 1), (None, DAY, 3.0, 1, 1), ("FR", DAY, 4.0, 1, 1)]
    spark.createDataFrame(rows, CURATED_SCHEMA).write.parquet(f"{scratch_dir}/totals")
    totals = spark.read.parquet(f"{scratch_dir}/totals")
    left = filters.analysis_filters(totals)
    assert sorted(r.total_revenue for r in left.collect()) == [1.0, 4.0]
    assert left._jdf.queryExecution().optimizedPlan().toString().count("parquet") <= 8
    assert filters.analysis_filters(totals.drop("invoice_date")).count() == 3
    assert filters.analysis_filters(totals.drop("total_revenue", "country")).count() == 4
    assert filters.analysis_filters(totals, [], revenue_range=(2.0, 3.0)).count() == 1


def test_old_and_repeated_invoice_files(spark, scratch_dir):
    def land(invoice, source):
        line = (invoice, "S1", "made-up item", 1.0, AT, 2.0, None, "UK", DAY, 2.0, source, AT)
        spark.createDataFrame([line], LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    def run():
        places = [f"{scratch_dir}/{p}" for p in ("in", "store", "out", "checkpoint")]
        incremental.start(spark, *places).awaitTermination()
        return [(r.order_count, r.line_count) for r in incremental.read_output(spark, places[2]).collect()]

    land("1", "a")
    assert run() == [(1, 1)]
    land("1", "a")  # the same file delivered again, under a new name
    assert run() == [(1, 1)]
    known = set(os.listdir(f"{scratch_dir}/in"))
    land("2", "b")
    for name in set(os.listdir(f"{scratch_dir}/in")) - known:
        os.utime(f"{scratch_dir}/in/{name}", (1_600_000_000, 1_600_000_000))
    assert run() == [(2, 2)]


def test_event_delivered_again_with_another_day(spark, scratch_dir):
    names = WEB_EVENT_SCHEMA.names
    for days in (0, 1):
        event = dict.fromkeys(names) | {"event_id": 5, "event_ts": AT + dt.timedelta(days), "received_at": AT + dt.timedelta(days)}
        row = spark.createDataFrame([tuple(event[n] for n in names)], WEB_EVENT_SCHEMA)
        row.write.mode("append").parquet(f"{scratch_dir}/in")
        landing.start(spark, f"{scratch_dir}/in", f"{scratch_dir}/zone", f"{scratch_dir}/checkpoint").awaitTermination()
    assert [r.event_ts for r in landing.read_landed(spark, f"{scratch_dir}/zone").collect()] == [AT]
