"""The incremental daily aggregate and event landing, on small made-up files.

Files land in a folder between runs of an available-now stream; results
are compared with the batch aggregate over everything that landed.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tillroll.schemas import LANDED_SCHEMA, WEB_EVENT_SCHEMA
from tillroll.streaming import incremental, landing

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
T = dt.datetime(2024, 3, 1, 10, 0)


def _line(inv, qty, price, country, day, revenue, source):
    ts = dt.datetime.combine(day, dt.time(9, 0)) if day else None
    return (inv, "S1", "made-up item", qty, ts, price, None, country, day, revenue, source,
            dt.datetime(2024, 3, 5))


FILE_1 = [
    _line("100", 2.0, 1.5, "UK", D1, 3.0, "f1"),
    _line("100", 1.0, 2.0, "UK", D1, 2.0, "f1"),
    _line("100", 1.0, 2.0, "UK", D1, 2.0, "f1"),
    _line("C101", 1.0, 2.0, "UK", D1, 2.0, "f1"),
    _line("c102", 1.0, 2.0, "UK", D1, None, "f1"),
    _line("103", float("nan"), 2.0, "FR", D1, 1.0, "f1"),
    _line("104", 0.0, 2.0, "FR", D2, 0.0, "f1"),
    _line(None, 1.0, 2.0, "FR", D2, 2.0, "f1"),
    _line("105", 1.0, -4.0, "FR", D2, -4.0, "f1"),
]
# A late file: invoice 100 continues on D1 and a new invoice arrives for D2.
FILE_2 = [
    _line("100", 3.0, 1.0, "UK", D1, 3.0, "f2"),
    _line("106", 1.0, 1.0, "France", D2, 1.0, "f2"),
]


def _land(spark, rows, at):
    spark.createDataFrame(rows, LANDED_SCHEMA).write.mode("append").parquet(at)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    at, store, out = (os.path.join(scratch_dir, p) for p in ("land", "store", "out"))
    _land(spark, FILE_1, at)
    batch = spark.read.schema(LANDED_SCHEMA).parquet(at)
    incremental.process_batch(batch, 0, store, out)
    before = _rows(incremental.read_output(spark, out))
    incremental.process_batch(batch, 0, store, out)
    assert _rows(incremental.read_output(spark, out)) == before


def test_deliveries_are_told_apart_within_and_across_batches(spark, scratch_dir):
    at, store, out = (os.path.join(scratch_dir, p) for p in ("land", "store", "out"))
    files = [[_line(str(n), 1.0, 1.0, "UK", D1, 1.0, f"f{n}")] * 2 for n in range(8)]
    land = lambda rows: spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(at)
    places = (at, store, out, os.path.join(scratch_dir, "ck"))
    for n in range(0, 8, 2):
        for rows in (files[n], files[n + 1], files[n], files[0]):  # two files, one of them twice, and the first again
            land(rows)
        incremental.start(spark, *places, compact_after=2).awaitTermination()
        [row] = incremental.read_output(spark, out).collect()
        assert (row.order_count, row.line_count) == (n + 2, 2 * (n + 2))


def _event(eid, user, minutes, kind, received_minutes):
    return (eid, user, T + dt.timedelta(minutes=minutes), kind, "/p", None, None, "{}",
            T + dt.timedelta(minutes=received_minutes))


def test_events_stored_once_with_first_receipt(spark, scratch_dir):
    src, zone, ck = (os.path.join(scratch_dir, p) for p in ("src", "zone", "ck"))
    wave_1 = [_event(1, 7, 0, "view", 1), _event(2, 7, 5, "view", 6), _event(2, 7, 5, "view", 9),
              _event(3, None, 60 * 30, "click", 60 * 30)]
    # Made-up redelivery of event 1 and a late event for the first day.
    wave_2 = [_event(1, 7, 0, "view", 60 * 48), _event(4, 8, 10, "purchase", 60 * 50)]
    spark.createDataFrame(wave_1, WEB_EVENT_SCHEMA).write.parquet(src)
    landing.start(spark, src, zone, ck).awaitTermination()
    spark.createDataFrame(wave_2, WEB_EVENT_SCHEMA).write.mode("append").parquet(src)
    landing.start(spark, src, zone, ck).awaitTermination()
    landing.start(spark, src, zone, ck).awaitTermination()
    stored = landing.read_landed(spark, zone)
    got = {r.event_id: r for r in stored.collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert stored.count() == 4
    assert got[1].received_at == T + dt.timedelta(minutes=1)
    assert got[2].received_at == T + dt.timedelta(minutes=6)
    assert (got[4].year, got[4].month, got[4].day) == (2024, 3, 1)
    assert (got[3].year, got[3].month, got[3].day) == (2024, 3, 2)
    assert os.path.isdir(os.path.join(zone, "year=2024", "month=3", "day=1"))
    assert stored.where(F.col("day") == 1).count() == 3
