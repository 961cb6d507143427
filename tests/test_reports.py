"""Queries that SQL cannot state exactly, against brute-force Python over the same tables.

Covers text renderings, positions of sorted output, previews and CSV round trips,
on the small tables and on the odd ones (nulls, repeated rows and keys).
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tillroll.plans import jobs, lines, reports

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def root(request):
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, request.param)


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _date_of(text):
    if text is None:
        return None
    t = text.strip()
    try:
        if len(t) == 10 or (len(t) > 10 and t[10] in " T"):
            return dt.date.fromisoformat(t[:10]) if t[4] == "-" and t[7] == "-" else None
    except ValueError:
        return None
    return None


def test_to_text(spark, root):
    got = lines.to_text(spark, root).collect()
    src = _table(root, "invoice_lines")
    assert len(got) == len(src)
    for row in got:
        if row.quantity_text is not None and row.quantity_text != "NaN":
            float(row.quantity_text)
        if row.customer_text is not None:
            assert row.customer_text.lstrip("-").isdigit()
    expected = sorted((r["invoice_no"] is None, r["invoice_no"] or "") for r in src)
    assert sorted((r.invoice_no_text is None, r.invoice_no_text or "") for r in got) == expected
    back = [r.quantity_text for r in got]
    want = [r["quantity"] for r in src]
    assert sorted(str(float(t)) if t not in (None, "NaN") else str(t) for t in back) == sorted(
        str(q) if q is None or not math.isnan(q) else "NaN" for q in want
    )


def _money(x, places):
    q = Decimal(1).scaleb(-places)
    d = Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP)
    if d == 0:
        d = abs(d)
    return f"{d:,.{places}f}"


def test_format_metrics(spark, root):
    k = reports.kpis(spark, root).first()
    got = reports.format_metrics(spark, root).first()
    assert got.rows_text == f"{k.row_count:,}"
    assert got.orders_text == f"{k.orders:,}"
    assert got.revenue_text == _money(k.revenue, 2)
    assert got.aov_text == _money(k.avg_order_value, 2)
    whole = _money(k.revenue, 0)
    assert got.revenue_whole == (f"-${whole[1:]}" if whole.startswith("-") else f"${whole}")


def test_sort_by_date(spark, root):
    got = reports.sort_by_date(spark, root).collect()
    src = [r for r in _table(root, "country_day_totals") if _date_of(r["invoice_date"])]
    assert [r.position for r in got] == list(range(1, len(src) + 1))
    dates = [r.invoice_date for r in got]
    assert dates == sorted(dates)
    assert sorted((str(r.country), r.invoice_date, str(r.total_revenue)) for r in got) == sorted(
        (str(r["country"]), _date_of(r["invoice_date"]), str(r["total_revenue"])) for r in src
    )


def test_sorted_preview(spark, root):
    got = reports.sorted_preview(spark, root).collect()
    src = _table(root, "country_day_totals")
    assert [r.position for r in got] == list(range(1, len(src) + 1))
    keys = [((r.invoice_date is None, r.invoice_date or dt.date.min),
             (r.country is None, r.country or "")) for r in got]
    assert keys == sorted(keys)
    assert sorted(keys) == sorted(
        ((_date_of(r["invoice_date"]) is None, _date_of(r["invoice_date"]) or dt.date.min),
         (r["country"] is None, r["country"] or "")) for r in src
    )


def test_limit_preview(spark, root):
    got = reports.limit_preview(spark, root).collect()
    src = _table(root, "country_day_totals")
    assert len(got) == min(10, len(src))
    rows = {tuple(r.values()) for r in src}
    assert all(tuple(r) in rows for r in got)


def test_csv_sink_reads_back_every_value(spark, root):
    got = jobs.csv_sink(spark, root).collect()
    src = _table(root, "invoice_lines")
    assert len(got) == len(src)

    def text_of(r):
        def num(x):
            if x is None:
                return None
            return "NaN" if math.isnan(x) else x

        return (
            r["invoice_no"], r["stock_code"], r["description"], num(r["quantity"]),
            r["invoice_datetime"].strftime("%Y-%m-%d %H:%M:%S") if r["invoice_datetime"] else None,
            num(r["unit_price"]), r["customer_id"], r["country"],
            r["invoice_date"].isoformat() if r["invoice_date"] else None, num(r["line_revenue"]),
            r["source_file"],
        )

    def parsed(r):
        def num(t):
            if t is None:
                return None
            return "NaN" if t == "NaN" else float(t)

        return (
            r.invoice_no, r.stock_code, r.description, num(r.quantity), r.invoice_datetime,
            num(r.unit_price), None if r.customer_id is None else int(r.customer_id), r.country,
            r.invoice_date, num(r.line_revenue), r.source_file,
        )

    assert sorted(map(str, map(parsed, got))) == sorted(map(str, map(text_of, src)))


def test_filtered_csv_export_matches_filters(spark, root):
    got = jobs.filtered_csv_export(spark, root).collect()
    want = reports.analysis_filters(spark, root).collect()
    assert len(got) == len(want)

    def as_text(r):
        return (r.country, None if r.invoice_date is None else r.invoice_date.isoformat(),
                None if r.total_revenue is None else float(r.total_revenue),
                r.order_count, r.line_count)

    def from_text(r):
        return (r.country, r.invoice_date,
                None if r.total_revenue is None else float(r.total_revenue),
                None if r.order_count is None else int(r.order_count),
                None if r.line_count is None else int(r.line_count))

    assert sorted(map(str, map(from_text, got))) == sorted(map(str, map(as_text, want)))
