"""Baskets, retention, late lines and daily clickstream on small made-up rows, against brute force."""

from __future__ import annotations

import datetime as dt
import logging
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tillroll.operators import baskets, clickstream, countries, customers, forecast, returns
from tillroll.operators.normalize import MissingColumnsError
from tillroll.plans import jobs
from tillroll.schemas import LANDED_SCHEMA, WEB_EVENT_SCHEMA

DAY = dt.date(2024, 1, 31)


def _line(invoice, product="S1", customer=None, day=DAY, revenue=1.0, quantity=1.0, late=0, country="UK"):
    at = dt.datetime.combine(day or DAY, dt.time(23, 30))
    landed = at + dt.timedelta(days=late)
    return (invoice, product, "made-up item", quantity, at, 1.0, customer, country, day, revenue, "f", landed)


def test_frequent_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    held = {f"{n}": rng.sample(range(30), rng.randint(1, 12)) + [99] * (n % 3 > 0) for n in range(200)}
    held["big"] = list(range(30))
    lines = [_line(invoice, f"P{p:02}") for invoice, products in held.items() for p in products * rng.choice([1, 2])]
    lines += [_line("C1", "P01"), _line("x", None), _line("y", "P01", quantity=0.0), _line(None, "P02")]
    table = spark.createDataFrame(lines, LANDED_SCHEMA)
    single, pairs = Counter(), Counter()
    for products in held.values():
        codes = sorted({f"P{p:02}" for p in products})
        single.update(codes)
        pairs.update(combinations(codes, 2))
    n = len(held) + 1  # with the invoice whose only line names no product
    expected = {
        (a, b): (k, k / n, k / single[a], k / single[b], (k / n) / (single[a] / n * single[b] / n))
        for (a, b), k in pairs.items() if k / n >= 0.15
    }
    assert 5 < len(expected) < len(pairs)
    for part in (500, 4):  # with 4, every larger invoice is dealt over several tasks
        got = {tuple(r[:2]): tuple(r[2:]) for r in baskets.frequent_pairs(table, 0.15, part).collect()}
        assert got.keys() == expected.keys()
        assert all(got[pair] == pytest.approx(expected[pair]) for pair in expected)


def test_retention_by_hand(spark):
    feb, apr = dt.date(2024, 2, 1), dt.date(2024, 4, 30)
    lines = [
        _line("1", customer=1), _line("2", customer=1, day=feb, revenue=5.0), _line("3", customer=1, day=feb, revenue=None),
        _line("4", customer=2), _line("5", customer=2, day=apr, revenue=None), _line("6", customer=3, day=apr),
        _line("7"), _line("C8", customer=4), _line("9", customer=3, day=None),
    ]
    got = customers.customer_retention(spark.createDataFrame(lines, LANDED_SCHEMA)).orderBy("cohort_month", "months_since")
    january, april = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    assert [tuple(r) for r in got.collect()] == [
        (january, 0, 2, 2, 1.0, 2.0), (january, 1, 2, 1, 0.5, 5.0), (january, 3, 2, 1, 0.5, None), (april, 0, 1, 1, 1.0, 1.0),
    ]


def _event(event, user, at, kind="view", value=None, received=0):
    return (event, user, at, kind, "/p", None, value, None, at + dt.timedelta(hours=received))


def _brute_days(events):
    first = {}
    for e in sorted(events, key=lambda e: e[8]):
        first.setdefault(e[0], e)
    days, users = defaultdict(lambda: [0, 0, 0, 0.0]), defaultdict(list)
    for e in first.values():
        kind, day = (e[3] or "").strip().lower(), days[e[2].date()]
        day[1] += kind == "view"
        day[2] += kind == "purchase"
        day[3] += (e[6] or 0.0) * (kind == "purchase")
        if e[1] is not None:
            users[e[1]].append(e[2])
    for times in users.values():
        for before, at in zip([dt.datetime.min, *sorted(times)], sorted(times)):
            days[at.date()][0] += at - before > dt.timedelta(minutes=30)
    return {day: tuple(v) for day, v in days.items()}


def test_daily_clickstream_equals_brute_force(spark, scratch_dir):
    rng = random.Random(7)
    at = lambda: dt.datetime(2024, 3, 1, 20) + dt.timedelta(minutes=10 * rng.randrange(400))
    events = [_event(n, rng.choice([1, 2, 3, None]), at(), rng.choice([" View", "purchase ", "click", None]), 2.5, n % 5) for n in range(400)]
    # Made-up redeliveries, some of them dated another day.
    again = [_event(e[0], e[1], e[2] + dt.timedelta(days=e[0] % 2), e[3], e[6], 90) for e in events[::7]]
    table = spark.createDataFrame([*events, *again], WEB_EVENT_SCHEMA)
    for _ in range(2):  # a rerun leaves one copy
        days = jobs.daily_clickstream_job(table, f"{scratch_dir}/days", "daily_clicks", f"{scratch_dir}/table").collect()
        assert {r.day: tuple(r)[1:] for r in days} == _brute_days(events)
        assert len(days) == len({r.day for r in days}) == spark.read.parquet(f"{scratch_dir}/days").count()
    with pytest.raises(MissingColumnsError, match="user_id, value"):
        clickstream.daily_clickstream(table.drop("value", "user_id"))


def _random_lines(rng, n):
    """Made-up sales and returns of few customers and products over forty days."""
    lines = []
    for _ in range(n):
        back = rng.random() < 0.3
        line = list(_line(f"{'C' if back else ''}{rng.randrange(60)}", f"P{rng.randrange(3)}", rng.choice([1, 2, 3, None])))
        line[3] = rng.choice([1.0, 2.0, 5.0]) * (-1 if back else 1)
        line[4] = dt.datetime(2024, 3, 1) + dt.timedelta(hours=6 * rng.randrange(160))
        line[8], line[9] = line[4].date(), round(line[3] * rng.random(), 2)
        lines.append(tuple(line))
    return lines


def test_returns_equal_brute_force(spark):
    lines = _random_lines(random.Random(5), 500)
    sales = [s for s in lines if s[0][0] != "C"]
    expected = []
    for r in lines:
        if r[0][0] == "C":
            fits = [s for s in sales if s[6] == r[6] is not None and s[1] == r[1] and s[4] <= r[4] and s[3] >= -r[3]]
            best = min(fits, key=lambda s: (-s[4].timestamp(), s[0]), default=None)
            found = (best[0], best[4].date(), (r[4].date() - best[4].date()).days) if best else (None, None, None)
            expected.append((r[0], r[1], r[6], -r[3], -r[9], *found))
    got = [tuple(r) for r in returns.match_returns(spark.createDataFrame(lines, LANDED_SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len({r[5] for r in got}) > 10 and any(r[7] for r in got)


def test_customer_scores_equal_brute_force(spark):
    lines = [line for line in _random_lines(random.Random(6), 300) if line[0][0] != "C"]
    lines = [(*line[:6], n % 37, *line[7:]) for n, line in enumerate(lines)]
    summed = defaultdict(lambda: [dt.date.min, set(), 0.0])
    for line in lines:
        own = summed[line[6]]
        own[0], own[2] = max(own[0], line[8]), own[2] + line[9]
        own[1].add(line[0])
    measures = {c: (day, len(invoices), round(revenue, 4)) for c, (day, invoices, revenue) in summed.items()}
    score = lambda c, i: 1 + 5 * sum(m[i] < measures[c][i] for m in measures.values()) // len(measures)
    table = spark.createDataFrame(lines, LANDED_SCHEMA)
    got = {r.customer_id: tuple(r)[-3:] for r in customers.rfm_scores(table).collect()}
    assert got == {c: tuple(score(c, i) for i in range(3)) for c in measures}
    assert {s for scores in got.values() for s in scores} == {1, 2, 3, 4, 5}
    assert customers.rfm_scores(table.limit(0)).count() == 0


def test_country_spellings(spark):
    texts = ["Türkiye"] * 2 + ["Türkiye", " turkiye", "Côte d’Ivoire", "cote d'ivoire", "UK", "U K", None]
    rows = spark.createDataFrame([(t,) for t in texts], "country string")
    got = {r.spelling: (r.country, r.lines) for r in countries.merge_spellings(rows).collect()}
    ivory = "Côte d’Ivoire"  # of two spellings with one line each, the first in code-point order
    assert got == {
        "Türkiye": ("Türkiye", 2), "Türkiye": ("Türkiye", 1), " turkiye": ("Türkiye", 1), "UK": ("UK", 1), "U K": ("U K", 1),
        ivory: (ivory, 1), "cote d'ivoire": (ivory, 1),
    }


def test_forecast_beats_simple_rules(spark):
    rng = random.Random(9)
    last = dt.date(2024, 5, 31)
    per_weekday = {"UK": [20, 22, 25, 24, 30, 4, 12], "FR": [3, 3, 3, 3, 3, 0, 1], "old": [0] * 7}
    sold = {(c, n): max(0, round(rng.gauss(k[(last - dt.timedelta(n)).weekday()], 2))) for c, k in per_weekday.items() for n in range(70)}
    sold = {key: 0 if key[0] == "old" else k for key, k in sold.items()} | {("old", 69): 1, ("UK", 0): 25}
    lines = [_line(f"{c}{n}-{i}", country=c, day=last - dt.timedelta(n)) for (c, n), k in sold.items() for i in range(k)]
    rows = forecast.forecast_orders(spark.createDataFrame(lines, LANDED_SCHEMA)).collect()
    got = {(r.country, (last - r.day).days): r for r in rows}
    assert got.keys() == {(c, n) for c in per_weekday for n in range(-28, 28)}
    assert all(r.forecast_orders >= 0 and r.actual_orders == (sold[key] if key[1] >= 0 else None) for key, r in got.items())
    known = [key for key in got if key[1] >= 0]
    error = lambda guess: sum((guess(c, n) - sold[c, n]) ** 2 for c, n in known)
    ours = error(lambda c, n: got[c, n].forecast_orders)
    assert ours < error(lambda c, n: sold[c, n % 7 + 28])
    assert ours < error(lambda c, n: sum(sold[c, m] for m in range(28, 56)) / 28)


def test_rejected_lines_are_set_aside(spark, scratch_dir):
    lines = [_line("1"), _line("C2", quantity=-1.0), _line("C2", quantity=-1.0), _line(None, quantity=float("nan"), day=None, country=None)]
    table = spark.createDataFrame(lines, LANDED_SCHEMA)
    assert [tuple(r) for r in jobs.rejected_lines_job(table, f"{scratch_dir}/out").collect()] == [("f", 4, 3, 1, 1, 1, 2, 3)]
    saved = spark.read.parquet(f"{scratch_dir}/out")
    assert sorted(r.reasons for r in saved.collect()) == [["cancelled", "no_quantity"]] * 2 + [
        ["no_invoice", "no_date", "no_country", "no_quantity"]
    ]
    assert saved.drop("reasons").exceptAll(table).isEmpty()
