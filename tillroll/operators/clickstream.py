"""Clickstream metrics over web events: sessions, views, purchases, revenue.

Windows are anchored at ``as_of``, by default the latest event time. The
current window is ``(as_of - 24h, as_of]`` and the prior window the 24 hours
before it. Event types are compared trimmed and ignoring case, and each
``event_id`` counts once (redeliveries carry the same content).

Sessions: for each signed-in user, an event more than ``gap`` after the
user's previous event starts a new session (exactly ``gap`` stays in the
same one). A start only depends on the previous event, so a window's
sessions need only the events from ``gap`` before the window opens; older
history is never read.

Skew: a user's events are split into fixed time buckets, and the previous
event is found within the bucket (a window over ``(user, bucket)``) or, for
a bucket's first event, as the last event of the user's previous active
bucket (a window over one row per active bucket). A crawler that sends a
large share of all events is therefore spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.functions import (
    count_where,
    normalized_event_type,
    percent_change,
    safe_sum,
    signed_percent_text,
)
from tillroll.operators.normalize import MissingColumnsError

SESSION_GAP_MINUTES = 30
WINDOW_HOURS = 24
SESSION_BUCKET_MINUTES = 60
WEEK_DAYS = 7
VIEW = "view"
CART = "add_to_cart"
PURCHASE = "purchase"

# The columns the metrics read.
METRIC_COLUMNS = ["event_id", "user_id", "event_ts", "event_type", "value", "received_at"]


def distinct_events(events: DataFrame) -> DataFrame:
    """Each ``event_id`` once, as first received; redelivered copies are dropped.

    The kept copy is the one with the smallest ``received_at`` (remaining
    ties broken by the other columns), so the choice is deterministic. The
    minimum is a partial aggregate, so at most one row per event id and
    task is shuffled.
    """
    others = [c for c in events.columns if c not in ("event_id", "received_at")]
    first = F.min(F.struct("received_at", *others)).alias("_first")
    return events.groupBy("event_id").agg(first).select(
        *[F.col("event_id") if c == "event_id" else F.col(f"_first.{c}").alias(c) for c in events.columns]
    )


def first_receipts(events: DataFrame) -> DataFrame:
    """What the metrics need of each ``event_id``, as first received.

    Returns event_id, user_id, event_ts, is_view, is_purchase and value.
    Wide text columns stay out of the scan, and the event type is read before
    copies are dropped. All that is left has a fixed length, so Spark can keep
    the first receipts in a hash table and needs no sort.
    """
    received = F.coalesce("received_at", F.lit("0001-01-01").cast("timestamp_ntz"))  # null comes first
    narrow = events.select(
        "event_id", "user_id", "event_ts", "value", received.alias("received_at"),
        _is_type(VIEW).alias("is_view"), _is_type(PURCHASE).alias("is_purchase"),
    )
    kept = [F.min_by(c, "received_at").alias(c) for c in ("user_id", "event_ts", "is_view", "is_purchase", "value")]
    return narrow.groupBy("event_id").agg(*kept)


def latest_event_time(events: DataFrame) -> dt.datetime | None:
    """The largest ``event_ts``: one small aggregate job returning one value.

    Resolving it up front turns the window bounds into literals, which the
    Parquet scan uses to skip row groups outside the window.
    """
    return events.agg(F.max("event_ts")).first()[0]


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _is_type(name: str) -> Column:
    return F.coalesce(normalized_event_type("event_type") == F.lit(name), F.lit(False))


def _bucket(ts: Column, minutes: int) -> Column:
    # Minutes since 1970-01-01 on the wall clock, without any time zone.
    day_index = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("bigint")
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return F.floor((day_index * 1440 + minute_of_day) / F.lit(minutes)).cast("bigint")


def flag_session_starts(
    events: DataFrame,
    gap_minutes: int = SESSION_GAP_MINUTES,
    bucket_minutes: int = SESSION_BUCKET_MINUTES,
) -> DataFrame:
    """Add boolean ``session_start`` to each event; anonymous events get false.

    Ties in ``event_ts`` are ordered by ``event_id``, so of two events at
    the same instant only the first can start a session.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    known = events.where(F.col("user_id").isNotNull()).withColumn(
        "_bucket", _bucket(F.col("event_ts"), bucket_minutes)
    )
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("event_ts", "event_id")
    known = known.withColumn("_prev", F.lag("event_ts").over(in_bucket))
    edges = known.groupBy("user_id", "_bucket").agg(F.max("event_ts").alias("_last"))
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    edges = edges.select(
        "user_id", "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket_last")
    )
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    flagged = (
        known.join(edges, ["user_id", "_bucket"])
        .withColumn("session_start", prev.isNull() | (F.col("event_ts") > prev + gap))
        .drop("_bucket", "_prev", "_prev_bucket_last")
    )
    anonymous = events.where(F.col("user_id").isNull()).withColumn(
        "session_start", F.lit(False)
    )
    return flagged.unionByName(anonymous)


def with_sessions(events: DataFrame, bucket_minutes: int = SESSION_BUCKET_MINUTES) -> DataFrame:
    """Add ``session``, the time of the session's first event, to signed-in users' events; drops all others.

    The latest start is looked up within a time bucket, and else among the last
    starts of the user's earlier buckets, as in :func:`flag_session_starts`.
    """
    flagged = flag_session_starts(events.where(F.col("user_id").isNotNull()))
    start = F.when(F.col("session_start"), F.col("event_ts"))
    rows = flagged.withColumns({"_bucket": _bucket(F.col("event_ts"), bucket_minutes), "_start": start})
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("event_ts", "event_id")
    before = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("user_id", "_bucket").agg(F.max("_start").alias("_latest"))
    starts = starts.select("user_id", "_bucket", F.max("_latest").over(before).alias("_carried"))
    return (
        rows.withColumn("_own", F.max("_start").over(in_bucket))
        .join(starts, ["user_id", "_bucket"])
        .withColumn("session", F.coalesce("_own", "_carried"))
        .drop("_bucket", "_start", "_own", "_carried", "session_start")
    )


def _referrer() -> Column:
    """The text under ``ref`` of the props, if they are a valid JSON object."""
    ref = F.try_variant_get(F.try_parse_json("props"), "$.ref", "variant")
    return F.when(F.schema_of_variant(ref) == "STRING", ref.cast("string"))


def conversion_by_referrer(events: DataFrame) -> DataFrame:
    """For each referrer, how many sessions view, then add to the cart, then purchase.

    A session's referrer is that of its earliest event with one. Returns
    referrer (null for sessions without one), sessions, viewed, carted,
    purchased and conversion, the share of sessions with a purchase.
    """
    columns = ["event_id", "user_id", "event_ts", "event_type", "props", "received_at"]
    narrow = distinct_events(events.select(*columns)).select(
        "event_id", "user_id", "event_ts", _is_type(VIEW).alias("is_view"), _is_type(CART).alias("is_cart"),
        _is_type(PURCHASE).alias("is_purchase"), _referrer().alias("ref"),
    )
    rows = save(with_sessions(narrow), "session-events")
    session = ["user_id", "session"]
    at = lambda flag: F.when(F.col(flag), F.col("event_ts"))
    sessions = rows.groupBy(*session).agg(
        F.min(at("is_view")).alias("first_view"),
        F.max(at("is_purchase")).alias("last_purchase"),
        F.min(F.when(F.col("ref").isNotNull(), F.struct("event_ts", "ref")))["ref"].alias("referrer"),
    )
    # Any cart between the first view and the last purchase completes the path.
    carts = (
        rows.where("is_cart").select(*session, "event_ts")
        .join(sessions.drop("referrer"), session)
        .where("event_ts >= first_view")
        .groupBy(*session)
        .agg(F.coalesce(F.bool_or(F.col("event_ts") <= F.col("last_purchase")), F.lit(False)).alias("bought"))
    )
    return (
        sessions.join(carts, session, "left")
        .groupBy("referrer")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("first_view").alias("viewed"),
            F.count("bought").alias("carted"),
            count_where(F.col("bought")).alias("purchased"),
        )
        .withColumn("conversion", F.col("purchased") / F.col("sessions"))
    )


def window_events(
    events: DataFrame, as_of: dt.datetime, hours_back: int, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Distinct events from ``gap`` before ``as_of - hours_back`` up to ``as_of``."""
    start = as_of - dt.timedelta(hours=hours_back) - dt.timedelta(minutes=gap_minutes)
    return first_receipts(
        events.where((F.col("event_ts") >= _ts_literal(start)) & (F.col("event_ts") <= _ts_literal(as_of)))
    )


def _in_window(as_of: dt.datetime, hours_back: int, hours_len: int = WINDOW_HOURS) -> Column:
    end = as_of - dt.timedelta(hours=hours_back)
    start = end - dt.timedelta(hours=hours_len)
    ts = F.col("event_ts")
    return (ts > _ts_literal(start)) & (ts <= _ts_literal(end))


def _metric_columns(window: Column) -> dict[str, Column]:
    return {
        "sessions": count_where(window & F.col("session_start")).cast("double"),
        "views": count_where(window & F.col("is_view")).cast("double"),
        "purchases": count_where(window & F.col("is_purchase")).cast("double"),
        "revenue": safe_sum(F.when(window & F.col("is_purchase"), F.col("value"))),
    }


def _resolve_as_of(events: DataFrame, as_of: dt.datetime | None) -> dt.datetime | None:
    return latest_event_time(events) if as_of is None else as_of


def window_metrics(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: sessions, views, purchases and revenue of the last 24 hours."""
    as_of = _resolve_as_of(events, as_of)
    if as_of is None:
        return events.agg(
            F.lit(0).cast("bigint").alias("sessions"),
            F.lit(0).cast("bigint").alias("views"),
            F.lit(0).cast("bigint").alias("purchases"),
            F.lit(0.0).alias("revenue"),
        )
    recent = flag_session_starts(window_events(events, as_of, WINDOW_HOURS))
    cols = _metric_columns(_in_window(as_of, 0))
    return recent.agg(
        cols["sessions"].cast("bigint").alias("sessions"),
        cols["views"].cast("bigint").alias("views"),
        cols["purchases"].cast("bigint").alias("purchases"),
        cols["revenue"].alias("revenue"),
    )


def sessions_24h(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: sessions whose first event lies in the last 24 hours."""
    return window_metrics(events, as_of).select("sessions")


def page_views(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: view events in the last 24 hours, anonymous ones included."""
    as_of = _resolve_as_of(events, as_of)
    return _simple_count(events, as_of, "is_view", "views")


def purchases(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: purchase events in the last 24 hours, whatever their value."""
    as_of = _resolve_as_of(events, as_of)
    return _simple_count(events, as_of, "is_purchase", "purchases")


def _simple_count(events: DataFrame, as_of, flag: str, name: str) -> DataFrame:
    if as_of is None:
        return events.agg(F.lit(0).cast("bigint").alias(name))
    recent = window_events(events, as_of, WINDOW_HOURS, gap_minutes=0)
    return recent.agg(count_where(_in_window(as_of, 0) & F.col(flag)).alias(name))


def purchase_revenue(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: summed value of purchases in the last 24 hours; 0 when none."""
    as_of = _resolve_as_of(events, as_of)
    if as_of is None:
        return events.agg(F.lit(0.0).alias("revenue"))
    recent = window_events(events, as_of, WINDOW_HOURS, gap_minutes=0)
    window = _in_window(as_of, 0) & F.col("is_purchase")
    return recent.agg(safe_sum(F.when(window, F.col("value"))).alias("revenue"))


def kpis_vs_prior_window(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Sessions, views, purchases and revenue: last 24 hours against the 24 before.

    One row per metric with ``current``, ``prior``, ``pct_change`` (0 when
    prior is 0 or below), ``down`` (change below 0) and ``delta_text``
    (``+50.0%``). All eight numbers come from one aggregation pass.
    """
    as_of = _resolve_as_of(events, as_of)
    if as_of is None:
        as_of = dt.datetime(1970, 1, 1)
    recent = flag_session_starts(window_events(events, as_of, 2 * WINDOW_HOURS))
    current = _metric_columns(_in_window(as_of, 0))
    prior = _metric_columns(_in_window(as_of, WINDOW_HOURS))
    aggs = [current[m].alias(f"{m}_current") for m in current] + [
        prior[m].alias(f"{m}_prior") for m in prior
    ]
    wide = recent.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}_current").alias("current"),
                F.col(f"{m}_prior").alias("prior"),
            )
            for m in current
        ]
    )
    long = wide.select(F.inline(rows))
    pct = percent_change("current", "prior")
    return long.select(
        "metric",
        "current",
        "prior",
        pct.alias("pct_change"),
        (pct < 0).alias("down"),
        signed_percent_text(pct).alias("delta_text"),
    )


def daily_purchase_revenue(events: DataFrame) -> DataFrame:
    """Purchase revenue per calendar day of ``event_ts`` (days with purchases only)."""
    return (
        first_receipts(events)
        .where("is_purchase")
        .groupBy(F.to_date("event_ts").alias("day"))
        .agg(safe_sum("value").alias("revenue"))
    )


def daily_clickstream(events: DataFrame) -> DataFrame:
    """Sessions, views, purchases and revenue of each calendar day that has an event.

    A session counts on the day of its first event, also when it runs past
    midnight. Each event counts once, as first received, so later deliveries
    change nothing.
    """
    missing = [c for c in METRIC_COLUMNS if c not in events.columns]
    if missing:
        raise MissingColumnsError(missing, "web events")
    flagged = flag_session_starts(first_receipts(events))
    return flagged.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count_if("session_start").alias("sessions"),
        F.count_if("is_view").alias("views"),
        F.count_if("is_purchase").alias("purchases"),
        safe_sum(F.when(F.col("is_purchase"), F.col("value"))).alias("revenue"),
    )


def _calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def last_week_revenue(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Purchase revenue for each of the 7 days ending on ``as_of``'s day; 0 when none."""
    as_of = _resolve_as_of(events, as_of)
    spark = events.sparkSession
    if as_of is None:
        return spark.createDataFrame([], "day date, revenue double")
    last_day = as_of.date()
    first_day = last_day - dt.timedelta(days=WEEK_DAYS - 1)
    recent = events.where(
        (F.col("event_ts") >= _ts_literal(dt.datetime.combine(first_day, dt.time())))
        & (F.col("event_ts") < _ts_literal(dt.datetime.combine(last_day, dt.time()) + dt.timedelta(days=1)))
    )
    sums = daily_purchase_revenue(recent)
    return (
        _calendar(spark, first_day, last_day)
        .join(sums, "day", "left")
        .select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    )


def weekday_revenue(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Seven rows: day, its weekday label ``Mon`` to ``Sun`` and purchase revenue."""
    week = last_week_revenue(events, as_of)
    return week.select("day", F.date_format("day", "E").alias("weekday"), "revenue").orderBy("day")


def share_of_peak(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each of the last 7 days' purchase revenue divided by the week's peak.

    The share is 0 when the peak is 0 or below. The window spans the seven
    calendar rows only.
    """
    week = last_week_revenue(events, as_of)
    peak = F.max("revenue").over(Window.partitionBy())
    return week.select(
        "day",
        "revenue",
        F.when(peak <= 0, F.lit(0.0)).otherwise(F.col("revenue") / peak).alias("share"),
    ).orderBy("day")


def daily_revenue_change(events: DataFrame) -> DataFrame:
    """Day-over-day change of purchase revenue, every day between first and last event.

    Days without purchases count as 0. The previous day is matched by an
    equi-join on ``day - 1`` rather than an unpartitioned window.
    """
    bounds = events.agg(
        F.sequence(F.to_date(F.min("event_ts")), F.to_date(F.max("event_ts"))).alias("days")
    )
    days = bounds.select(F.explode("days").alias("day"))
    daily = days.join(daily_purchase_revenue(events), "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    prior = daily.select(F.date_add("day", 1).alias("day"), F.col("revenue").alias("prior"))
    return (
        daily.join(prior, "day")
        .select(
            "day",
            F.col("revenue").alias("current"),
            "prior",
            percent_change("revenue", "prior").alias("pct"),
        )
        .orderBy("day")
    )
