"""Per-visitor feature and score formulas as native Column expressions.

Each function takes columns (or names) and returns a Column, so the formulas
compose into one projection that Catalyst folds and codegen compiles.
Divisions are guarded, because ANSI mode makes a zero divisor an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit import config as C


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_c(ts))


def week_start(ts: Column | str) -> Column:
    """Monday that starts the Monday-to-Sunday week of a timestamp."""
    return F.trunc(F.to_date(_c(ts)), "week")


def calendar_buckets(ts: Column | str) -> tuple[Column, Column]:
    """The calendar date of a timestamp and the Monday that starts its week."""
    return calendar_date(ts), week_start(ts)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from `start` to `end` (not calendar-day steps).

    Subtracting zone-less timestamps gives an exact day-time interval, so the
    session time zone (and its daylight-saving gaps) plays no part.
    """
    return F.extract(F.lit("DAY"), _c(end) - _c(start)).cast("bigint")


def activity_span(first: Column | str, last: Column | str) -> Column:
    """Whole days from a visitor's first to last event."""
    return elapsed_days(first, last)


def recency(last: Column | str, as_of: Column) -> Column:
    """Whole days from a visitor's last event to the reference time."""
    return elapsed_days(last, as_of)


def frequency(events: Column | str, span: Column | str) -> Column:
    """Events per day of the activity span, counting the first day."""
    return _c(events).cast("double") / (_c(span) + 1)


def conversion_rate(transactions: Column | str, events: Column | str) -> Column:
    """Purchase events over all events; a fixed fallback for a visitor without events."""
    return F.when(_c(events) > 0, _c(transactions) / _c(events)).otherwise(
        F.lit(C.EMPTY_CONVERSION_RATE)
    )


def cart_abandonment_rate(carts: Column | str, transactions: Column | str) -> Column:
    """Share of cart additions not followed by a purchase. Negative when purchases exceed carts."""
    return F.when(
        _c(carts) > 0, (_c(carts) - _c(transactions)) / _c(carts)
    ).otherwise(F.lit(0.0))


def view_to_cart_rate(views: Column | str, carts: Column | str) -> Column:
    """Cart additions per view; may exceed 1."""
    return F.when(_c(views) > 0, _c(carts) / _c(views)).otherwise(F.lit(0.0))


def _num(v: Column | float) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def clv_estimate(
    transactions: Column | str,
    events: Column | str,
    recency_days: Column | str,
    clv: C.ClvParams,
) -> Column:
    """Lifetime value: purchases decayed by inactivity, or a value per event for non-buyers.

    Non-buyer value does not decay, so a long-lapsed browser can be worth more
    than a long-lapsed buyer. Never below the floor. The three settings may be
    numbers or Columns (one scenario per row).
    """
    tx = _c(transactions)
    decayed = tx * _num(clv.avg_transaction_value) * F.exp(-_c(recency_days) / _num(clv.decay_factor))
    raw = F.when(tx == 0, _c(events) * _num(clv.base_event_value)).otherwise(decayed)
    return F.greatest(raw.cast("double"), F.lit(C.CLV_FLOOR))


def bounce_flag(events: Column | str, min_events: int | Column) -> Column:
    """1 when the visitor has exactly the minimum number of events."""
    return (_c(events) == (min_events if isinstance(min_events, Column) else F.lit(min_events))).cast("long")


def return_visitor(sessions: Column | str) -> Column:
    """1 when the visitor has more than one distinct event time."""
    return (_c(sessions) > 1).cast("long")


def events_per_session(events: Column | str, sessions: Column | str) -> Column:
    """Events per distinct event time; 0 without sessions."""
    return F.coalesce(F.try_divide(_c(events).cast("double"), _c(sessions)), F.lit(0.0))


def raw_churn_score(
    recency_days: Column | str,
    freq: Column | str,
    conv: Column | str,
    abandonment: Column | str,
    total_transactions: Column | str,
    max_frequency: Column,
) -> Column:
    """Weighted rule score before normalization.

    Terms are added in a fixed order so that results are reproducible to the
    last bit; lapsed visitors without purchase ids get the boost.
    """
    rec = _c(recency_days)
    score = (
        F.least(rec / F.lit(float(C.INACTIVITY_DAYS)), F.lit(1.0)) * F.lit(C.RECENCY_WEIGHT)
        + (F.lit(1.0) - _c(freq) / (max_frequency + F.lit(1.0))) * F.lit(C.FREQUENCY_WEIGHT)
        + (F.lit(1.0) - _c(conv)) * F.lit(C.CONVERSION_WEIGHT)
        + _c(abandonment) * F.lit(C.ABANDONMENT_WEIGHT)
    )
    lapsed = (rec > C.INACTIVITY_DAYS) & (_c(total_transactions) == 0)
    return F.when(lapsed, score * F.lit(C.LAPSED_BOOST)).otherwise(score)


def min_max_scale(x: Column | str, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), or 0 for everyone when the range is empty."""
    return F.when(hi > lo, (_c(x) - lo) / (hi - lo)).otherwise(F.lit(0.0))


def risk_segment(p: Column | str, q60: Column, q85: Column) -> Column:
    """Low up to q60, Medium up to q85, High above; ties go to the lower segment."""
    prob = _c(p)
    return (
        F.when(prob <= q60, F.lit(C.LOW_RISK))
        .when(prob <= q85, F.lit(C.MEDIUM_RISK))
        .otherwise(F.lit(C.HIGH_RISK))
    )


def churn_cause(
    recency_days: Column | str,
    freq: Column | str,
    abandonment: Column | str,
    median_frequency: Column,
) -> tuple[Column, Column]:
    """Main cause and recommended action by the first matching rule."""
    rules = [
        (_c(recency_days) > C.INACTIVITY_DAYS, C.CAUSE_RECENCY),
        (_c(freq) < median_frequency, C.CAUSE_FREQUENCY),
        (_c(abandonment) > C.CART_ABANDONMENT_LIMIT, C.CAUSE_CART),
    ]

    def chain(i: int) -> Column:
        cause = None
        for cond, texts in rules:
            cause = (F.when(cond, F.lit(texts[i])) if cause is None else cause.when(cond, F.lit(texts[i])))
        return cause.otherwise(F.lit(C.CAUSE_MULTIPLE[i]))

    return chain(0), chain(1)
