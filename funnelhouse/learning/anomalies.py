"""Detect daily campaign anomalies relative to each campaign's own baseline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.functions.numbers import finite_or_null
from funnelhouse.learning.seasonality import with_weekday_index
from funnelhouse.operators.mart import KEY_COLUMNS, MEASURES, drop_null_keys
from funnelhouse.operators.ranking import get_top_n
from funnelhouse.session import materialize


class Signal(NamedTuple):
    """An observed metric and the exposure it is expected to be proportional to."""

    observed: str
    exposure: str
    is_money: bool = False


# Track failure and open rates instead of the success rate to avoid double-counting an incident.
SIGNALS = {
    "impressions": Signal("impressions", "ad_weekday_index"),
    "ctr": Signal("clicks", "impressions"),
    "cvr": Signal("conversions", "clicks"),
    "cost_per_click": Signal("ad_cost", "clicks", is_money=True),
    "revenue_per_conversion": Signal("ad_revenue", "conversions", is_money=True),
    "payments_total": Signal("payments_total", "payment_weekday_index"),
    "payment_fail_rate": Signal("payments_failed", "payments_total"),
    "payment_open_rate": Signal(
        "payments_total - payments_success - payments_failed", "payments_total"
    ),
    "amount_per_payment": Signal(
        "pay_amount_success", "payments_success", is_money=True
    ),
}

_WEEKDAY_INDEXES = {
    "impressions": "ad_weekday_index",
    "payments_total": "payment_weekday_index",
}

# The square root of a Poisson count has variance ~1/4. This prior stabilizes short histories.
_PRIOR_DAYS = 4
_PRIOR_VARIANCE = 0.25
# Prior strength: days of data at which a campaign's own weekday effect gets half the weight.
# Schedules make volumes differ widely by weekday, while rates seldom do.
_VOLUME_WEEKDAY_PRIOR = 0.25
_RATE_WEEKDAY_PRIOR = 4.0


def compute_anomaly_scores(mart: DataFrame) -> DataFrame:
    """Return a ``score`` and the most anomalous ``signal`` for each day of a campaign's lifetime.

    A signal's ``expected`` value and variance are leave-one-out estimates, so an outlier does not
    skew its own baseline. Short histories are shrunk towards the pooled rate of all campaigns, and
    weekday effects towards the global ones. ``deviation`` is the standardized residual between the
    square roots of ``observed`` and ``expected``, which is comparable across campaign sizes. The
    score is the L2 norm of the deviations.
    """
    history_window = Window.partitionBy("campaign_id", "signal")
    weekday_window = Window.partitionBy(
        "campaign_id", "signal", F.weekday("event_date")
    )
    exposure = F.col("exposure")
    prior_exposure = F.expr("unit / abs(pooled_rate)")
    is_volume = F.col("signal").isin(*_WEEKDAY_INDEXES)
    weekday_prior = F.when(is_volume, _VOLUME_WEEKDAY_PRIOR).otherwise(
        _RATE_WEEKDAY_PRIOR
    )
    weekday_rate = _smoothed_rate(weekday_window, "own_rate", weekday_prior * exposure)

    residual = "signum(observed) * sqrt(abs(observed)) - signum(expected) * sqrt(abs(expected))"
    sum_squares = _leave_one_out_sum(
        "gap * gap", history_window
    ) + _PRIOR_DAYS * _PRIOR_VARIANCE * F.col("unit")
    variance = sum_squares / (_leave_one_out_sum("1", history_window) + _PRIOR_DAYS)
    variance_factor = 1 + exposure / (
        _leave_one_out_sum("exposure", history_window) + prior_exposure
    )
    return (
        _with_pooled_rates(_build_signal_rows(materialize(drop_null_keys(mart))))
        .withColumn(
            "own_rate", _smoothed_rate(history_window, "pooled_rate", prior_exposure)
        )
        .withColumn("expected", weekday_rate * exposure)
        .withColumn("gap", F.expr(residual))
        .withColumn("deviation", F.col("gap") / F.sqrt(variance * variance_factor))
        .groupBy(KEY_COLUMNS)
        .agg(
            F.expr("sqrt(sum(deviation * deviation)) AS score"),
            F.expr(
                "max(struct(abs(deviation), signal, observed, expected, deviation)) AS top"
            ),
        )
        .select(
            *KEY_COLUMNS,
            "score",
            "top.signal",
            "top.observed",
            "top.expected",
            "top.deviation",
        )
    )


def get_top_anomalies(mart: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` campaigns per day, ranked by :func:`compute_anomaly_scores`."""
    sort_order = [F.expr("round(score, 9)").desc(), "campaign_id"]
    return get_top_n(
        compute_anomaly_scores(mart), sort_order, top_n, per=["event_date"]
    )


def _leave_one_out_sum(expression: str, window: WindowSpec) -> Column:
    return F.expr(f"sum({expression})").over(window) - F.expr(expression)


def _smoothed_rate(
    window: WindowSpec, prior_rate: str, prior_exposure: Column
) -> Column:
    """Return the leave-one-out rate, shrunk to ``prior_rate`` with weight ``prior_exposure``."""
    observed = (
        _leave_one_out_sum("observed", window) + F.col(prior_rate) * prior_exposure
    )
    return observed / (_leave_one_out_sum("exposure", window) + prior_exposure)


def _with_pooled_rates(signals: DataFrame) -> DataFrame:
    """Add each signal's pooled rate across campaigns and its per-event increment, ``unit``."""
    signals = materialize(signals)
    monetary_signals = [name for name, signal in SIGNALS.items() if signal.is_money]
    pooled_rates = (
        signals.groupBy("signal")
        .agg(F.expr("sum(observed) / sum(exposure) AS pooled_rate"))
        .where("pooled_rate <> 0")
        .withColumn(
            "unit",
            F.when(
                F.col("signal").isin(monetary_signals), F.abs("pooled_rate")
            ).otherwise(1),
        )
    )
    return signals.join(F.broadcast(pooled_rates), "signal")


def _build_calendar(mart: DataFrame) -> DataFrame:
    """Return one row per date with data, including its day number and weekday indexes."""
    daily_totals = mart.groupBy("event_date").agg(*sum_columns(*_WEEKDAY_INDEXES))
    for volume_column, index_column in _WEEKDAY_INDEXES.items():
        # Zero the index when a whole feed is missing, as that is not a campaign-level anomaly.
        daily_totals = with_weekday_index(daily_totals, volume_column, index_column)
        daily_totals = daily_totals.withColumn(
            index_column, F.expr(f"if({volume_column} > 0, {index_column}, 0)")
        )
    calendar = daily_totals.withColumn(
        "day_number", F.row_number().over(Window.orderBy("event_date"))
    )
    return F.broadcast(materialize(calendar.drop(*_WEEKDAY_INDEXES)))


def _build_signal_rows(mart: DataFrame) -> DataFrame:
    """Unpivot to one row per measurable signal and day, from each campaign's first to last date."""
    calendar = _build_calendar(mart)
    stack_args = ", ".join(
        f"'{name}', double({signal.observed}), double({signal.exposure})"
        for name, signal in SIGNALS.items()
    )
    return (
        mart.join(calendar, "event_date")
        .groupBy("campaign_id")
        .agg(F.expr("sequence(min(day_number), max(day_number)) AS life"))
        .selectExpr("campaign_id", "explode(life) AS day_number")
        .join(calendar, "day_number")
        .join(mart, KEY_COLUMNS, "left")
        .withColumns({name: F.zeroifnull(name) for name in MEASURES})
        .selectExpr(
            *KEY_COLUMNS,
            f"stack({len(SIGNALS)}, {stack_args}) AS (signal, observed, exposure)",
        )
        .where((F.col("exposure") > 0) & F.isnotnull(finite_or_null("observed")))
    )
