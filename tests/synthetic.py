"""Generate synthetic test events at any volume.

Every value is derived from a hash of the seed, date and row number, so each day's data is
reproducible on any cluster and differs from other days even with the same seed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.dates import (
    date_key,
    format_iso_date,
    parse_day,
    timestamp_from_midnight,
)
from funnelhouse.functions.draws import RandomColumnGenerator, date_seed
from funnelhouse.functions.text import format_padded_id
from funnelhouse.operators.payments import KNOWN_REASONS

_SECONDS_PER_DAY = 86_400
_ROWS_PER_CHUNK = 50_000
_REASON_WEIGHTS = dict.fromkeys(KNOWN_REASONS, 1.0)

# Default proportions of event types, devices and countries in generated traffic.
_EVENT_TYPES = {"impression": 0.88, "click": 0.10, "conversion": 0.02}
_DEVICES = {"iOS": 0.45, "Android": 0.45, "Web": 0.10}
_COUNTRIES = {"KR": 0.55, "JP": 0.20, "US": 0.10, "SG": 0.10, "TW": 0.05}


@dataclass(frozen=True)
class TrafficProfile:
    """Distributions for generated events. Monetary fields are gamma (shape, scale) parameters."""

    event_types: Mapping[str, float] = field(default_factory=_EVENT_TYPES.copy)
    devices: Mapping[str, float] = field(default_factory=_DEVICES.copy)
    countries: Mapping[str, float] = field(default_factory=_COUNTRIES.copy)
    campaigns: int = 20
    ads: int = 400
    users: int = 199_999
    click_cost: tuple[int, float] = (2, 0.3)
    conversion_revenue: tuple[int, float] = (4, 3.0)
    payment_amount: tuple[int, float] = (3, 10.0)
    payments_per_conversion: float = 0.6
    min_payments: int = 300
    fail_chance: float = 0.06
    currency: str = "KRW"


DEFAULT_TRAFFIC_PROFILE = TrafficProfile()


def generate_ad_events(
    volumes_df: DataFrame,
    seed: int | None = None,
    traffic: TrafficProfile = DEFAULT_TRAFFIC_PROFILE,
) -> DataFrame:
    """Generate ``row_count`` ad events per ``day``. The default seed is derived from the date."""
    rng = RandomColumnGenerator("seed", "day", "serial", F.lit("ads"))

    def sample_amount(event_type: str, gamma_params: tuple[int, float]) -> Column:
        amount = rng.gamma("money", *gamma_params)
        return F.when(F.col("event_type") == event_type, amount).otherwise(0.0)

    return (
        _generate_event_rows(volumes_df, seed)
        .withColumn("event_type", rng.choice("type", traffic.event_types))
        .select(
            *_random_date_and_timestamp(rng),
            "event_type",
            _random_campaign_id(rng, traffic),
            format_padded_id("A", rng.integer("ad", 1, traffic.ads), 4).alias("ad_id"),
            _random_user_id(rng, traffic),
            rng.choice("device", traffic.devices).alias("device_os"),
            rng.choice("country", traffic.countries).alias("country"),
            sample_amount("click", traffic.click_cost).alias("cost"),
            sample_amount("conversion", traffic.conversion_revenue).alias("revenue"),
        )
    )


def generate_payment_events(
    ads_df: DataFrame,
    seed: int | None = None,
    traffic: TrafficProfile = DEFAULT_TRAFFIC_PROFILE,
) -> DataFrame:
    """Generate payment events for each day in ``ads_df``.

    Daily volume scales with the conversion count, but payments are not linked to individual
    conversions.
    """
    payment_count_sql = f"floor(count_if(event_type = 'conversion') * {traffic.payments_per_conversion})"
    volumes_df = daily_volumes(
        ads_df, F.expr(f"bigint(greatest({payment_count_sql}, {traffic.min_payments}))")
    )
    rng = RandomColumnGenerator("seed", "day", "serial", F.lit("payments"))
    events_df = _generate_event_rows(volumes_df, seed).withColumns(
        _random_payment_outcome(rng, traffic.fail_chance)
    )
    return events_df.select(
        *_random_date_and_timestamp(rng),
        F.format_string("O%s%06d", date_key("day"), "serial").alias("order_id"),
        _random_user_id(rng, traffic),
        _random_campaign_id(rng, traffic),
        F.bround(rng.gamma("amount", *traffic.payment_amount), 2).alias("amount"),
        F.lit(traffic.currency).alias("currency"),
        "status",
        "fail_reason",
    )


def daily_volumes(events_df: DataFrame, count_expr: Column | None = None) -> DataFrame:
    """Return ``row_count`` for each valid ``day``, aggregating with ``count_expr`` if given."""
    count_expr = F.count("*") if count_expr is None else count_expr
    return (
        events_df.groupBy("event_date")
        .agg(count_expr.alias("row_count"))
        .select(parse_day().alias("day"), "row_count")
        .where("day IS NOT NULL")
    )


def _generate_event_rows(volumes_df: DataFrame, seed: int | None) -> DataFrame:
    """Generate one row per event, repartitioning by chunk to spread large days across tasks."""
    num_partitions = volumes_df.sparkSession.sparkContext.defaultParallelism
    chunk_end_sql = f"least(chunk + {_ROWS_PER_CHUNK}, row_count) - 1"
    return (
        volumes_df.where("row_count > 0")
        .withColumn(
            "seed", date_seed("day") if seed is None else F.lit(seed).cast("long")
        )
        .selectExpr(
            "*", f"explode(sequence(0L, row_count - 1, {_ROWS_PER_CHUNK})) AS chunk"
        )
        .repartition(num_partitions, "day", "chunk")
        .selectExpr(
            "day", "seed", f"explode(sequence(chunk, {chunk_end_sql})) AS serial"
        )
    )


def _random_date_and_timestamp(rng: RandomColumnGenerator) -> list[Column]:
    second_of_day = rng.integer("second", 0, _SECONDS_PER_DAY - 1)
    return [
        format_iso_date("day").alias("event_date"),
        timestamp_from_midnight("day", second_of_day).alias("event_ts"),
    ]


def _random_campaign_id(rng: RandomColumnGenerator, traffic: TrafficProfile) -> Column:
    return format_padded_id(
        "C", rng.integer("campaign", 1, traffic.campaigns), 3
    ).alias("campaign_id")


def _random_user_id(rng: RandomColumnGenerator, traffic: TrafficProfile) -> Column:
    return rng.integer("user", 1, traffic.users).cast("string").alias("user_id")


def _random_payment_outcome(
    rng: RandomColumnGenerator, failure_rate: float
) -> dict[str, Column]:
    is_failed = rng.uniform("outcome") < failure_rate
    return {
        "status": F.when(is_failed, "failed").otherwise("success"),
        "fail_reason": F.when(is_failed, rng.choice("reason", _REASON_WEIGHTS)),
    }
