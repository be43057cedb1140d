"""Streaming aggregations: the mart, the hourly funnel, failure alerts and SQL audit verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.functions.columns import sum_columns
from funnelhouse.operators import mart
from funnelhouse.operators.sql_audit import DEFAULT_POLICY, SqlPolicy, audit_sql
from funnelhouse.schemas import (
    ASK_LOG,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from funnelhouse.session import cached
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import BatchTable, DayPartitionedTable, day_of
from funnelhouse.streaming.job import StreamJob, merge_batch_aggregates

HOURLY_FUNNEL_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    campaign_id=STRING,
    impressions=LONG,
    clicks=LONG,
    conversions=LONG,
    ad_cost=DOUBLE,
    ad_revenue=DOUBLE,
    ctr=DOUBLE,
)
PAYMENT_WINDOWS_SCHEMA = build_schema(
    period_start=TIMESTAMP,
    campaign_id=STRING,
    payments_total=LONG,
    payments_failed=LONG,
    timeouts=LONG,
    fail_rate=DOUBLE,
)
VERDICT_COUNTS_SCHEMA = build_schema(
    ask_date=DATE,
    model=STRING,
    verdict=STRING,
    requests=LONG,
    limits_added=LONG,
    limits_capped=LONG,
)
REJECTED_REQUESTS_SCHEMA = StructType([*ASK_LOG, *build_schema(reason=STRING)])


class StreamingMart(StreamJob):
    """Incrementally updates a store's mart from the ad event and payment streams.

    This job adds to the existing aggregates and must be the mart's only writer.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.mart = Store(spark, root).create().mart

    def prepare(self, ads: DataFrame, payments: DataFrame) -> DataFrame:
        tagged_ads = ads.selectExpr(
            *mart.KEY_COLUMNS, "event_type", "cost", "revenue", "true AS is_ad"
        )
        tagged_payments = payments.selectExpr(
            *mart.KEY_COLUMNS, "status", "amount", "false AS is_ad"
        )
        return tagged_ads.unionByName(tagged_payments, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals_by_source = (
            mart.normalize_event_date(batch)
            .groupBy(*mart.KEY_COLUMNS, "is_ad")
            .agg(*mart.funnel_measures(), *mart.payment_measures())
            .withColumn("payments_total", F.expr("if(is_ad, 0, payments_total)"))
        )
        delta_df = mart.with_ratios(totals_by_source, *mart.RATIOS).drop("is_ad")
        merge_batch_aggregates(self.mart, delta_df, batch_id, mart.add_up_marts)

    def result(self) -> DataFrame:
        return self.mart.read()


class HourlyFunnel(StreamJob):
    """Aggregates campaign funnel metrics and spend in one-hour tumbling windows on ``event_ts``."""

    _KEY = ("hour_start", "campaign_id")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = DayPartitionedTable(
            spark, f"{self.root}/hours", HOURLY_FUNNEL_SCHEMA, day_of("hour_start")
        )

    def prepare(self, ads: DataFrame) -> DataFrame:
        return ads.withColumn("hour", F.window("event_ts", "1 hour")).selectExpr(
            "hour.start AS hour_start", "campaign_id", "event_type", "cost", "revenue"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        delta_df = mart.with_ratios(
            batch.groupBy(*self._KEY).agg(*mart.funnel_measures()), "ctr"
        )
        merge_batch_aggregates(self.hours, delta_df, batch_id, self._combine)

    def _combine(self, df: DataFrame) -> DataFrame:
        return mart.with_ratios(
            df.groupBy(*self._KEY).agg(*sum_columns(*mart.AD_MEASURES)), "ctr"
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class FailureAlerts(StreamJob):
    """Alerts on payment failures per campaign, using one-hour windows that slide every 15 minutes.

    Alerts are recomputed from the counts of each affected day, so later rows can retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_failed: int = 3,
        min_fail_rate: float = 0.25,
    ):
        super().__init__(spark, root)
        self._is_alert = (
            f"payments_failed >= {min_failed} AND fail_rate >= {min_fail_rate}"
        )
        day = day_of("period_start")
        self.periods = DayPartitionedTable(
            spark, f"{self.root}/periods", PAYMENT_WINDOWS_SCHEMA, day
        )
        self.alerts = DayPartitionedTable(
            spark, f"{self.root}/alerts", PAYMENT_WINDOWS_SCHEMA, day
        )

    def prepare(self, payments: DataFrame) -> DataFrame:
        return (
            payments.where("campaign_id IS NOT NULL")
            .withColumn("period", F.window("event_ts", "1 hour", "15 minutes"))
            .selectExpr(
                "period.start AS period_start",
                "campaign_id",
                "1 AS payments_total",
                "if(status = 'failed', 1, 0) AS payments_failed",
                "if(status = 'failed' AND fail_reason = 'timeout', 1, 0) AS timeouts",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        windows_df, affected_days = merge_batch_aggregates(
            self.periods, self._combine(batch), batch_id, self._combine
        )
        self.alerts.replace_days(windows_df.where(self._is_alert), affected_days)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("period_start", "campaign_id")
            .agg(*sum_columns("payments_total", "payments_failed", "timeouts"))
            .withColumn("fail_rate", F.expr("payments_failed / payments_total"))
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class StreamingSqlAudit(StreamJob):
    """Audits a stream of SQL requests, storing rejected requests and daily verdict counts."""

    def __init__(
        self, spark: SparkSession, root: str, policy: SqlPolicy = DEFAULT_POLICY
    ):
        super().__init__(spark, root)
        self.policy = policy
        self.refused = BatchTable(
            spark, f"{self.root}/refused", REJECTED_REQUESTS_SCHEMA
        )
        self.counts = DayPartitionedTable(
            spark, f"{self.root}/verdicts", VERDICT_COUNTS_SCHEMA, "ask_date"
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        audited_df = audit_sql(requests, policy=self.policy)
        return audited_df.select(*self.refused.columns, "limit_action")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        verdicts_df = batch.selectExpr(
            "date(asked_at) AS ask_date",
            "model",
            "coalesce(reason, 'accepted') AS verdict",
            "1 AS requests",
            "if(reason IS NULL AND limit_action = 'added', 1, 0) AS limits_added",
            "if(reason IS NULL AND limit_action = 'capped', 1, 0) AS limits_capped",
        )
        with cached(batch):
            self.refused.put(batch.where("reason IS NOT NULL"), batch_id)
            merge_batch_aggregates(
                self.counts, self._combine(verdicts_df), batch_id, self._combine
            )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        sum_exprs = sum_columns("requests", "limits_added", "limits_capped")
        return df.groupBy("ask_date", "model", "verdict").agg(*sum_exprs)

    def result(self) -> DataFrame:
        return self.counts.read()
