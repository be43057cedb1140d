"""Explicit schemas for the input, raw and serving tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """An event feed (ads or payments). ``money`` names the column summed for control totals."""

    name: str
    schema: StructType
    money: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == STRING]


ADS = Feed(
    "ad_events",
    build_schema(
        event_date=STRING,
        event_ts=TIMESTAMP,
        event_type=STRING,
        campaign_id=STRING,
        ad_id=STRING,
        user_id=STRING,
        device_os=STRING,
        country=STRING,
        cost=DOUBLE,
        revenue=DOUBLE,
    ),
    money="cost",
)

PAYMENTS = Feed(
    "payment_events",
    build_schema(
        event_date=STRING,
        event_ts=TIMESTAMP,
        order_id=STRING,
        user_id=STRING,
        campaign_id=STRING,
        amount=DOUBLE,
        currency=STRING,
        status=STRING,
        fail_reason=STRING,
    ),
    money="amount",
)

FEEDS = (ADS, PAYMENTS)

MART = build_schema(
    event_date=DATE,
    campaign_id=STRING,
    impressions=LONG,
    clicks=LONG,
    conversions=LONG,
    ctr=DOUBLE,
    cvr=DOUBLE,
    ad_cost=DOUBLE,
    ad_revenue=DOUBLE,
    payments_total=LONG,
    payments_success=LONG,
    payments_failed=LONG,
    payment_success_rate=DOUBLE,
    pay_amount_success=DOUBLE,
)

INSIGHTS = build_schema(
    event_date=STRING,
    headline=STRING,
    risk_level=STRING,
    summary_md=STRING,
    created_at=TIMESTAMP,
)

REPORT_DAYS = build_schema(report_date=DATE)
LOAD_RUNS = build_schema(
    run_id=LONG, run_date=DATE, requested_at=TIMESTAMP, with_insight=BOOLEAN
)
LANDING_FILES = build_schema(
    file_id=LONG, run_id=LONG, file_name=STRING, header_line=STRING
)
LANDING_LINES = build_schema(line_id=LONG, file_id=LONG, line_text=STRING)
INSIGHT_RESPONSES = build_schema(
    response_id=LONG,
    event_date=STRING,
    model=STRING,
    summary_md=STRING,
    created_at=TIMESTAMP,
)
ASK_LOG = build_schema(
    request_id=LONG, asked_at=TIMESTAMP, question=STRING, model=STRING, response=STRING
)

# Catalog names of the serving tables, used by dashboards and ad-hoc SQL.
MART_NAME = "mart.daily_campaign_kpi"
INSIGHTS_NAME = "mart_daily_insight"
LATEST_INSIGHTS_NAME = "mart_daily_insight_latest"
