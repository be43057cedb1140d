"""Storage layout: raw tables, serving tables, quarantine tables, logs and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, StructType

from funnelhouse import schemas
from funnelhouse.functions.dates import parse_day
from funnelhouse.schemas import DATE, FEEDS, LONG, STRING, TIMESTAMP, Feed, build_schema
from funnelhouse.sources.tables import Days, DayPartitionedTable, Table

# response_id is only a tiebreaker for insights with the same timestamp; it is not published.
STORED_INSIGHTS_SCHEMA = StructType(
    [*schemas.INSIGHTS, *build_schema(response_id=LONG)]
)

REJECTED_LINES_SCHEMA = build_schema(
    run_id=LONG,
    run_date=DATE,
    file_id=LONG,
    file_name=STRING,
    line_id=LONG,
    line_text=STRING,
    reason=STRING,
)
REACH_SUMMARIES_SCHEMA = build_schema(
    event_date=DATE, campaign_id=STRING, impressions=LONG, viewers=BinaryType()
)
LOAD_LOG_SCHEMA = build_schema(
    load_id=STRING, run_date=DATE, run_id=LONG, loaded_at=TIMESTAMP
)
REFRESH_LOG_SCHEMA = build_schema(load_id=STRING)
MODEL_LOG_SCHEMA = build_schema(
    request_key=STRING,
    model=STRING,
    prompt=STRING,
    response=STRING,
    error=STRING,
    answered_at=TIMESTAMP,
)


class StoreMissingError(FileNotFoundError):
    """Raised when the store or one of its required tables has not been created."""


class Store:
    """All tables under one root directory, which must be accessible from every executor.

    Raw rows keep ``event_date`` as the original string and are partitioned by its parsed date.
    Rows with an invalid date go to the null partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = str(root).rstrip("/")
        self.mart = DayPartitionedTable(
            spark, f"{root}/mart/daily_campaign_kpi", schemas.MART, "event_date"
        )
        self.insights = DayPartitionedTable(
            spark, f"{root}/mart/daily_insight", STORED_INSIGHTS_SCHEMA, parse_day
        )
        self.reach_summaries = DayPartitionedTable(
            spark, f"{root}/mart/reach", REACH_SUMMARIES_SCHEMA, "event_date"
        )
        self.refused_lines = DayPartitionedTable(
            spark, f"{root}/quarantine/lines", REJECTED_LINES_SCHEMA, "run_date"
        )
        self.load_log = Table(spark, f"{root}/logs/loads", LOAD_LOG_SCHEMA)
        self.refresh_log = Table(
            spark, f"{root}/logs/mart_refreshes", REFRESH_LOG_SCHEMA
        )
        self.insight_answers = Table(
            spark, f"{root}/logs/insight_answers", MODEL_LOG_SCHEMA
        )
        self.sql_answers = Table(spark, f"{root}/logs/sql_answers", MODEL_LOG_SCHEMA)
        self.reports = f"{root}/reports"

    def raw(self, feed: Feed) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.root}/raw/{feed.name}", feed.schema, parse_day
        )

    def rule_breakers(self, feed: Feed) -> Table:
        """Return the quarantine table for raw rows that fail a validation rule."""
        schema = StructType(
            [*feed.schema, *build_schema(broken_rules=ArrayType(STRING))]
        )
        return Table(self.spark, f"{self.root}/quarantine/{feed.name}", schema)

    def events(self, days: Days | None = None) -> tuple[DataFrame, DataFrame]:
        """Read the raw ad and payment events for ``days``, or the full history by default."""
        return self.raw(schemas.ADS).read(days), self.raw(schemas.PAYMENTS).read(days)

    def published_insights(self) -> DataFrame:
        """Read the insights table with only its published columns."""
        return self.insights.read().select(schemas.INSIGHTS.fieldNames())

    def create(self) -> "Store":
        """Create the raw, mart and insight tables if they do not exist."""
        for table in self._core_tables():
            table.create()
        return self

    def require(self) -> "Store":
        """Raise :class:`StoreMissingError` if any core table is missing."""
        missing_paths = [
            table.path for table in self._core_tables() if not table.exists()
        ]
        if missing_paths:
            raise StoreMissingError(
                f"No store at {self.root}: missing {', '.join(missing_paths)}"
            )
        return self

    def _core_tables(self) -> list[DayPartitionedTable]:
        return [*(self.raw(feed) for feed in FEEDS), self.mart, self.insights]
