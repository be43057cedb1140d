"""Append-only streaming jobs: landing CSV ingestion into typed tables and event deduplication."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.functions.columns import total
from funnelhouse.operators import deliveries
from funnelhouse.schemas import ADS, FEEDS, LONG, STRING, Feed, build_schema
from funnelhouse.session import materialize_lookup, cached, run_concurrently
from funnelhouse.sources.tables import BatchTable
from funnelhouse.streaming.job import StreamJob

_LINEAGE_SCHEMA = build_schema(file_id=LONG, file_name=STRING, line_id=LONG)
QUARANTINED_LINES_SCHEMA = StructType(
    [*_LINEAGE_SCHEMA, *build_schema(line_text=STRING, problem=STRING)]
)


class LandingIngest(StreamJob):
    """Appends each streamed CSV line to its feed's table, or quarantines it if parsing fails.

    ``files`` is a static DataFrame of file names and headers. Output rows include lineage columns
    identifying their source file and line.
    """

    def __init__(self, spark: SparkSession, root: str, files: DataFrame):
        super().__init__(spark, root)
        self.files = files
        self.quarantine = BatchTable(
            spark, f"{self.root}/quarantine", QUARANTINED_LINES_SCHEMA
        )

    def events(self, feed: Feed) -> BatchTable:
        schema = StructType([*feed.schema, *_LINEAGE_SCHEMA])
        return BatchTable(self.spark, f"{self.root}/{feed.name}", schema)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = deliveries.parse_lines(
            materialize_lookup(deliveries.read_headers(self.files)), lines_df
        )
        return parsed_df.withColumn(
            "line_text", F.expr("if(problem IS NULL, NULL, line_text)")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        routes = [
            (self.events(feed), f"feed = '{feed.name}' AND problem IS NULL")
            for feed in FEEDS
        ]
        routes.append((self.quarantine, "problem IS NOT NULL"))
        with cached(batch_df):
            writes = [
                partial(table.put, batch_df.where(predicate), batch_id)
                for table, predicate in routes
            ]
            run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        """Return per-file loaded and quarantined counts, total amount and latest event time."""
        lines_df = self.quarantine.read().selectExpr(
            "file_id", "file_name", "false AS loaded"
        )
        for feed in FEEDS:
            loaded_df = (
                self.events(feed)
                .read()
                .selectExpr(
                    "file_id",
                    "file_name",
                    "true AS loaded",
                    f"{feed.money} AS money",
                    "event_ts",
                )
            )
            lines_df = lines_df.unionByName(loaded_df, allowMissingColumns=True)
        return lines_df.groupBy("file_id", "file_name").agg(
            F.expr("count_if(loaded) AS loaded_rows"),
            F.expr("count_if(NOT loaded) AS quarantined_rows"),
            total("money").alias("money"),
            F.expr("max(event_ts) AS last_ts"),
        )


class AdEventDeduplication(StreamJob):
    """Deduplicates ad events, regardless of how late a duplicate arrives.

    Spark's state store tracks previously seen events, so a batch never reads the output table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.events = BatchTable(spark, f"{self.root}/{ADS.name}", ADS.schema)

    def prepare(self, ads_df: DataFrame) -> DataFrame:
        # Normalize -0.0 and NaN because the state store compares keys byte by byte.
        normalized_amounts = {
            name: F.expr(f"nanvl({name} + 0D, double('NaN'))")
            for name in ("cost", "revenue")
        }
        return (
            ads_df.select(ADS.columns).withColumns(normalized_amounts).dropDuplicates()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.put(batch_df.sortWithinPartitions("event_date"), batch_id)

    def result(self) -> DataFrame:
        return self.events.read()
