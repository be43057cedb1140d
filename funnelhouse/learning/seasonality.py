"""Weekly seasonality shared by all campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_weekday_index(
    daily_totals: DataFrame, volume_column: str, output_column: str = "weekday_index"
) -> DataFrame:
    """Add a weekday seasonal index, where 1 is average. Expects one row per ``event_date``.

    Medians make the index robust to outages and partially loaded days.
    """
    weekday_median = F.median(volume_column).over(
        Window.partitionBy(F.weekday("event_date"))
    )
    index = F.try_divide("typical", F.avg("typical").over(Window.partitionBy()))
    return (
        daily_totals.withColumn("typical", weekday_median)
        .withColumn(output_column, F.coalesce(index, F.lit(1.0)))
        .drop("typical")
    )
