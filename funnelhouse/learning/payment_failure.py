"""Predict payment failure from features available at the time of the attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.dates import epoch_micros
from funnelhouse.functions.numbers import finite_or_null
from funnelhouse.learning.logistic import Classifier, build_terms
from funnelhouse.operators.timeline import (
    SLICE_COLUMN,
    running_max,
    running,
    slice_hot_keys,
)

_CATEGORICAL_COLUMNS = ["currency", "campaign_id", "hour", "previous_outcome"]


def build_payment_attempts(payments: DataFrame) -> DataFrame:
    """Return features and a ``failed`` label for each order and timestamp with a known outcome.

    ``previous_outcome`` comes from the order's last strictly earlier attempt.
    """
    completed_payments = payments.where(
        "order_id IS NOT NULL AND event_ts IS NOT NULL AND status IN ('success', 'failed')"
    ).withColumn("at", epoch_micros())
    attempts = (
        slice_hot_keys(completed_payments, ["order_id"])
        .groupBy("order_id", SLICE_COLUMN, "at", "event_ts")
        .agg(
            F.expr("any(status = 'failed') AS failed"),
            F.log1p(F.greatest(F.max(finite_or_null("amount")), F.lit(0.0))).alias(
                "log_amount"
            ),
            F.expr("min(currency) AS currency"),
            F.expr("min(campaign_id) AS campaign_id"),
        )
    )
    previous_attempt = {"previous": running_max(F.struct("at", "failed"))}
    return running(attempts, ["order_id"], previous_attempt, before=True).selectExpr(
        f"* EXCEPT ({SLICE_COLUMN}, at, previous)",
        "string(hour(event_ts)) AS hour",
        "string(previous.failed) AS previous_outcome",
    )


def fit(attempts: DataFrame) -> Classifier:
    """Train on the output of :func:`build_payment_attempts`."""
    examples = _with_features(attempts).selectExpr(
        "*", "failed AS label", "1 AS weight"
    )
    return Classifier.fit(examples, width=1, prior_spread=0.5)


def predict(classifier: Classifier, attempts: DataFrame) -> DataFrame:
    """Add ``fail_probability`` to the output of :func:`build_payment_attempts`."""
    return classifier.predict(_with_features(attempts), "fail_probability")


def _with_features(attempts: DataFrame) -> DataFrame:
    return attempts.withColumns(
        {"terms": build_terms(*_CATEGORICAL_COLUMNS), "numbers": F.array("log_amount")}
    )
