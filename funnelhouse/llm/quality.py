"""A document quality classifier that requires only positive labels.

Scores depend only on the full text, so identical texts get the same score regardless of ID. Null
texts and texts without words score 0.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm.arrays import Ragged
from funnelhouse.llm.positive_unlabelled import RampBasis, Classifier, fit_classifier
from funnelhouse.llm.quality_features import FEATURES, extract_text_features
from funnelhouse.llm.tasks import annotate, select_id_and_text, named, text_or_empty
from funnelhouse.session import materialize_lookup, materialize_as_table
from funnelhouse.sources.paths import SharedPath

MIN_SCORE = 0.7
_LOG_WORDS = FEATURES.index("log_words")


def fit_quality_model(
    docs_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> Classifier:
    """Fit a classifier on ``docs_df``, using the ``doc_id`` values in ``trusted_df`` as positives.

    All documents with words form the unlabelled set. ``prior``, the fraction of good documents, is
    estimated unless given. Null, duplicate and unmatched IDs in ``trusted_df`` have no effect. With
    no trusted documents, the model accepts every text that has words.
    """

    def featurize(texts: pa.Array) -> list[pa.Array]:
        sizes = np.full(len(texts), len(FEATURES))
        return [Ragged.of_sizes(extract_text_features(texts).ravel(), sizes).to_arrow()]

    labels_df = materialize_lookup(
        trusted_df.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    train_df = materialize_as_table(
        annotate(select_id_and_text(docs_df), featurize, "features array<float>")
        .where(F.col("features")[_LOG_WORDS] > 0)
        .join(labels_df, "doc_id", "left")
        .select("features", F.isnotnull("trusted").alias("trusted"))
    )
    return fit_classifier(train_df, len(FEATURES), prior)


def score_quality(docs_df: DataFrame, model: Classifier) -> DataFrame:
    """Add a ``score`` column in [0, 1]. Higher means more similar to the trusted documents."""

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        features = extract_text_features(texts)
        return [
            pa.array(np.where(features[:, _LOG_WORDS] > 0, model.scores(features), 0.0))
        ]

    return annotate(docs_df, score_batch, "score double")


def filter_by_quality_score(
    docs_df: DataFrame, model: Classifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged. Requires no shuffle."""
    packed_df = docs_df.select(
        F.struct(*map(named, docs_df.columns)).alias("row"),
        text_or_empty().alias("text"),
    )
    return (
        score_quality(packed_df, model)
        .where(F.col("score") >= min_score)
        .select("row.*")
    )


def save_quality_model(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save the model as JSON to score later crawls consistently. Fail if ``path`` exists."""
    model_file = SharedPath(spark, path)
    if model_file.exists():
        raise FileExistsError(path)
    payload = {
        "features": FEATURES,
        "mean": model.basis.mean.tolist(),
        "deviation": model.basis.deviation.tolist(),
        "weights": model.weights.tolist(),
        "prior": model.prior,
        "risks": model.risks,
    }
    model_file.write_marker(json.dumps(payload, indent=1))


def load_quality_model(spark: SparkSession, path: str) -> Classifier:
    """Read a saved model. One that was fitted on other features is refused."""
    payload = json.loads(SharedPath(spark, path).read_text())
    if tuple(payload["features"]) != FEATURES:
        raise ValueError(f"The model in {path} was fitted on other features.")
    basis = RampBasis(np.array(payload["mean"]), np.array(payload["deviation"]))
    return Classifier(
        basis, np.array(payload["weights"]), payload["prior"], tuple(payload["risks"])
    )
