"""Predict whether LLM-generated SQL will be rejected, from the question text and model name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.text import find_all
from funnelhouse.learning.logistic import Classifier, build_terms


def fit(audited_requests: DataFrame) -> Classifier:
    """Train on audited requests, merging identical terms and labels into one weighted example."""
    examples = _with_features(audited_requests).selectExpr(
        "*", "NOT accepted AS label", "1 AS weight"
    )
    return Classifier.fit(examples)


def predict(classifier: Classifier, requests: DataFrame) -> DataFrame:
    """Add ``reject_probability`` to rows with a ``question`` and a ``model``."""
    return classifier.predict(_with_features(requests), "reject_probability")


def _with_features(requests: DataFrame) -> DataFrame:
    """Add the model name and the question's Unicode words as terms. Digits are dropped as noise."""
    words = find_all(F.expr("lower(coalesce(question, ''))"), r"\p{L}+")
    return requests.withColumns(
        {"terms": F.concat(build_terms("model"), words), "numbers": F.array()}
    )
