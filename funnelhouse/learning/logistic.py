"""Logistic regression shared by all binary classifiers.

Each row has ``terms``, an array of categorical features such as a campaign or word tokens, and
``numbers``, an array of numeric features (doubles). Each term has its own coefficient, stored in an
``effects`` table that is joined at scoring time, so the vocabulary size is unbounded.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.schemas import DOUBLE, STRING, build_schema
from funnelhouse.session import (
    MAX_BROADCAST_BYTES,
    materialize_lookup,
    materialize,
    materialize_as_table,
    create_scratch_dir,
)
from funnelhouse.sources.paths import SharedPath
from funnelhouse.sources.tables import Table

EFFECTS_SCHEMA = build_schema(term=STRING, effect=DOUBLE)
# The optimizer broadcasts one double per term, and keeps a few dozen such vectors.
TERMS_PER_FIT = MAX_BROADCAST_BYTES // 64
MAX_ITERATIONS = 2**31 - 1

_PROBABILITY_EPSILON = 1e-9
_SUMMARY_FILE = "model.json"


def build_terms(*columns: str) -> Column:
    """Build an array of ``column=value`` terms, skipping null values."""
    return F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in columns))
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model: an intercept, numeric feature ``slopes`` and per-term ``effects``."""

    intercept: float
    slopes: Sequence[float]
    effects: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, width: int = 0, prior_spread: float = 1.0
    ) -> "Classifier":
        """Fit to convergence on ``terms``, ``numbers`` (length ``width``), ``label`` and ``weight``.

        Coefficients get a Gaussian prior (L2 penalty) with standard deviation ``prior_spread``,
        which shrinks rare terms towards zero and matters less as data grows. A vocabulary too large
        for one fit is split into blocks and fitted stagewise on top of the previous log odds.
        """
        examples = materialize(
            examples.where("weight > 0")
            .groupBy(F.array_distinct("terms").alias("terms"), "numbers", "label")
            .agg(F.expr("double(sum(weight)) AS weight"))
        )
        vocabulary = materialize(
            examples.selectExpr("explode(terms) AS term").distinct()
        )
        num_blocks = max(math.ceil(vocabulary.count() / TERMS_PER_FIT), 1)
        model = None
        for block in range(num_blocks):
            terms = vocabulary.where(F.pmod(F.xxhash64("term"), num_blocks) == block)
            model = _fit_block(examples, terms, width, prior_spread, model)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load the latest complete model version from ``folder``."""
        summary_paths = SharedPath(spark, folder).glob(f"v*/{_SUMMARY_FILE}")
        if not summary_paths:
            raise FileNotFoundError(f"No model has been saved in {folder}")
        version_dir = SharedPath(spark, max(summary_paths).rpartition("/")[0])
        summary = json.loads((version_dir / _SUMMARY_FILE).read_text())
        return cls(
            **summary,
            effects=Table(spark, version_dir / "effects", EFFECTS_SCHEMA).read(),
        )

    def save(self, folder: str) -> None:
        """Save a new model version in ``folder``, visible to readers only once complete."""
        spark = self.effects.sparkSession
        root = SharedPath(spark, folder)
        existing_versions = [
            int(path.rpartition("/v")[2]) for path in root.glob("v[0-9]*")
        ]
        version_dir = root / f"v{max(existing_versions, default=0) + 1:09}"
        Table(spark, version_dir / "effects", EFFECTS_SCHEMA).append(self.effects)
        summary = {"intercept": self.intercept, "slopes": list(self.slopes)}
        (version_dir / _SUMMARY_FILE).write_marker(json.dumps(summary))

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Replace ``terms`` and ``numbers`` with ``output_column``, a probability in (0, 1)."""
        probability = F.expr("1 / (1 + exp(-log_odds))")
        clipped = F.greatest(
            F.lit(_PROBABILITY_EPSILON),
            F.least(probability, F.lit(1 - _PROBABILITY_EPSILON)),
        )
        passthrough_columns = [
            column for column in df.columns if column not in ("terms", "numbers")
        ]
        return self.with_log_odds(df).select(
            *passthrough_columns, clipped.alias(output_column)
        )

    def with_log_odds(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``. Out-of-vocabulary terms are ignored."""
        products = (slope * F.col("numbers")[i] for i, slope in enumerate(self.slopes))
        base_log_odds = sum(products, F.lit(self.intercept))
        if self.effects.isEmpty():
            return df.withColumn("log_odds", base_log_odds)
        scored = _aggregate_over_terms(
            df, self.effects, F.sum("effect").alias("log_odds")
        )
        return scored.withColumn("log_odds", F.zeroifnull("log_odds") + base_log_odds)


def _aggregate_over_terms(
    df: DataFrame, term_lookup: DataFrame, aggregate: Column
) -> DataFrame:
    """Add an aggregate of each row's ``term_lookup`` matches, computed once per distinct array."""
    term_arrays = df.select("terms").distinct()
    exploded = term_arrays.selectExpr("terms", "explode(array_distinct(terms)) AS term")
    aggregated = materialize_lookup(
        exploded.join(term_lookup, "term").groupBy("terms").agg(aggregate)
    )
    return df.join(aggregated, "terms", "left")


def _fit_block(
    examples: DataFrame,
    terms: DataFrame,
    width: int,
    prior_spread: float,
    previous_model: Classifier | None,
) -> Classifier:
    """Fit one block of ``terms``, using the log odds of any ``previous_model`` as a feature."""
    if previous_model:
        examples = previous_model.with_log_odds(examples).withColumn(
            "numbers", F.array("log_odds")
        )
        width = 1
    feature_index = F.row_number().over(Window.orderBy("term")) + (width - 1)
    term_indices = materialize_as_table(terms.withColumn("slot", feature_index))
    num_features = max(width + term_indices.count(), 1)
    encoded = _aggregate_over_terms(
        examples, term_indices, F.sort_array(F.collect_list("slot")).alias("slots")
    )
    model = _fit_logistic_regression(encoded, width, num_features, prior_spread)

    coefficients = model.coefficients.toArray()
    coefficient_table = pyarrow.table(
        {"slot": range(num_features), "effect": coefficients}
    )
    effects = term_indices.join(
        examples.sparkSession.createDataFrame(coefficient_table), "slot"
    ).drop("slot")
    intercept = model.intercept
    slopes = coefficients[:width].tolist()
    if previous_model:
        (scale,) = slopes
        intercept += scale * previous_model.intercept
        slopes = [scale * slope for slope in previous_model.slopes]
        effects = effects.union(
            previous_model.effects.withColumn("effect", scale * F.col("effect"))
        )
    return Classifier(intercept, slopes, materialize_as_table(effects))


def _fit_logistic_regression(
    encoded: DataFrame, width: int, num_features: int, prior_spread: float
) -> LogisticRegressionModel:
    """Fit the model, adding an all-zero example per class to handle empty or single-class data."""
    spark = encoded.sparkSession

    def vectorize(df: DataFrame, indices: str, values: str) -> DataFrame:
        vector = f"struct(0Y AS type, {num_features} AS size, {indices} AS indices, {values} AS values)"
        return df.selectExpr(
            f"{vector} AS features", "double(label) AS label", "weight"
        )

    examples = vectorize(
        encoded.withColumn("slots", F.expr("coalesce(slots, array())")),
        f"concat(array({', '.join(map(str, range(width)))}), slots)",
        "concat(numbers, array_repeat(1D, size(slots)))",
    )
    dummy_examples = spark.range(2, numPartitions=1).selectExpr(
        "id AS label", "1D AS weight"
    )
    all_examples = examples.sortWithinPartitions(*examples.columns).union(
        vectorize(dummy_examples, "array()", "array()")
    )
    # Spark SQL has no sparse vector constructor, so write the struct and read it as a VectorUDT.
    path = f"{create_scratch_dir(spark, 'examples')}/rows"
    all_examples.write.parquet(path)
    schema = build_schema(features=VectorUDT(), label=DOUBLE, weight=DOUBLE)
    training = spark.read.schema(schema).parquet(path)
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / (training.select(F.sum("weight")).first()[0] * prior_spread**2),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    return estimator.fit(training)
