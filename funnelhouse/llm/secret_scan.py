"""Secret scanning: broad regexes find candidates, and a random forest filters false positives.

A finding has a ``value``, the text ``before`` and ``after`` it on the same line, and its document's
``path``. The forest is trained on a manually labelled subset of :func:`find_candidates` output to
distinguish credentials from checksums, identifiers and placeholders.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse.llm.secret_features import (
    NUMERIC_FEATURES,
    extract_context_words,
    extract_numeric_features,
)
from funnelhouse.llm.tasks import (
    map_partitions,
    named,
    text_or_empty,
    slice_text_batches,
)
from funnelhouse.session import materialize_as_table, distribute_package
from funnelhouse.sources.paths import SharedPath

CONTEXT_CHARACTERS = 80
MAX_TRAINING_FINDINGS = 20_000
CONTEXT_VOCABULARY = 128
FOREST_FOLDER = "forest"
MANIFEST_FILE = "filter.json"
FINDING_FIELDS = ("value", "before", "after", "path")
CANDIDATE_COLUMNS = """
    doc_id long, path string, rule string, start long, end long,
    value string, before string, after string
"""

_PEM_HEADER = "-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"
_SECRET_WORD = "(?i:secret|token|passw(?:or)?d|passphrase|pwd|credential|auth|key)"
_SECRET_NAME = _SECRET_WORD + "[A-Za-z0-9_.-]{0,24}"
_SECRET_ASSIGNMENT = rf"""{_SECRET_NAME}["']?[ \t]{{0,8}}(?:=>|:=|[:=])[ \t]{{0,8}}"""
# Valid in both Python and RE2. Group 1 captures the value; earlier rules take priority on overlap.
RULES = {
    "private_key": rf"({_PEM_HEADER}[A-Za-z0-9+/=\\ \t\r\n]*[A-Za-z0-9+/=])",
    "web_token": r"(?:^|[^A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)",
    "url_password": r"://[^\s:/@]*:([^\s/@]{3,})@",
    "quoted_value": rf"""{_SECRET_ASSIGNMENT}["']([^\s"']{{6,}})""",
    "bare_value": rf"""{_SECRET_ASSIGNMENT}([^\s"',;&]{{8,}})""",
    "long_token": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}
_PATTERNS = {name: re.compile(pattern, re.ASCII) for name, pattern in RULES.items()}


def _iter_candidates(text: str) -> Iterator[dict]:
    matched_mask = bytearray(len(text))
    for rule, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                yield {
                    "rule": rule,
                    "start": start,
                    "end": end,
                    "value": match[1],
                    "before": text[
                        max(start - CONTEXT_CHARACTERS, 0) : start
                    ].rpartition("\n")[2],
                    "after": text[end : end + CONTEXT_CHARACTERS].partition("\n")[0],
                }


def find_candidates(docs_df: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one finding per candidate credential, with its ``rule``, ``start`` and ``end``.

    Offsets are in code points. Null or empty texts yield no findings, null paths become empty
    strings, duplicate rows yield duplicate findings, and other columns are ignored. Requires no
    shuffle.
    """
    schema = StructType.fromDDL(CANDIDATE_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches):
        for batch in slice_text_batches(batches):
            matched = batch.filter(
                pc.match_substring_regex(batch["text"], "|".join(RULES.values()))
            )
            rows = [
                row | finding
                for row in matched.to_pylist()
                for finding in _iter_candidates(row["text"])
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    path = text_or_empty(path_column) if path_column else F.lit("")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        path.alias("path"),
        text_or_empty().alias("text"),
    )
    return map_partitions(texts_df, scan_partition, schema)


def _extract_features(findings_df: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Return each row as a ``finding`` struct, with numeric ``measures`` and context ``words``."""
    distribute_package(findings_df.sparkSession)
    dictionary_bc = findings_df.sparkSession.sparkContext.broadcast(dictionary)

    @F.arrow_udf("measures array<double>, words array<string>")
    def featurize(fields: pa.Array) -> pa.Array:
        rows = fields.to_pylist()
        features = [
            extract_numeric_features(row["value"], row["before"], dictionary_bc.value)
            for row in rows
        ]
        words = [
            extract_context_words(row["before"], row["after"], row["path"])
            for row in rows
        ]
        columns = [
            pa.array(features, pa.list_(pa.float64())),
            pa.array(words, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["measures", "words"])

    fields = F.struct(*(text_or_empty(name).alias(name) for name in FINDING_FIELDS))
    return findings_df.select(
        F.struct(*map(named, findings_df.columns)).alias("finding"),
        featurize(fields).alias("found"),
    ).select(
        "finding", array_to_vector("found.measures").alias("measures"), "found.words"
    )


@dataclass(frozen=True)
class SecretFilter:
    """A fitted Spark ML pipeline and the dictionary used to train it."""

    forest: PipelineModel | None
    dictionary: frozenset[str]

    def score(self, findings_df: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``score``, the predicted probability of being a credential, and ``is_secret``."""
        if self.forest is None:
            return findings_df.withColumns(
                {"score": F.lit(1.0), "is_secret": F.lit(True)}
            )
        predictions_df = self.forest.transform(
            _extract_features(findings_df, self.dictionary)
        )
        score = vector_to_array("probability")[1]
        passthrough_cols = [
            name
            for name in findings_df.columns
            if name.lower() not in ("score", "is_secret")
        ]
        return predictions_df.select(
            *(F.col("finding")[name].alias(name) for name in passthrough_cols),
            score.alias("score"),
        ).withColumn("is_secret", F.col("score") >= min_score)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the filter to a new directory, writing the manifest last as a completion marker."""
        target = SharedPath(spark, model_dir)
        if target.exists():
            raise FileExistsError(model_dir)
        if self.forest is not None:
            self.forest.save(str(target / FOREST_FOLDER))
        manifest = {
            "has_forest": self.forest is not None,
            "dictionary": sorted(self.dictionary),
        }
        (target / MANIFEST_FILE).write_marker(json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SecretFilter":
        """Load a saved filter, so scans do not need access to the labelled findings."""
        source = SharedPath(spark, model_dir)
        manifest = json.loads((source / MANIFEST_FILE).read_text())
        forest = (
            PipelineModel.load(str(source / FOREST_FOLDER))
            if manifest["has_forest"]
            else None
        )
        return cls(forest, frozenset(manifest["dictionary"]))


def fit_secret_filter(
    findings_df: DataFrame,
    dictionary: frozenset[str],
    max_findings: int = MAX_TRAINING_FINDINGS,
    trees: int = 32,
    max_depth: int = 12,
) -> SecretFilter:
    """Train on a random sample of at most ``max_findings`` rows with a boolean ``is_secret`` label.

    Rows with a null label are dropped, and other nulls are treated as empty strings. Unless the
    sample contains both classes, no forest is trained and the filter scores every finding as 1.
    """
    labelled_df = findings_df.where("is_secret IS NOT NULL").select(
        *FINDING_FIELDS, "is_secret"
    )
    # Downsample first so the number of rows entering the top-k does not grow with the input.
    downsampled_df = labelled_df.sample(
        min(2 * max_findings / max(labelled_df.count(), 1), 1.0), seed=0
    )
    sample_df = downsampled_df.orderBy(F.xxhash64(*labelled_df.columns)).limit(
        max_findings
    )
    train_df = materialize_as_table(
        _extract_features(sample_df, dictionary).selectExpr(
            "int(finding.is_secret) AS label", "measures", "words"
        )
    )
    if train_df.select("label").distinct().count() < 2:
        return SecretFilter(None, dictionary)
    stages = [
        CountVectorizer(
            inputCol="words",
            outputCol="context",
            vocabSize=CONTEXT_VOCABULARY,
            binary=True,
        ),
        VectorSizeHint(inputCol="measures", size=len(NUMERIC_FEATURES)),
        VectorAssembler(inputCols=["measures", "context"], outputCol="features"),
        RandomForestClassifier(
            numTrees=trees,
            maxDepth=max_depth,
            minInstancesPerNode=2,
            featureSubsetStrategy="onethird",
            seed=0,
        ),
    ]
    return SecretFilter(Pipeline(stages=stages).fit(train_df), dictionary)


def scan_for_secrets(
    docs_df: DataFrame, model: SecretFilter, path_column: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``rule``, ``start``, ``end``, ``score`` and ``is_secret`` per candidate.

    Matched values are omitted so the report does not leak credentials.
    """
    scored_df = model.score(find_candidates(docs_df, path_column))
    return scored_df.select("doc_id", "rule", "start", "end", "score", "is_secret")
