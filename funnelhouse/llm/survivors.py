"""Apply deduplication keep/drop decisions to the original rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.tasks import named, text_or_empty
from funnelhouse.session import materialize_lookup


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text.

    The hash distinguishes rows with null or duplicate ids. Duplicate rows share the same key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a ``row`` struct to avoid name conflicts."""
    return docs.select(
        row_key().alias("row_key"), F.struct(*map(named, docs.columns)).alias("row")
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` marked ``kept`` at least once in ``verdicts``.

    Only dropped or duplicate keys are joined, so the texts are not shuffled as long as those keys
    can be broadcast. Among rows with the same key, the one whose JSON sorts first is kept.
    """
    dropped_or_duplicate_keys = materialize_lookup(
        verdicts.groupBy("row_key")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
    )
    keyed_docs = wrap_rows_with_key(docs)
    retained_docs = keyed_docs.join(dropped_or_duplicate_keys, "row_key", "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.where("kept")
    if not duplicate_keys.isEmpty():
        retained_docs = retained_docs.unionByName(
            keyed_docs.join(duplicate_keys, "row_key", "left_semi")
            .groupBy("row_key")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return retained_docs.select("row.*")
