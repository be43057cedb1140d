"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage's output is
materialized to shared storage, so losing an executor only recomputes part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.llm.decontamination import decontaminate
from funnelhouse.llm.exact_dedup import drop_exact_duplicates
from funnelhouse.llm.jaccard_join import JaccardJoin
from funnelhouse.llm.partenum import PartEnum
from funnelhouse.llm.quality import filter_by_quality_score
from funnelhouse.llm.queries import (
    PIECE_MODEL,
    train_quality_model,
    read_corpus_table,
    get_tokenizer_path,
)
from funnelhouse.llm.sentence_pieces import encode_pieces
from funnelhouse.session import (
    build_session,
    materialize_as_table,
    ensure_min_partitions,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents."""
    model = train_quality_model(
        ensure_min_partitions(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(ensure_min_partitions(docs), model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest ID."""
    return drop_exact_duplicates(ensure_min_partitions(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per connected component of near-duplicates (5-word shingle Jaccard)."""
    return JaccardJoin(
        ensure_min_partitions(docs), PartEnum(shingle_words=5, threshold=0.8)
    ).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(
        ensure_min_partitions(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, verified by round-trip decoding."""
    return encode_pieces(
        ensure_min_partitions(docs), get_tokenizer_path(PIECE_MODEL)
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents`` in order, feeding each stage's output to the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
