"""Predefined corpus queries. Each takes a session and a directory of ``<table>.parquet`` inputs."""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm.arrays import Ragged
from funnelhouse.llm.chat import compute_conversation_digests, format_conversations
from funnelhouse.llm.decontamination import build_contamination_report
from funnelhouse.llm.exact_dedup import find_exact_duplicates
from funnelhouse.llm.html_text import extract_main_text
from funnelhouse.llm.jaccard_join import JaccardJoin
from funnelhouse.llm.partenum import PartEnum
from funnelhouse.llm.personal_data import PII_KINDS, find_personal_data
from funnelhouse.llm.positive_unlabelled import Classifier
from funnelhouse.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from funnelhouse.llm.sentence_pieces import encode_pieces
from funnelhouse.llm.tasks import map_partitions
from funnelhouse.llm.token_store import TokenStore
from funnelhouse.session import (
    materialize_as_table,
    create_scratch_dir,
    ensure_min_partitions,
)
from funnelhouse.sources.inputs import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
FOLDS, HELD_OUT_FOLD = 4, 2

# Reference SQL in DuckDB's dialect, used by the tests to verify query results.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW same_text AS (PARTITION BY text)
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, normalizing whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster (Jaccard threshold 0.85, 4-word shingles)."""
    scheme = PartEnum(shingle_words=4, threshold=0.85)
    return JaccardJoin(read_documents(spark, data_dir), scheme).classes()


def stored_token_checksums(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and CRC-32."""
    store = TokenStore(spark, store_dir or create_scratch_dir(spark, "tokens"))
    docs_df = read_corpus_table(spark, data_dir, "documents")
    store.write(docs_df, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID)

    def compute_checksums(batches):
        for batch in batches:
            token_ids = Ragged.of_lists(batch["token_ids"]).rows()
            checksums = pa.array(
                [zlib.crc32(ids.astype("<u4")) for ids in token_ids], pa.int64()
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_partitions(store.documents(), compute_checksums, schema)


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def train_quality_model(docs_df: DataFrame, labels_df: DataFrame) -> Classifier:
    """Train with documents labelled good as positives, holding out a quarter for evaluation."""
    return fit_quality_model(
        docs_df, labels_df.where((F.col("quality") == 1) & ~_is_held_out())
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs_df = read_documents(spark, data_dir)
    model = train_quality_model(docs_df, read_corpus_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return score_quality(docs_df, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and single-item overlap."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return build_contamination_report(read_documents(spark, data_dir), benchmark_df)


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to its text."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def formatted_chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format and materialize all conversations, then compute digests of their turns and masks."""
    return compute_conversation_digests(
        materialize_as_table(format_conversations(turns_df))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages_df).select("page_id", "url", "text", "n_chars")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the unobfuscated ones."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )
