import hashlib
import re
from collections import defaultdict

import duckdb
import pyarrow as pa

from funnelhouse.llm import exact_dedup, queries
from funnelhouse.llm.arrays import Ragged
from funnelhouse.llm.exact_dedup import ChunkingConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)

LONG_TEXT = random_text(300_000, seed=1)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(10, "a  b\n"), (11, "a\tb "), (12, "a b"), (13, "a b"), (14, "A b"), (15, " ")],
    *[(20, LONG_TEXT), (-21, LONG_TEXT.replace(" ", "\r\n")), (22, LONG_TEXT + ".")],
    *[(30, "twice"), (30, "twice"), (30, "same id"), (None, "twice"), (None, "no id")],
]


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_verdicts(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize_whitespace(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert collect_row_counts(
        queries.exact_duplicate_groups(spark, data_dir)
    ) == collect_row_counts(expected)


def test_duplicate_groups_match_reference_for_edge_cases(spark):
    actual_df = exact_dedup.find_exact_duplicates(
        with_conflicting_columns(create_df(spark, ROWS))
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_verdicts(ROWS))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(create_df(spark, ROWS))
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df.select("doc_id")) == collect_row_counts(
        row[:1] for row in expected_verdicts(ROWS) if row[3]
    )


def test_widens_colliding_chunk_ids_until_texts_round_trip(spark):
    rows = [(doc_id, random_text(600, doc_id) + "\n") for doc_id in range(20)]
    docs_df = create_df(spark, rows)
    config = exact_dedup.resolve_chunk_id_collisions(
        docs_df, ChunkingConfig(id_bytes=1)
    )
    assert config.id_bytes > 1
    chunks_by_id = dict(exact_dedup.build_chunk_store(docs_df, config).collect())
    for row in exact_dedup.with_chunk_recipes(docs_df, config).collect():
        assert b"".join(
            chunks_by_id[chunk_id] for chunk_id in row.recipe
        ).decode() == normalize_whitespace(row.text)


def test_chunk_boundaries_are_content_defined():
    text = random_text(20_000, seed=2)
    texts = pa.array([text, f"a few words more {text}", "z" * 50_000, text])
    original_chunks, shifted_chunks, uniform_chunks, duplicate_chunks = (
        ChunkingConfig().split(Ragged.of_bytes(texts))
    )
    assert original_chunks == duplicate_chunks
    assert (
        len(set(original_chunks) - set(shifted_chunks)) <= 2 < len(original_chunks) / 20
    )
    assert max(map(len, original_chunks + uniform_chunks)) <= ChunkingConfig().max_bytes


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(create_df(spark, [])).collect() == []
