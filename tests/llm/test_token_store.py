import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from funnelhouse.llm import queries
from funnelhouse.llm.token_store import ParquetLayout, TextEncoder, TokenStore
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.support import get_formatted_plan

FRAGMENTS = [
    *" \x0b\x85\x1c'sS1ΣΑİÉe\u0301.,!_@",
    "<|endoftext|>",
    "<|EndOfText|>",
    *EDGE_CASE_TEXTS[1:],
]


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return tokenizer_dir / queries.WORD_TOKENIZER


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def both_encoders(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_word_caching_preserves_token_ids(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == expected
    )


def test_stored_token_checksums_match_reference_tokenizer(
    spark, data_dir, sample_texts, ids_of
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = ids_of(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert collect_row_counts(
        queries.stored_token_checksums(spark, data_dir)
    ) == collect_row_counts(expected)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_and_selective_reads(
    spark, tmp_path, tokenizer_path, ids_of, encoding, stored_as
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(200, seed) for seed in range(150)),
        random_text(50_000, 1),
    ]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    docs_df = with_conflicting_columns(create_df(spark, rows[::-1]))
    layout = ParquetLayout(
        encoding, row_group_bytes=30_000, page_bytes=2000, page_rows=4
    )
    store = TokenStore(spark, tmp_path).write(
        docs_df, tokenizer_path, 1, ("shard",), layout, shards=3
    )

    expected_tokens = [token for _, text in rows for token in ids_of(text)]
    stored_rows = store.documents().orderBy("start").collect()
    assert [(row.doc_id, row.metadata.shard) for row in stored_rows] == [
        (doc_id, "extra") for doc_id, _ in rows
    ]
    assert all(
        row.token_ids == expected_tokens[row.start : row.start + row.n_tokens]
        for row in stored_rows
    )
    for start, stop in [(0, 10**9), (1234, 120_000), (10**8, 10**9)]:
        range_rows = sorted(
            store.token_range(start, stop).select("start", "token_ids").collect()
        )
        assert [
            token for row in range_rows for token in row.token_ids
        ] == expected_tokens[start:stop]

    plan = get_formatted_plan(store.documents().where("doc_id = 9").drop("token_ids"))
    assert "EqualTo(doc_id,9)" in plan and "token_ids" not in plan

    footers = [
        pq.read_metadata(path) for path in Path(store.tokens_path).glob("*.parquet")
    ]
    assert len(footers) == 3 and all(footer.num_row_groups > 1 for footer in footers)
    column_chunk = footers[0].row_group(0).column(footers[0].num_columns - 1)
    assert (
        stored_as in column_chunk.encodings
        and column_chunk.has_offset_index
        and column_chunk.has_column_index
    )


def test_empty_store_returns_no_rows_and_rejects_overwrite(
    spark, tmp_path, tokenizer_path
):
    store = TokenStore(spark, tmp_path).write(create_df(spark, []), tokenizer_path, 1)
    assert store.documents().collect() == store.token_range(0, 10).collect() == []
    with pytest.raises(AnalysisException):
        store.write(create_df(spark, []), tokenizer_path, 1)
