import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from funnelhouse.llm import queries
from funnelhouse.llm.arrays import Ragged
from funnelhouse.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from funnelhouse.llm.suffix_array import SuffixArray, encode_symbols
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return tokenizer_dir / queries.PIECE_MODEL


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def model(model_path):
    return SentencePieceModel(model_path.read_bytes())


def encode_texts(model, texts):
    return model.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()


def make_random_model(model_type: int, seed: int) -> bytes:
    """Build a serialized model with random pieces over a small alphabet.

    BPE merge priorities include ties and are independent of piece length.
    """
    rng = random.Random(seed)
    model_proto = ModelProto()
    model_proto.trainer_spec.model_type = model_type
    model_proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    suffix_chars = "ab▁" if seed % 2 else "abc"
    multi_char_pieces = [
        first + "".join(rest)
        for first in "ab▁"
        for n in (1, 2, 3)
        for rest in product(suffix_chars, repeat=n)
    ]
    for piece in [*"abc▁", *rng.sample(multi_char_pieces, 60)]:
        score = (
            -rng.randrange(12)
            if model_type == TrainerSpec.BPE
            else -rng.randrange(1, 9000) / 1024
        )
        model_proto.pieces.add(piece=piece, score=score)
    return model_proto.SerializeToString()


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00🙂"), min_size=1),
    st.lists(st.text("ab🙂", min_size=1, max_size=6)),
)
def test_suffix_array_finds_all_occurrences(strings, patterns):
    text = "".join(f"{string}$" for string in strings)
    occurrences = zip(
        *SuffixArray(strings, depth=6).occurrences(encode_symbols(patterns))
    )
    assert sorted(occurrences) == [
        (pattern_index, offset)
        for pattern_index, pattern in enumerate(patterns)
        for offset in range(len(text))
        if text.startswith(pattern, offset)
    ]


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
@pytest.mark.parametrize("seed", range(6))
def test_random_models_match_sentencepiece(kind, seed):
    serialized = make_random_model(kind, seed)
    rng = random.Random(seed)
    library = SentencePieceProcessor(model_proto=serialized)
    model = SentencePieceModel(serialized)
    texts = [
        "".join(rng.choices("aaabbbc  é", k=rng.randrange(40))) for _ in range(300)
    ]
    assert encode_texts(model, texts) == library.encode(texts)
    decoded = model.decode(model.encode(pa.array(texts)))
    assert decoded.to_pylist() == library.decode(library.encode(texts))


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
@pytest.mark.parametrize("seed", range(4))
def test_user_defined_pieces_match_sentencepiece(kind, seed):
    model_proto = ModelProto.FromString(make_random_model(kind, seed))
    rng = random.Random(seed)
    user_pieces = ["<t>", "<t>ab", "b<u", "é>", "#", "▁[a▁b]"]
    for piece in user_pieces:
        model_proto.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    serialized = model_proto.SerializeToString()
    library = SentencePieceProcessor(model_proto=serialized)
    model = SentencePieceModel(serialized)
    fragments = [*"aabbc é<>u", *(piece.replace("▁", " ") for piece in user_pieces)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    assert encode_texts(model, texts) == library.encode(texts)
    decoded = model.decode(model.encode(pa.array(texts)))
    assert decoded.to_pylist() == library.decode(library.encode(texts))


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n▁aethr=-é"), min_size=1))
def test_encoding_arbitrary_text_matches_sentencepiece(model, library, texts):
    assert encode_texts(model, texts) == library.encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    candidate_ids = [0, *range(3, 300), *range(28_700, 28_720), *[28_705] * 30]
    sequences = [
        [1, *rng.choices(candidate_ids, k=rng.randrange(8)), 2] for _ in range(500)
    ]
    token_ids = Ragged.of_lists(pa.array(sequences, pa.list_(pa.int32())))
    assert model.decode(token_ids).to_pylist() == library.decode(sequences)


def test_query_token_ids_match_sentencepiece(spark, data_dir, sample_texts, library):
    rows = queries.document_pieces(spark, data_dir).collect()
    assert len(rows) == len(sample_texts)
    assert all(
        row.token_ids == library.encode(sample_texts[row.doc_id]) for row in rows
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_edge_case_rows_round_trip(spark, model_path, library):
    texts = [*EDGE_CASE_TEXTS, random_text(100_000, 1), "the" * 60_000, " " * 1000]
    docs_df = with_conflicting_columns(
        create_df(spark, [*enumerate(texts), (None, "a"), (None, "a")])
    )
    rows = decode_pieces(encode_pieces(docs_df, model_path), model_path).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = row.text or ""
        assert row.token_ids == library.encode(text)
        assert (row.decoded, row.round_trip) == (
            text.replace("▁", " "),
            "▁" not in text,
        )


def test_handles_missing_token_ids_and_empty_input(spark, model_path, library):
    token_ids_df = create_df(
        spark, [(None,), ([],), ([None, 10**6],)], "token_ids array<int>"
    )
    decoded = [row.decoded for row in decode_pieces(token_ids_df, model_path).collect()]
    assert decoded == ["", "", library.decode([0, 0])]
    assert encode_pieces(create_df(spark, []), model_path).collect() == []
