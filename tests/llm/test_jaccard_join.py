import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.jaccard_join import JaccardJoin
from funnelhouse.llm.partenum import PartEnum
from funnelhouse.llm.signature_buckets import find_shared_signatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, shingle_size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if intersection_size := len(left & right):
            union_size = len(left) + len(right) - intersection_size
            if intersection_size >= Fraction(str(threshold)) * union_size:
                yield left_id, right_id, intersection_size, union_size


def classes(shingle_sets, threshold):
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, *_ in brute_force_similar_pairs(shingle_sets, threshold):
        low, high = sorted((components[left_id], components[right_id]))
        if low != high:
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]


def make_duplicate_heavy_corpus():
    """Build exact duplicates, near-duplicates around the threshold, an edit chain and boilerplate."""
    original = random_text(150, 1)
    boilerplate = random_text(60, 2)
    edit_chain = [random_text(120, 3)]
    for step in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    texts = [
        *[original] * 40,
        *(apply_random_edits(original, 1 + seed % 6, seed) for seed in range(90)),
        *(f"{boilerplate} {random_text(seed % 40, 100 + seed)}" for seed in range(60)),
        *edit_chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[
            "ONE",
            "É",
            "é",
            random_text(60_000, 4),
            apply_random_edits(random_text(60_000, 4), 300, 4),
        ],
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(1, 0.85),
        PartEnum(1, 0.5, 4, 2, 1.0),
        PartEnum(1, 0.8, 1, 0),
        PartEnum(1, 1.0),
    ],
)
def test_sets_at_threshold_share_guaranteed_signatures(scheme):
    rng = random.Random(1)
    for union_size in [*range(1, 130), 997, 5000]:
        max_distance = int(union_size * (1 - Fraction(str(scheme.threshold))))
        num_left_only = rng.choice([0, max_distance // 2, max_distance])
        words = [f"{union_size}w{i}" for i in range(union_size)]
        texts = [
            " ".join(words[: union_size - max_distance + num_left_only]),
            " ".join(words[num_left_only:]),
        ]
        shingle_sets = scheme.shingle_sets(pa.array(texts))
        assert scheme.verify(shingle_sets)[0][0, 1]
        signatures, doc_indices = scheme.signatures(shingle_sets)
        assert len(signatures) == scheme.signature_counts(shingle_sets.sizes).sum()
        shared_signatures = np.intersect1d(
            signatures[doc_indices == 0], signatures[doc_indices == 1]
        )
        assert any(
            (shared_signatures % 2 == parity).sum()
            >= max(1, *scheme.guaranteed_signatures(shingle_sets.sizes, parity))
            for parity in (0, 1)
        )


def test_salting_preserves_all_shared_signatures(spark):
    texts = [
        apply_random_edits(random_text(80, seed % 3), seed % 4, seed)
        for seed in range(50)
    ]
    signatures, doc_indices = PartEnum().signatures(
        PartEnum().shingle_sets(pa.array(texts))
    )
    signature_counts = Counter(signatures.tolist())
    expected = [
        row
        for row in zip(signatures.tolist(), doc_indices.tolist())
        if signature_counts[row[0]] > 1
    ]
    assert collect_row_counts(
        find_shared_signatures(create_df(spark, enumerate(texts)), PartEnum(), 0)
    ) == collect_row_counts(expected)


def test_duplicate_heavy_corpus_with_small_blocks_matches_brute_force(spark):
    texts = make_duplicate_heavy_corpus()
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    join = JaccardJoin(create_df(spark, texts.items()), block_shingles=12_000)
    assert collect_row_counts(join.classes()) == collect_row_counts(
        classes(shingle_sets, 0.8)
    )

    first_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }
    assert collect_row_counts(join.pairs()) == collect_row_counts(
        brute_force_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in first_id_by_set.values()}, 0.8
        )
    )

    link_counts = defaultdict(int)
    for pair in brute_force_similar_pairs(shingle_sets, 0.8):
        link_counts[pair[0]] += 1
        link_counts[pair[1]] += 1
    assert collect_row_counts(join.link_counts()) == collect_row_counts(
        (doc_id, link_counts[doc_id]) for doc_id in texts
    )


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in sample_texts.items()}
    assert collect_row_counts(
        queries.similar_document_classes(spark, data_dir)
    ) == collect_row_counts(classes(shingle_sets, 0.85))


def test_deduplication_handles_null_and_duplicate_ids(spark):
    text = random_text(200, 1)
    other_text = random_text(200, 2)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 1)),
        (None, text),
        (8, other_text),
        (8, "a"),
        (9, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = JaccardJoin(docs_df).survivors()
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(
        deduplicated_df.select("doc_id", "text")
    ) == collect_row_counts([rows[0], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_df(spark, [])).classes().collect() == []
