import re
import tracemalloc

import pyarrow as pa
import pytest

from funnelhouse.llm import decontamination, queries
from funnelhouse.llm.decontamination import BenchmarkIndex, ContainmentRule
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def matches(docs, items, threshold=0.8):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def build_shingles(words, width):
        return set(zip(*(words[offset:] for offset in range(width))))

    benchmark = [(key, tokenize(text)) for key, text in set(items) if tokenize(text)]
    benchmark = [
        (
            key,
            min(len(item_terms), 5),
            build_shingles(item_terms, min(len(item_terms), 5)),
        )
        for key, item_terms in benchmark
    ]
    for doc_id, text in docs:
        doc_shingles = {
            width: build_shingles(tokenize(text), width)
            for width in {item[1] for item in benchmark}
        }
        for item_id, width, item_terms in benchmark:
            if (
                containment := len(item_terms & doc_shingles[width]) / len(item_terms)
            ) >= threshold:
                yield doc_id, item_id, containment


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_search_matches_brute_force_for_complete_truncated_and_split_items(threshold):
    items = [
        (size, random_text(size, size)) for size in [*range(1, 40), 64, 65, 300, 2000]
    ]
    texts = []
    for size, item in items:
        words = item.split()
        filler = random_text(30 * size, -size)
        truncated_text = " ".join(words[: size * 9 // 10])
        split_text = " ".join(
            [*words[: size // 2 + 4], random_text(500, 7), *words[size // 2 :]]
        )
        texts += [
            f"{filler} {item.upper()}!",
            f"{truncated_text} {random_text(200, 9999)}",
            split_text,
        ]
    item_ids, item_texts = zip(*items)
    index = BenchmarkIndex(
        list(item_ids), pa.array(item_texts), ContainmentRule(threshold=threshold)
    )
    assert collect_row_counts(index.search(pa.array(texts))) == collect_row_counts(
        matches(enumerate(texts), items, threshold)
    )


def test_search_memory_is_bounded_when_items_and_texts_share_a_prompt():
    prompt = random_text(20, 0)
    items = [
        (item_id, f"{prompt} {random_text(15, item_id)}") for item_id in range(1, 1001)
    ]
    texts = [f"{random_text(30, 5000 + i)} {prompt}" for i in range(200)] + [
        items[7][1]
    ]
    item_ids, item_texts = zip(*items)
    index = BenchmarkIndex(list(item_ids), pa.array(item_texts), ContainmentRule())
    tracemalloc.start()
    try:
        actual = list(index.search(pa.array(texts)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == list(matches(enumerate(texts), items)) == [(200, 8, 1.0)]
    assert peak_bytes < 8 * 2**20


def test_text_without_spaces_is_matched_by_character():
    index = BenchmarkIndex([1], pa.array(["东边的山上有七棵松树"]), ContainmentRule())
    assert list(index.search(pa.array(["他说：东边的山上，有七棵松树。", "西边"]))) == [
        (0, 1, 1.0)
    ]


def test_query_matches_brute_force(spark, data_dir, sample, sample_texts):
    items = [(row["item_id"], row["text"]) for row in sample("benchmark")]
    contaminated_ids = {doc_id for doc_id, *_ in matches(sample_texts.items(), items)}
    report_df = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and collect_row_counts(report_df) == collect_row_counts(
        (key, key in contaminated_ids) for key in sample_texts
    )


def test_handles_edge_cases_with_multi_block_benchmark_index(spark):
    item = random_text(30, 1)
    items = [
        (1, item),
        (1, item),
        (None, random_text(20, 2)),
        (3, None),
        (4, "?!"),
        (5, "two words"),
    ]
    contaminated_rows = [
        (20, f"{random_text(200_000, 3)} {item}"),
        (None, item),
        (21, random_text(20, 2)),
        (21, random_text(20, 2)),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *contaminated_rows,
        (21, "clean"),
        (22, "clean"),
        (22, "clean"),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    matches_df = decontamination.find_benchmark_matches(
        docs_df, benchmark_df, index_bytes=5000
    )
    assert collect_row_counts(matches_df.drop("row_key")) == collect_row_counts(
        matches(rows, items)
    )
    decontaminated_df = decontamination.decontaminate(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    clean_rows = [row for row in rows if not any(matches([row], items))]
    assert collect_row_counts(
        decontaminated_df.select("doc_id", "text")
    ) == collect_row_counts(clean_rows)


def test_handles_empty_benchmark_or_corpus(spark):
    report_df = decontamination.build_contamination_report(
        create_df(spark, [(1, "a")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_row_counts(report_df) == collect_row_counts([(1, False, 0, 0.0)])
    assert decontamination.decontaminate(
        create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
