import pytest

import corpus_pipeline
from funnelhouse.llm.queries import read_corpus_table
from funnelhouse.session import materialize_as_table
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.llm.test_decontamination import matches
from tests.llm.test_exact_dedup import expected_verdicts
from tests.llm.test_jaccard_join import classes, shingles


def test_each_stage_correctly_processes_previous_stage_output(
    spark, data_dir, sample, monkeypatch
):
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize_as_table(df))
        return stage_outputs[-1]

    monkeypatch.setattr(
        corpus_pipeline, "materialize_as_table", materialize_and_capture
    )
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    input_dtypes = read_corpus_table(spark, data_dir, "documents").dtypes
    assert [df.dtypes for df in stage_outputs[:-1]] == [input_dtypes] * 4
    quality_filtered, exact_deduped, near_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_outputs[:-1]
    )

    labels = sample("labels")
    assert sum(
        (row["doc_id"] in quality_filtered) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert exact_deduped.keys() == {
        row[0] for row in expected_verdicts(quality_filtered.items()) if row[3]
    }
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in exact_deduped.items()}
    assert near_deduped.keys() == {
        component for *_, component in classes(shingle_sets, 0.8)
    }
    benchmark_items = [(row["item_id"], row["text"]) for row in sample("benchmark")]
    assert decontaminated.keys() == near_deduped.keys() - {
        row[0] for row in matches(near_deduped.items(), benchmark_items)
    }
    assert (
        len(quality_filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    assert sorted(row.doc_id for row in encoded_rows if row.round_trip) == sorted(
        decontaminated
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_and_empty_input(spark, data_dir, is_empty):
    rows = [] if is_empty else [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_as_table(stage(spark, docs_df, data_dir))
    assert docs_df.count() == (0 if is_empty else 4)
