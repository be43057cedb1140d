import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelhouse.llm import quality, queries
from funnelhouse.llm.positive_unlabelled import RampBasis, Classifier, fit_classifier
from funnelhouse.llm.quality_features import FEATURES, extract_text_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return {
        row.doc_id: row
        for row in queries.document_quality_scores(spark, data_dir).collect()
    }


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["GO GO now!\n# 42\n# 42", *filter(None, EDGE_CASE_TEXTS), "", "one"]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features
        == np.vstack([extract_text_features(pa.array([text])) for text in texts])
    ).all()
    first_row = dict(zip(FEATURES, batch_features[0]))
    assert (
        first_row["shouted_words"] == first_row["symbol_words"] == pytest.approx(2 / 7)
    )
    assert first_row["doubled_words"] == pytest.approx(1 / 7)
    assert first_row["repeated_lines"] == pytest.approx(4 / 18)


def test_predicts_held_out_labels(scores, sample, sample_texts):
    assert scores.keys() == sample_texts.keys()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores.values())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores.values()
    )
    for label in (0, 1):
        doc_ids = [row["doc_id"] for row in sample("labels") if row["quality"] == label]
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == label
                    for doc_id in filter(is_held_out, doc_ids)
                ]
            )
            >= 0.95
        )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, data_dir, scores, sample
):
    label_rows = [
        (row["doc_id"], row["quality"] ^ is_held_out(row["doc_id"]))
        for row in sample("labels")
    ]
    docs_df = queries.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    model = queries.train_quality_model(
        docs_df, create_df(spark, label_rows, "doc_id long, quality int")
    )
    for row in (
        quality.score_quality(docs_df, model).select("doc_id", "score").collect()
    ):
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-6)


def test_fit_estimates_class_prior_and_reduces_non_negative_risk(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < 0.6
    features = rng.normal(size=(4000, 2)) + np.outer(~is_positive, [8, 0])
    is_trusted = is_positive & (rng.random(4000) < 0.2)
    training_df = create_df(
        spark,
        zip(features.tolist(), is_trusted.tolist()),
        "features array<float>, trusted boolean",
    )
    model = fit_classifier(training_df, width=2)
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert list(model.risks) == sorted(model.risks, reverse=True)
    assert 0 <= model.risks[-1] < model.risks[0]
    assert np.mean((model.scores(features) >= 0.5) == is_positive) > 0.98


def test_edge_case_rows_are_scored_on_text_only(spark):
    high_quality_rows = [
        (doc_id, random_text(100 + doc_id, doc_id)) for doc_id in range(60)
    ]
    low_quality_rows = [(doc_id, "$$$ " * doc_id) for doc_id in range(100, 115)]
    edge_case_rows = [
        high_quality_rows[30],
        (None, high_quality_rows[30][1]),
        (30, low_quality_rows[0][1]),
        (200, None),
        (201, " "),
        (202, "$$$ " * 10**6),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, high_quality_rows + low_quality_rows + edge_case_rows)
    )
    trusted_ids_df = create_df(
        spark,
        [(None,), (1,), (999,), *((doc_id,) for doc_id in range(1, 60, 2))],
        "doc_id long",
    )
    filtered_df = quality.filter_by_quality_score(
        docs_df, quality.fit_quality_model(docs_df, trusted_ids_df)
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(
        filtered_df.select("doc_id", "text")
    ) == collect_row_counts(high_quality_rows + edge_case_rows[:2])


def test_all_non_blank_texts_pass_without_trusted_documents(spark):
    empty_df = create_df(spark, [])
    model = quality.fit_quality_model(empty_df, empty_df)
    assert quality.filter_by_quality_score(empty_df, model).collect() == []
    scored_df = quality.score_quality(
        create_df(spark, enumerate(EDGE_CASE_TEXTS)), model
    )
    assert collect_row_counts(scored_df.select(F.round("score"))) == collect_row_counts(
        [(0,)] * 3 + [(1,)] * 4
    )


def test_saved_model_preserves_scores_and_rejects_overwrite(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    path = str(tmp_path / "quality.json")
    mean, stddev, *rows = rng.random((12, len(FEATURES)))
    basis = RampBasis(mean, stddev)
    features = np.array(rows)
    model = Classifier(
        basis, rng.normal(size=basis.expand(features).shape[1]), 0.8, (0.2, 0.1)
    )
    quality.save_quality_model(spark, model, path)
    loaded = quality.load_quality_model(spark, path)
    assert (loaded.scores(features) == model.scores(features)).all()
    assert (loaded.prior, loaded.risks) == (model.prior, model.risks)
    with pytest.raises(FileExistsError):
        quality.save_quality_model(spark, model, path)
    monkeypatch.setattr(quality, "FEATURES", FEATURES[1:])
    with pytest.raises(ValueError, match="other features"):
        quality.load_quality_model(spark, path)
