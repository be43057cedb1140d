"""Tests for secret scanning. All credentials are synthetic."""

import random
import string

import pytest

from funnelhouse.llm import queries, secret_features, secret_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
WORDS = "account client window request storage message handler example".split()


@pytest.fixture(scope="module")
def dictionary(tokenizer_dir):
    return secret_features.load_vocabulary_words(tokenizer_dir / queries.WORD_TOKENIZER)


def generate_findings(count, seed):
    """Yield labeled findings. Each negative differs from a secret in one of value, context or path."""
    rng = random.Random(seed)
    for _ in range(count):
        alphabet = rng.choice(
            [string.hexdigits[:16], string.ascii_letters + string.digits]
        )
        value = "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        prefix = rng.choice(['token = "', 'API_KEY="'])
        path = rng.choice(["app/.env", "src/main.py"])
        yield rng.choice(
            [
                *[(value, prefix, '"', path, True)] * 3,
                ("".join(rng.sample(WORDS, 4)), prefix, '"', path, False),
                (value, 'checksum = "', '"', path, False),
                (value, prefix, '"', "tests/fixtures/sample.py", False),
            ]
        )


@pytest.fixture(scope="module")
def model(spark, dictionary):
    rows = [
        *generate_findings(900, seed=1),
        (None, None, None, None, False),
        ("x", "", "", "", None),
    ]
    return secret_scan.fit_secret_filter(
        create_df(spark, rows, FINDINGS_SCHEMA), dictionary, 600, trees=15
    )


def test_extracts_numeric_features_and_context_words(dictionary):
    features = secret_features.extract_numeric_features(
        "myPassword12", 'db.apiKey: "', dictionary
    )
    features = dict(zip(secret_features.NUMERIC_FEATURES, features))
    assert features["dictionary_coverage"] == pytest.approx(8 / 12)
    assert features["case_changes"] == pytest.approx(2 / 11)
    assert (
        features["letter_digit_changes"] == features["repeats"] == pytest.approx(1 / 11)
    )
    assert (features["length"], features["is_assigned"], features["is_quoted"]) == (
        12,
        1,
        1,
    )
    words = secret_features.extract_context_words("apiKey=", " # live", "a/b")
    assert (
        words
        == "name:api name:key before:api before:key after:live path:a path:b".split()
    )


def test_each_rule_returns_exact_candidate_span(spark):
    cases = {
        "private_key": (
            "",
            "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==",
            "\n-----END RSA",
        ),
        "web_token": ("Bearer ", "eyJtYWRl.eyJ1cA.c2ln", " ok"),
        "url_password": ("db://admin:", "made-up", "@example.org"),
        "quoted_value": ('🙂 "Password": "', "ma;de,up", '",'),
        "bare_value": ("export SECRET_KEY=", "madeup123", "; run"),
        "long_token": (f"{random_text(200_000, 1)} ", "q" * 500_000, " end"),
    }
    texts = [*map("".join, cases.values()), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts * 2])
    )
    expected = [
        (rule, len(prefix), len(prefix + value), value)
        for rule, (prefix, value, _) in cases.items()
    ]
    candidates_df = secret_scan.find_candidates(docs_df, "path").select(
        "rule", "start", "end", "value"
    )
    assert collect_row_counts(candidates_df) == collect_row_counts(expected * 2)


def test_identifies_false_positives_in_unseen_documents(spark, model):
    findings = list(generate_findings(300, seed=2))
    rows = [
        (doc_id, f"{random_text(20, doc_id)}\n{before}{value}{after}\n", path)
        for doc_id, (value, before, after, path, _) in enumerate(findings)
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, file string")
    report = secret_scan.scan_for_secrets(docs_df, model, "file").collect()
    assert len(report) == len(findings)
    assert sum(
        row.is_secret == findings[row.doc_id][-1] for row in report
    ) >= 0.98 * len(findings)
    assert model.forest.stages[-1].summary.predictions.count() == 600


def test_saved_filter_preserves_scores_and_rejects_overwrite(spark, model, tmp_path):
    findings_df = create_df(spark, generate_findings(50, seed=3), FINDINGS_SCHEMA)
    untrained = secret_scan.SecretFilter(None, frozenset({"word"}))
    for name, original in {"trained": model, "untrained": untrained}.items():
        model_dir = str(tmp_path / name)
        original.save(spark, model_dir)
        loaded = secret_scan.SecretFilter.load(spark, model_dir)
        assert collect_row_counts(loaded.score(findings_df)) == collect_row_counts(
            original.score(findings_df)
        )
        with pytest.raises(FileExistsError):
            original.save(spark, model_dir)


def test_scan_and_fit_handle_empty_input(spark, model, dictionary):
    assert secret_scan.scan_for_secrets(create_df(spark, []), model).collect() == []
    untrained = secret_scan.fit_secret_filter(
        create_df(spark, [], FINDINGS_SCHEMA), dictionary
    )
    report_df = secret_scan.scan_for_secrets(
        create_df(spark, [(1, "pwd=madeup123")]), untrained
    )
    assert collect_row_counts(report_df) == collect_row_counts(
        [(1, "bare_value", 4, 13, 1.0, True)]
    )
