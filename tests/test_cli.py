"""End-to-end tests of the CLI commands on synthetic input files."""

from datetime import date

import pytest

from funnelhouse import cli
from funnelhouse.jobs.daily_batch import export_events
from funnelhouse.operators.incidents import inject_revenue_drop
from funnelhouse.sources import language_models
from funnelhouse.sources.store import Store
from tests import synthetic


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> tuple[int, str]:
        exit_code = cli.main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_injected_revenue_drop_appears_in_mart(spark, run, tmp_path, monkeypatch):
    store_args = ("--store", tmp_path / "store")
    landing_args = ("--landing", tmp_path / "landing")
    date_args = ("--date", "2026-02-18", "--until", "2026-02-19")
    dates = [date(2026, 2, 18), date(2026, 2, 19)]
    volumes = spark.createDataFrame(
        [(day, 20_000) for day in dates], "day date, row_count long"
    )
    ads = inject_revenue_drop(synthetic.generate_ad_events(volumes), dates)
    export_events(ads, synthetic.generate_payment_events(ads), landing_args[1])
    assert run("batch", *store_args, *landing_args, *date_args)[0] == 0
    assert run("insights", *store_args, *date_args)[0] == cli.EXIT_FAILED
    assert Store(spark, store_args[1]).insights.read().isEmpty()
    monkeypatch.setattr(
        language_models,
        "hosted_model",
        lambda _: language_models.OFFLINE_TEMPLATE_MODEL,
    )
    assert run("insights", *store_args, *date_args)[0] == 0
    assert len(list(tmp_path.glob("store/reports/*.md"))) == 4

    worst_campaign_sql = """SELECT campaign_id FROM mart.daily_campaign_kpi GROUP BY campaign_id
               ORDER BY sum(ad_revenue) / sum(conversions) LIMIT 1"""
    exit_code, output = run("sql", *store_args, worst_campaign_sql)
    assert exit_code == 0 and "C007" in output
    assert run("sql", *store_args, "SELECT 1") == (
        cli.EXIT_REJECTED,
        "Statement refused: missing_from\n",
    )
    assert (
        run("batch", *store_args, *landing_args, "--date", "2026-02-20")[0]
        == cli.EXIT_FAILED
    )
    assert run("quality", *store_args, "--date", "2026-02-20")[0] == 0


def test_imported_mart_matches_query_on_source_tables(
    spark, run, awkward_dir, tmp_path
):
    data_args = ("--data-dir", awkward_dir)
    assert run("import-history", "--store", tmp_path / "store", *data_args)[0] == 0
    assert (
        run("query", "daily_campaign_kpi", *data_args, "--output", tmp_path / "result")[
            0
        ]
        == 0
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    mart = Store(spark, tmp_path / "store").mart.read()
    assert mart.count() == result.count() > 0 and mart.exceptAll(result).isEmpty()


@pytest.mark.parametrize(
    "command", [["publish"], ["rebuild-mart"], ["ask", "Any clicks?"]]
)
def test_missing_prerequisite_fails_with_one_line_error(run, tmp_path, command):
    exit_code, output = run(*command, "--store", tmp_path)
    assert exit_code == cli.EXIT_FAILED and len(output.splitlines()) == 1
