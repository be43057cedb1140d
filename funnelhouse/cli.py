"""The command line. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.jobs import (
    answering,
    daily_batch,
    guard,
    loading,
    mart_refresh,
    publishing,
)
from funnelhouse.jobs.quality_checks import report_quality
from funnelhouse.jobs.restoring import restore_store
from funnelhouse.jobs.write_ups import write_daily_insights
from funnelhouse.operators.sql_audit import DEFAULT_POLICY
from funnelhouse.operators.trends import include_lookback_days
from funnelhouse.plans.catalog import all_plans
from funnelhouse.schemas import REPORT_DAYS
from funnelhouse.session import build_session
from funnelhouse.sources import language_models
from funnelhouse.sources.inputs import read_events
from funnelhouse.sources.store import Store, StoreMissingError

EXIT_FAILED = 1
EXIT_REJECTED = 3


def import_history(spark: SparkSession, options: Namespace) -> None:
    """Start a store from existing event tables."""
    store = Store(spark, options.store)
    loading.import_history(store, *read_events(spark, options.data_dir))
    mart_refresh.rebuild_mart(store)


def restore(spark: SparkSession, options: Namespace) -> int:
    """Rebuild a store from all the daily CSV files in a folder."""
    totals = restore_store(Store(spark, options.store), options.landing).orderBy(
        "event_date"
    )
    _show_result(totals)
    return 0 if totals.where("status <> 'loaded'").isEmpty() else EXIT_FAILED


def batch(spark: SparkSession, options: Namespace) -> int:
    """Load days from landing files, refresh the mart and report on them."""
    model = language_models.hosted_model(spark) if options.with_insight else None
    summary = daily_batch.run_from_folder(
        Store(spark, options.store), options.landing, _get_date_range(options), model
    )
    _show_result(summary)
    return 0 if summary.where("status = 'failed'").isEmpty() else EXIT_FAILED


def rebuild_mart(spark: SparkSession, options: Namespace) -> None:
    """Recompute the whole mart from the raw tables."""
    mart_refresh.rebuild_mart(Store(spark, options.store).require())


def quality(spark: SparkSession, options: Namespace) -> None:
    """Score stored days and write their quality reports."""
    store = Store(spark, options.store).require()
    days = _get_date_range(options)
    due = spark.createDataFrame([(day,) for day in days], REPORT_DAYS)
    _show_result(
        report_quality(store, due, *store.events(days), store.mart.read(days)).drop(
            "report_md"
        )
    )


def insights(spark: SparkSession, options: Namespace) -> int:
    """Have stored days written up."""
    store = Store(spark, options.store).require()
    days = _get_date_range(options)
    outcomes = write_daily_insights(
        store,
        spark.createDataFrame([(day,) for day in days], REPORT_DAYS),
        store.mart.read(include_lookback_days(days)),
        language_models.hosted_model(spark),
        options.ask_again,
    )
    _show_result(outcomes.drop("summary_md"))
    return 0 if outcomes.where("status <> 'stored'").isEmpty() else EXIT_FAILED


def publish(spark: SparkSession, options: Namespace) -> None:
    """Register the store's tables in the catalog, for dashboards and SQL."""
    store = Store(spark, options.store)
    publishing.publish_serving_tables(store)
    if options.with_raw:
        publishing.publish_raw_tables(store)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Check one statement against the policy and run it."""
    _show_result(guard.validate_and_run(Store(spark, options.store), options.text))


def ask(spark: SparkSession, options: Namespace) -> None:
    """Answer a question through the hosted model, and show the SQL that it took."""
    model = language_models.hosted_model(spark, language_models.SQL_MODEL_NAME_CONF)
    answer = answering.answer_question(Store(spark, options.store), options.text, model)
    print(f"Generated:\n{answer.generated_sql}\n\nValidated:\n{answer.validated_sql}\n")
    _show_result(answer.rows)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    plan = all_plans()[options.name]
    parameters = inspect.signature(plan).parameters
    arguments = {"folder": options.folder} if "folder" in parameters else {}
    if "model" in parameters:
        arguments["model"] = language_models.hosted_model(spark)
    result = plan(spark, options.data_dir, **arguments)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run, *folders: str, dated: bool = False) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if dated:
            command.add_argument("--date", required=True, type=date.fromisoformat)
            command.add_argument(
                "--until", type=date.fromisoformat, help="last day of a range"
            )
        return command

    add(import_history, "store", "data-dir")
    add(restore, "store", "landing")

    command = add(batch, "store", "landing", dated=True)
    command.add_argument(
        "--with-insight", action="store_true", help="also write the days up"
    )

    add(rebuild_mart, "store")
    add(quality, "store", dated=True)
    add(insights, "store", dated=True).add_argument("--ask-again", action="store_true")
    add(publish, "store").add_argument("--with-raw", action="store_true")
    add(sql, "store").add_argument("text", metavar="statement")
    add(ask, "store").add_argument("text", metavar="question")

    command = add(query, "data-dir")
    command.add_argument(
        "name", choices=all_plans(), metavar="name", help="%(choices)s"
    )
    command.add_argument(
        "--folder", help="where the query keeps the tables that it stores"
    )
    command.add_argument(
        "--output", help="a new folder for the result, instead of a preview"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(arguments)
    try:
        return options.run(build_session(), options) or 0
    except guard.StatementRefused as refusal:
        _print_error(refusal)
        return EXIT_REJECTED
    except (guard.StatementFailed, StoreMissingError, ConnectionError) as failure:
        _print_error(failure)
        return EXIT_FAILED


def _print_error(problem: Exception) -> None:
    print(problem, *getattr(problem, "__notes__", ()), sep="\n", file=sys.stderr)


def _get_date_range(options: Namespace) -> list[date]:
    span = (options.until or options.date) - options.date
    if span.days < 0:
        raise SystemExit("--until lies before --date")
    return [options.date + timedelta(days) for days in range(span.days + 1)]


def _show_result(result: DataFrame) -> None:
    result.show(DEFAULT_POLICY.max_limit, truncate=False)
