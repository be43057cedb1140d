"""Batch language model inference over a DataFrame of requests.

A request is a row with ``model`` and ``prompt``. Inference adds ``response`` and ``error``.
"""

import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.functions.dates import utc_now
from funnelhouse.functions.text import has_content
from funnelhouse.schemas import STRING, build_schema
from funnelhouse.session import (
    materialize_lookup,
    materialize,
    materialize_as_table,
    distribute_package,
)
from funnelhouse.sources.chat_clients import (
    ChatClient,
    HostedChatClient,
    RateLimiter,
    TemplateChatClient,
)
from funnelhouse.sources.tables import Table

MODEL_URL_CONF = "spark.funnelhouse.model.url"
MODEL_NAME_CONF = "spark.funnelhouse.model.name"
SQL_MODEL_NAME_CONF = "spark.funnelhouse.model.sqlName"
CALLS_PER_TASK_CONF = "spark.funnelhouse.model.callsPerTask"
CALLS_PER_SECOND_CONF = "spark.funnelhouse.model.callsPerSecond"

# Under a rate limit, responses are committed at least this often.
SECONDS_PER_COMMIT = 30


@dataclass(frozen=True)
class RequestConfig:
    """Settings for one request type. Blank responses are refetched unless ``blank_is_answer``."""

    system: str
    temperature: float
    blank_is_answer: bool = False


class LanguageModel(Protocol):
    name: str

    def answer(self, requests: DataFrame, config: RequestConfig) -> DataFrame:
        """Return ``requests`` with ``response`` and ``error`` columns added."""

    def capacity(self, spark: SparkSession) -> int | None:
        """Return the maximum number of in-flight requests, or None if repeating them is free."""


@dataclass(frozen=True)
class ClientModel:
    """Calls a user-supplied client with ``calls_per_task`` concurrent requests per task.

    The task count scales with the number of requests, up to the cluster's core count, and each
    thread creates its own client. ``calls_per_second`` is a rate limit across all tasks, including
    retries. A request that exhausts its retries gets an ``error`` instead of failing the task.
    """

    client_factory: Callable[[], ChatClient]
    name: str
    calls_per_task: int = 4
    calls_per_second: float = math.inf
    attempts: int = 3
    first_pause_seconds: float = 1.0

    def capacity(self, spark: SparkSession) -> int:
        num_threads = spark.sparkContext.defaultParallelism * self.calls_per_task
        return math.ceil(min(num_threads, self.calls_per_second * SECONDS_PER_COMMIT))

    def answer(self, requests: DataFrame, config: RequestConfig) -> DataFrame:
        spark = requests.sparkSession
        distribute_package(spark)
        concurrency = min(max(requests.count(), 1), self.capacity(spark))
        num_tasks = math.ceil(concurrency / self.calls_per_task)
        schema = StructType(
            [*requests.schema, *build_schema(response=STRING, error=STRING)]
        )
        return requests.repartition(num_tasks).mapInArrow(
            lambda batches: self._answer_batches(batches, config, num_tasks), schema
        )

    def _answer_batches(
        self, batches: Iterable, config: RequestConfig, num_tasks: int
    ) -> Iterator:
        rate = self.calls_per_second
        thread_local = threading.local()
        limiter = RateLimiter(
            num_tasks / rate, first_delay=TaskContext.get().partitionId() / rate
        )
        delays = [
            0,
            *(
                self.first_pause_seconds * 2**retry
                for retry in range(self.attempts - 1)
            ),
        ]

        def call_with_retries(model: str, prompt: str) -> tuple[str | None, str | None]:
            if not hasattr(thread_local, "client"):
                thread_local.client = self.client_factory()
            for delay in delays:
                time.sleep(delay)
                limiter.wait()
                try:
                    return (
                        thread_local.client(
                            model, config.system, prompt, config.temperature
                        ),
                        None,
                    )
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
            return None, error

        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for batch in batches:
                models, prompts = (
                    batch["model"].to_pylist(),
                    batch["prompt"].to_pylist(),
                )
                results = list(pool.map(call_with_retries, models, prompts))
                responses = pyarrow.array(
                    [response for response, _ in results], "string"
                )
                errors = pyarrow.array([error for _, error in results], "string")
                yield batch.append_column("response", responses).append_column(
                    "error", errors
                )


OFFLINE_TEMPLATE_MODEL = ClientModel(
    TemplateChatClient, TemplateChatClient.NAME, calls_per_task=64
)


@dataclass(frozen=True)
class RecordedModel:
    """Replays ``recordings``, which hold one ``response`` per value of the join columns ``keys``.

    Responses are looked up with a join, so the recordings can be of any size.
    """

    recordings: DataFrame
    keys: Sequence[str]
    name: str = "recorded"

    def capacity(self, spark: SparkSession) -> None:
        return None

    def answer(self, requests: DataFrame, config: RequestConfig) -> DataFrame:
        recorded_df = self.recordings.select(*self.keys, "response")
        joined_df = requests.join(recorded_df, list(self.keys), "left")
        return joined_df.withColumn("error", F.lit(None).cast(STRING))


def hosted_model(
    spark: SparkSession, name_setting: str = MODEL_NAME_CONF
) -> ClientModel:
    """Return the hosted model named by ``name_setting``, falling back to ``MODEL_NAME_CONF``."""
    url = spark.conf.get(MODEL_URL_CONF, None)
    name = spark.conf.get(name_setting, None) or spark.conf.get(MODEL_NAME_CONF, None)
    if not url or not name:
        raise ConnectionError(
            f"Set {MODEL_URL_CONF} and {MODEL_NAME_CONF} to use a language model."
        )
    return ClientModel(
        partial(HostedChatClient, url),
        name,
        int(spark.conf.get(CALLS_PER_TASK_CONF, str(ClientModel.calls_per_task))),
        float(spark.conf.get(CALLS_PER_SECOND_CONF, str(ClientModel.calls_per_second))),
    )


def get_or_fetch_responses(
    requests: DataFrame,
    config: RequestConfig,
    model: LanguageModel,
    response_log: Table,
    ask_again: bool = False,
) -> DataFrame:
    """Look up distinct ``requests`` in ``response_log``, first calling the model for cache misses.

    Responses are committed in batches sized to the model's capacity, so an interruption loses only
    in-flight requests. Downstream stages read from the log, so recomputation never repeats a call
    or sees a different response. Adds ``response``, ``error`` and ``answered_at``.
    """
    key_parts = F.array(
        "model", "prompt", F.lit(f"{config.temperature} {config.system}")
    )
    keyed_df = materialize(
        requests.withColumn("request_key", F.sha2(F.to_json(key_parts), 256))
    )
    is_valid = F.isnull("error") if config.blank_is_answer else has_content("response")
    keys_df = materialize_lookup(keyed_df.select("request_key"))

    def read_responses() -> DataFrame:
        return response_log.read().join(keys_df, "request_key", "left_semi")

    pending_df = keyed_df
    if not ask_again:
        pending_df = keyed_df.join(
            read_responses().where(is_valid), "request_key", "left_anti"
        )
    for batch in _iter_request_batches(
        pending_df, model.capacity(requests.sparkSession)
    ):
        response_log.append(
            model.answer(batch, config).withColumn("answered_at", utc_now())
        )
    order_columns = ["answered_at"] if ask_again else [is_valid, "answered_at"]
    latest_df = (
        read_responses()
        .groupBy("request_key")
        .agg(F.max(F.struct(*order_columns, "response", "error")).alias("latest"))
        .select("request_key", "latest.response", "latest.error", "latest.answered_at")
    )
    return keyed_df.join(latest_df, "request_key").drop("request_key")


def _iter_request_batches(requests: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Yield batches of about ``size`` requests, stored sorted so each scans only its own rows."""
    if size is None:
        yield requests
    elif num_batches := math.ceil(requests.count() / size):
        batched_df = requests.withColumn(
            "wave", F.pmod(F.xxhash64("request_key"), num_batches)
        )
        stored_df = materialize_as_table(batched_df.orderBy("wave"))
        yield from (
            stored_df.where(F.col("wave") == batch_id)
            for batch_id in range(num_batches)
        )
