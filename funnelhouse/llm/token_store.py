"""Store token ids in Parquet list columns, laid out for data skipping and column pruning.

A store is a folder with two tables. ``tokens`` holds the documents in ascending id order. Token
offsets are relative to each shard, so all shards can be encoded and written in one pass.
``shards`` holds each shard's offset in the global token stream. It is written last and serves as
the completion marker.
"""

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from funnelhouse.llm.arrays import Ragged, WordCache, split_words
from funnelhouse.llm.tasks import (
    map_partitions,
    named,
    text_or_empty,
    slice_text_batches,
)
from funnelhouse.session import fits_broadcast

TOKEN_COLUMNS = "shard_start long, shard_stop long, token_ids array<int>"
WORDS_PER_CALL = 256

# Normalizers that never use context across ASCII whitespace or between a Latin letter and the
# punctuation after it, and pre-tokenizers that also split at both of these boundaries.
LOWERCASE = {"type": "Lowercase"}
WORDWISE_NORMALIZERS = [
    LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
LETTER_THEN_PUNCTUATION = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:;?@])"
PLAIN_WORD = re.compile("[a-z]+")
WORDWISE_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding, row group and page settings.

    ``dictionary`` encoding packs ids into as many bits as a row group's distinct tokens need.
    ``delta`` suits very large vocabularies. Page size sets the granularity of page index skipping.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("The encoding is 'dictionary' or 'delta'.")

    def writer_options(self) -> dict:
        return {
            # The v2 writer delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
            "compression": "zstd",
        }


class TextEncoder:
    """Wraps a ``tokenizers`` model, caching ids per word when words encode independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._lowercases = LOWERCASE in _get_normalizers(config)
        self._words = WordCache(self._encode_words) if _is_wordwise(config) else None

    def encode(self, texts: pa.Array) -> Ragged:
        if self._words:
            surface_forms, words = split_words(texts)
            vocabulary, word_parts = split_words(self._base_forms(surface_forms))
            return words.substitute(
                word_parts.substitute(self._words.token_ids(vocabulary))
            )
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.int32())))

    def _base_forms(self, surface_forms: pa.Array) -> pa.Array:
        """Normalize words so "Word," and "word." can share a cache entry, preserving their ids."""
        normalized = (
            pc.ascii_lower(surface_forms) if self._lowercases else surface_forms
        )
        normalized = pc.replace_substring_regex(
            normalized, LETTER_THEN_PUNCTUATION, r"\1 \2"
        )
        if not self._added_tokens:
            return normalized
        pattern = "|".join(map(re.escape, self._added_tokens))
        has_added_token = pc.match_substring_regex(
            surface_forms, pattern, ignore_case=True
        )
        return pc.if_else(has_added_token, surface_forms, normalized)

    def _encode_words(self, words: list[str]) -> Ragged:
        """Encode words, skipping preprocessing for a-z words since it leaves them unchanged."""
        ids, fallback_indices = [[] for _ in words], []
        tokenize = self._tokenizer.model.tokenize
        use_fast_path = not any(
            map(PLAIN_WORD.fullmatch, map(str.lower, self._added_tokens))
        )
        for index, word in enumerate(words):
            if use_fast_path and PLAIN_WORD.fullmatch(word):
                ids[index] = [token.id for token in tokenize(word)]
            else:
                fallback_indices.append(index)
        for batch_indices in batched(fallback_indices, WORDS_PER_CALL):
            batch = [words[index] for index in batch_indices]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for word_index, token_id in zip(encoded.word_ids, encoded.ids):
                ids[batch_indices[word_index]].append(token_id)
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.int32())))


def _get_normalizers(config: dict) -> list[dict]:
    normalizer = config["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in WORDWISE_NORMALIZERS for step in _get_normalizers(config))
        and first_step in WORDWISE_SPLITTERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in other_steps
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


class TokenStore:
    """A folder of tokenized documents on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tokens_path = f"{folder}/tokens"
        self.shards_path = f"{folder}/shards"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        metadata: tuple[str, ...] = (),
        layout: ParquetLayout = ParquetLayout(),
        shards: int | None = None,
    ) -> "TokenStore":
        """Encode every row, append ``eos_id`` and write the result. Fails if the store exists.

        Null or empty text encodes to just ``eos_id``. Null ids sort first, ties on id are broken
        by text hash, and duplicate rows are preserved. Columns listed in ``metadata`` are stored
        in a ``metadata`` struct, and other columns are dropped. Unless ``shards`` is given, the
        shard count follows the session's shuffle settings.
        """
        metadata_cols = (
            [F.struct(*map(named, metadata)).alias("metadata")] if metadata else []
        )
        df = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            *metadata_cols,
            text_or_empty().alias("text"),
        )
        # Sort before encoding, because the texts are smaller than their token ids.
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        df = df.repartitionByRange(*([shards] if shards else []), *sort_keys)
        df = df.sortWithinPartitions(*sort_keys).withColumn(
            "shard", F.spark_partition_id()
        )
        encoded = _encode_shards(
            df, Path(tokenizer_path).read_text(encoding="utf-8"), eos_id
        )
        encoded.write.options(**layout.writer_options()).parquet(self.tokens_path)

        shard_sizes = (
            self._tokens()
            .groupBy("shard")
            .agg(F.max("shard_stop").alias("shard_tokens"))
        )
        offset = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_sizes.withColumn("tokens_before", offset).write.parquet(self.shards_path)
        return self

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens``, ``token_ids`` and any ``metadata``.

        ``start`` is the document's offset in the global token stream. A filter on ``doc_id`` skips
        row groups and pages, and ``token_ids`` is pruned from queries that do not use it.
        """
        return self._placed(self._tokens())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``token_ids`` for the token range ``[start, stop)``."""
        offset = F.col("tokens_before")
        overlapping = self._shards().where(
            (offset < stop) & (offset + F.col("shard_tokens") > start)
        )
        position = F.struct("shard", "tokens_before")
        first, last = overlapping.agg(F.min(position), F.max(position)).first()
        predicate = F.lit(False)
        if first and start < stop:
            shard = F.col("shard")
            predicate = (
                shard.between(first.shard, last.shard)
                & (
                    (shard > first.shard)
                    | (F.col("shard_stop") > start - first.tokens_before)
                )
                & (
                    (shard < last.shard)
                    | (F.col("shard_start") < stop - last.tokens_before)
                )
            )
        low = F.greatest("start", F.lit(start))
        high = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        ids = F.slice(
            "token_ids",
            (low - F.col("start") + 1).cast("int"),
            (high - low).cast("int"),
        )
        return self._placed(self._tokens().where(predicate)).select(
            "doc_id", low.alias("start"), ids.alias("token_ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(self.tokens_path)

    def _shards(self) -> DataFrame:
        return self.spark.read.parquet(self.shards_path)

    def _placed(self, tokens: DataFrame) -> DataFrame:
        shards = self._shards()
        return tokens.join(
            F.broadcast(shards) if fits_broadcast(shards) else shards, "shard"
        ).select(
            "doc_id",
            (F.col("tokens_before") + F.col("shard_start")).alias("start"),
            (F.col("shard_stop") - F.col("shard_start")).alias("n_tokens"),
            "token_ids",
            *({"metadata"} & set(tokens.columns)),
        )


def _encode_shards(df: DataFrame, definition: str, eos_id: int) -> DataFrame:
    """Replace ``text`` with its token ids and their start and stop offsets in the partition."""
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(definition)

    def encode_shard(batches):
        encoder = _build_encoder(tokenizer_broadcast.value)
        token_offset = 0
        for batch in slice_text_batches(batches):
            ids = encoder.encode(batch["text"])
            ids = Ragged.of_sizes(
                np.insert(ids.values, ids.offsets[1:], eos_id), ids.sizes + 1
            )
            yield (
                batch.drop_columns("text")
                .append_column("shard_start", pa.array(token_offset + ids.offsets[:-1]))
                .append_column("shard_stop", pa.array(token_offset + ids.offsets[1:]))
                .append_column("token_ids", ids.to_arrow())
            )
            token_offset += len(ids.values)

    fields = df.drop("text").schema.fields + StructType.fromDDL(TOKEN_COLUMNS).fields
    return map_partitions(df, encode_shard, StructType(fields))
