"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate documents with the same shingle set, keeping one representative.
2. Use PartEnum signatures to group representatives into canopies that cover every similar pair.
3. Split each canopy into blocks of bounded size, and verify one or two blocks at a time.

Shingles are compared by 64-bit hashes. Texts with no words and rows with a null id never match.
Duplicate rows get the same result. Each shingle set is identified by its smallest document id, so
different texts that share an id count as one document wherever that id is their representative.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.arrays import Ragged
from funnelhouse.llm.partenum import PartEnum
from funnelhouse.llm.signature_buckets import assign_canopies, find_shared_signatures
from funnelhouse.llm.survivors import row_key, filter_by_verdicts
from funnelhouse.llm.tasks import annotate, select_id_and_text
from funnelhouse.operators.components import connected_components
from funnelhouse.session import materialize_lookup, materialize_as_table

BLOCK_SHINGLES = 400_000
# Fixed overhead per set, in shingles, which bounds the number of tiny sets in a block.
SET_OVERHEAD = 500

SET_SCHEMA = "n_shingles long, digest binary, n_signatures long, guaranteed array<long>"
EDGE_SCHEMA = "one long, other long"
PAIR_SCHEMA = "left_id long, right_id long, intersection_size long, union_size long"


class JaccardJoin:
    """Finds near-duplicate documents in a table. Canopies are built eagerly and reused."""

    def __init__(
        self,
        docs: DataFrame,
        scheme: PartEnum = PartEnum(),
        block_shingles: int = BLOCK_SHINGLES,
    ):
        self._docs = docs
        self._scheme = scheme
        self._block_shingles = block_shingles

        texts = select_id_and_text(docs).withColumn("row_key", row_key())
        annotated = annotate(texts, partial(_compute_set_summaries, scheme), SET_SCHEMA)
        summaries = materialize_as_table(annotated.drop("text"))
        distinct_sets = materialize_as_table(
            summaries.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "guaranteed")
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        )
        duplicate_sets = distinct_sets.where("doc_id < last").selectExpr(
            "digest", "doc_id AS first"
        )
        representative = F.when(F.isnotnull("doc_id"), F.coalesce("first", "doc_id"))
        self._rows = summaries.join(duplicate_sets, "digest", "left").withColumn(
            "representative", representative
        )

        duplicate_keys = materialize_lookup(
            self._rows.where("doc_id > representative").select("row_key")
        )
        texts_with_id = texts.where("doc_id IS NOT NULL")
        texts = texts_with_id.join(duplicate_keys, "row_key", "left_anti").drop(
            "row_key"
        )
        signature_count = summaries.agg(F.sum("n_signatures")).first()[0] or 0
        shared_signatures = materialize_as_table(
            find_shared_signatures(texts, scheme, signature_count)
        )
        self._members = materialize_as_table(
            assign_canopies(shared_signatures, distinct_sets)
        )
        member_ids = materialize_lookup(self._members.select("doc_id"))
        self._member_texts = materialize_as_table(
            texts.join(member_ids, "doc_id", "left_semi").distinct()
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

        ``component_id`` is the smallest id in the connected component, or null if the id is null.
        Already connected pairs are skipped, so a large cluster of near-duplicates takes linear time.
        """
        return self._classified().select("doc_id", "n_shingles", "component_id")

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows whose id is either the smallest in its component or null."""
        should_keep = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return filter_by_verdicts(
            self._docs, self._classified().withColumn("kept", should_keep)
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative`` (smallest id with the same set)."""
        return self._rows.select("doc_id", "representative")

    def pairs(self) -> DataFrame:
        """Return every similar pair of representatives, with its intersection and union sizes."""
        members = self._members.withColumn("settled", F.lit(False))
        return self._verify(
            self._all_tiles(members), _build_similar_pairs, PAIR_SCHEMA
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other similar documents."""
        members = self.membership()
        doc_counts = materialize_as_table(
            members.distinct().groupBy("representative").count()
        )
        symmetric_pairs_expr = "stack(2, left_id, right_id, right_id, left_id) AS (representative, partner)"
        match_counts = (
            self.pairs()
            .selectExpr(symmetric_pairs_expr)
            .join(doc_counts.toDF("partner", "count"), "partner")
        )
        totals = materialize_as_table(
            doc_counts.unionByName(match_counts.drop("partner"))
            .groupBy("representative")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        with_counts = members.join(totals, "representative", "left")
        return with_counts.select(
            "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
        )

    def _classified(self) -> DataFrame:
        layout = materialize_as_table(self._layout())
        edges = self._verify(
            self._anchored_tiles(layout), _build_spanning_edges, EDGE_SCHEMA
        )
        components = _find_connected_components(edges)
        if not layout.where("blocks > 1").isEmpty():
            unresolved = materialize_as_table(
                self._undecided_members(layout, components)
            )
            if not unresolved.isEmpty():
                edges = self._verify(
                    self._all_tiles(unresolved), _build_spanning_edges, EDGE_SCHEMA
                )
                components = _find_connected_components(edges.union(components))
        return self._rows.join(
            components.toDF("representative", "class_id"), "representative", "left"
        ).withColumn("component_id", F.coalesce("class_id", "representative"))

    def _blocks_for(self, member_filter: Column) -> Column:
        """Return an aggregate for the number of blocks needed by the matching canopy members."""
        weight = F.sum(
            F.when(member_filter, F.col("n_shingles") + SET_OVERHEAD).otherwise(0)
        )
        return F.least(F.ceil(weight / self._block_shingles), F.count_if(member_filter))

    def _layout(self) -> DataFrame:
        """Return each canopy's number of ``blocks`` and its ``anchor`` (most central member)."""
        return (
            self._members.groupBy("canopy")
            .agg(
                F.count("*").alias("size"),
                self._blocks_for(F.lit(True)).alias("blocks"),
                F.min(F.struct(-F.col("signatures"), "doc_id"))["doc_id"].alias(
                    "anchor"
                ),
            )
            .where("size > 1")
        )

    def _anchored_tiles(self, layout: DataFrame) -> DataFrame:
        """Build one tile per block, replicating the canopy's anchor to connect the blocks."""
        block_ids = F.when(
            F.col("doc_id") == F.col("anchor"),
            F.sequence(F.lit(0), F.col("blocks") - 1),
        ).otherwise(F.array(_assign_block("blocks")))
        return self._members.join(layout, "canopy").select(
            "doc_id", "canopy", F.explode(block_ids).alias("tile")
        )

    def _undecided_members(self, layout: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of multi-block canopies that still contain multiple components.

        Members of a canopy's largest component are flagged as ``settled`` and do not need to be
        compared with each other.
        """
        members = (
            self._members.join(layout.where("blocks > 1"), "canopy", "left_semi")
            .join(components, "doc_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id"))
        )
        largest_components = materialize_as_table(
            members.groupBy("canopy", "class_id")
            .count()
            .groupBy("canopy")
            .agg(
                F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
                F.count("*").alias("classes"),
            )
            .where("classes > 1")
        )
        is_settled = (F.col("class_id") == F.col("largest")).alias("settled")
        return members.join(largest_components, "canopy").select(
            "canopy", "doc_id", "n_shingles", is_settled
        )

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile for every pair of blocks in a canopy, unless both are ``settled``."""
        is_settled = F.col("settled")
        layout = materialize_as_table(
            members.groupBy("canopy").agg(
                self._blocks_for(~is_settled).alias("open"),
                self._blocks_for(is_settled).alias("closed"),
            )
        )
        block_id = F.when(is_settled, F.col("open") + _assign_block("closed"))
        block_id = block_id.otherwise(_assign_block("open"))
        n_paired_blocks = F.col("open") + F.when(is_settled, 0).otherwise(
            F.col("closed")
        )
        return (
            members.join(layout, "canopy")
            .withColumn("own", block_id)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
            .select(
                "doc_id",
                "canopy",
                F.sort_array(F.array("own", "partner")).alias("tile"),
            )
        )

    def _verify(
        self, tiles: DataFrame, build_output: Callable, output_schema: str
    ) -> DataFrame:
        """Compute exact similarity within each tile and convert it to rows via ``build_output``."""
        scheme = self._scheme

        def verify_tile(tile: pa.Table) -> pa.Table:
            sets = scheme.shingle_sets(tile["text"].combine_chunks())
            return build_output(
                tile["doc_id"].to_numpy(), sets.sizes, *scheme.verify(sets)
            )

        texts = tiles.join(self._member_texts, "doc_id")
        return texts.groupBy("canopy", "tile").applyInArrow(verify_tile, output_schema)


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(
        F.xxhash64("doc_id", "canopy"), F.greatest(block_count_column, F.lit(1))
    )


def _compute_set_summaries(scheme: PartEnum, texts: pa.Array) -> list[pa.Array]:
    sets = scheme.shingle_sets(texts)
    sizes = sets.sizes
    guaranteed = np.column_stack(
        [scheme.guaranteed_signatures(sizes, parity) for parity in (0, 1)]
    )
    return [
        pa.array(sizes),
        pa.array(map(xxhash.xxh3_128_digest, sets.rows()), pa.binary()),
        pa.array(scheme.signature_counts(sizes)),
        Ragged.of_sizes(guaranteed.ravel(), np.full(len(sizes), 2)).to_arrow(),
    ]


def _build_similar_pairs(doc_ids, sizes, similar, overlaps) -> pa.Table:
    left, right = np.nonzero(similar & np.less.outer(doc_ids, doc_ids))
    return pa.table(
        {
            "left_id": doc_ids[left],
            "right_id": doc_ids[right],
            "intersection_size": overlaps[left, right],
            "union_size": sizes[left] + sizes[right] - overlaps[left, right],
        }
    )


def _build_spanning_edges(doc_ids, sizes, similar, overlaps) -> pa.Table:
    """Return at most one edge per set, preserving the similarity graph's connected components."""
    root = np.arange(len(doc_ids))
    unvisited = similar.any(axis=1)
    for seed in np.flatnonzero(unvisited):
        frontier = [seed] if unvisited[seed] else []
        while len(frontier):
            root[frontier], unvisited[frontier] = seed, False
            frontier = np.flatnonzero(similar[frontier].any(axis=0) & unvisited)
    is_non_root = doc_ids[root] != doc_ids
    return pa.table({"one": doc_ids[root][is_non_root], "other": doc_ids[is_non_root]})


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in ``edges`` with the smallest id in its component as ``class_id``."""
    string_edges = materialize_as_table(
        edges.selectExpr("string(one) AS one", "string(other) AS other")
    )
    labels = connected_components(string_edges).selectExpr(
        "bigint(node) AS doc_id", "component"
    )
    min_ids = materialize_as_table(
        labels.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    )
    return labels.join(min_ids, "component").select("doc_id", "class_id")
