"""Connected components by iterative graph contraction."""

import math

import numpy
import pandas
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.session import materialize_as_table


def connected_components(edges: DataFrame, block_size: int = 500_000) -> DataFrame:
    """Label each ``node`` with a representative node of its connected ``component``.

    Each iteration splits the edges into arbitrary blocks of about ``block_size``, so high-degree
    nodes do not cause skew. Every node is merged into the lowest-ranked node reachable within any
    block, and the edges between merged groups form the next, smaller graph. Ranks are hashes
    reseeded on each iteration, so even a path graph shrinks by a constant factor each time and
    the number of iterations is logarithmic.

    ``edges`` has the string columns ``one`` and ``other``. It is read several times, so it should
    be stored or materialized.
    """
    mappings = []
    while edge_count := edges.count():
        blocks = edges.coalesce(math.ceil(edge_count / block_size))
        mapping = materialize_as_table(
            _merge_within_blocks(blocks, block_size, seed=len(mappings))
        )
        mappings.append(mapping)
        if edge_count <= block_size:
            break
        edges = materialize_as_table(
            edges.join(mapping.toDF("one", "first"), "one")
            .join(mapping.toDF("other", "second"), "other")
            .where("first <> second")
            .selectExpr(
                "least(first, second) AS one", "greatest(first, second) AS other"
            )
            .distinct()
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _merge_within_blocks(edges: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single block of edges.

    The helper functions are nested so that they are pickled by value for the executors.
    """

    def label_block(block):
        endpoint_codes, nodes = pandas.factorize(
            pandas.concat([block["one"], block["other"]])
        )
        ranks = numpy.empty(len(nodes), numpy.int64)
        ranks[endpoint_codes] = numpy.concatenate(
            [block["one_rank"], block["other_rank"]]
        )
        rank_order = numpy.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        src, dst = numpy.argsort(rank_order)[endpoint_codes].reshape(2, -1)
        # Union-find: link each root to its lowest-ranked adjacent root, then compress the paths.
        root = numpy.arange(len(nodes))
        while (root[src] != root[dst]).any():
            low, high = numpy.sort([root[src], root[dst]], axis=0)
            numpy.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        return pandas.DataFrame(
            {"node": nodes, "rank": ranks[root], "component": nodes[root]}
        )

    def label_partition(batches):
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_size:
                yield label_block(pandas.concat(block))
                block = []
        if block:
            yield label_block(pandas.concat(block))

    rank_exprs = [
        f"xxhash64({endpoint}, {seed}) AS {endpoint}_rank"
        for endpoint in ("one", "other")
    ]
    return (
        edges.selectExpr("*", *rank_exprs)
        .mapInPandas(label_partition, "node string, rank long, component string")
        .groupBy("node")
        .agg(F.expr("min(struct(rank, component)).component AS component"))
    )
