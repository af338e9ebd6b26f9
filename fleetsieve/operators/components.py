"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least

from fleetsieve.operators.arrow_chunks import iter_chunks
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.session import register_module_by_value
from fleetsieve.workspace import stage, stage_with_metrics

register_module_by_value(__name__)


def connected_components(links: DataFrame, chunk_rows: int = 500_000) -> DataFrame:
    """Label each `node` in the edge list (`node`, `other`) with its `component`'s minimum node.

    Each iteration redirects edges to smaller nodes until every component is a star. The iteration
    count is logarithmic in the path length. Each iteration ends by contracting components locally
    within chunks of `chunk_rows` edges, which eliminates most iterations. Partitions are coalesced
    to fill the chunks regardless of the shuffle partition count, since fuller chunks contract more.
    """
    links = links.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_chunk, iter_chunks(batches, chunk_rows))

    while True:
        links, metrics = stage_with_metrics(
            links.distinct(), "links", count("*").alias("size")
        )
        coalesced = links.coalesce(1 + metrics["size"] // chunk_rows)
        links = stage(coalesced.mapInArrow(contract_partition, links.schema), "links")
        if _is_star_forest(links):
            roots = links.selectExpr("other AS node", "other")
            return links.union(roots).distinct().withColumnRenamed("other", "component")
        links = _run_star_steps(links)


def _run_star_steps(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. Edges always point to the smaller node."""
    bidirectional = links.union(links.select("other", "node"))
    node_sample = KeySample.draw(bidirectional, ["node"])

    def join_min_neighbour(df: DataFrame, neighbours: DataFrame) -> DataFrame:
        min_neighbours = neighbours.groupBy("node").agg(
            least("node", F.min("other")).alias("least")
        )
        return salted_lookup_join(df, min_neighbours, node_sample)

    large_star = join_min_neighbour(bidirectional.filter("other > node"), bidirectional)
    large_star = stage(
        large_star.selectExpr("other AS node", "least AS other").distinct(), "links"
    )
    return join_min_neighbour(large_star, large_star).selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every non-root node points to one root and roots have no outgoing edges."""
    pointers = links.union(links.select("other", "other"))
    ambiguous = pointers.groupBy("node").agg(
        expr("min(other) != max(other) AS ambiguous")
    )
    return ambiguous.filter("ambiguous").isEmpty()


def _contract_chunk(links: pa.Table) -> pa.RecordBatch:
    """Point each node at the smallest node reachable within the chunk, preserving connectivity."""
    endpoints = pa.chunked_array([*links["node"].chunks, *links["other"].chunks])
    nodes = pc.unique(endpoints).sort()
    edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "other": nodes.take(root[non_roots])}
    )
