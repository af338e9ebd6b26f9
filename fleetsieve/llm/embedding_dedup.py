"""Near-duplicate detection by embedding cosine similarity, using sharded small-world graphs."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    unhex,
    when,
    xxhash64,
)

from fleetsieve.llm.frames import MOST_PARTITIONS, materialise
from fleetsieve.llm.groups import assign_component_ids
from fleetsieve.llm.shard_search import (
    SEARCH_RESULT_SCHEMA,
    SearchSettings,
    build_graph,
    link_shards,
)
from fleetsieve.operators.skew import KeySample, salted_lookup_join
from fleetsieve.session import get_schema_ddl, register_module_by_value

register_module_by_value(__name__)


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: SearchSettings = SearchSettings(),
    shard_bytes: int = 64 << 20,
    min_shards: int = 4,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows connected by cosine similarity >= `threshold`.

    Distinct vectors are hash-partitioned into shards, so dense clusters cause no skew. Each shard
    is indexed as a graph and queried with every vector, increasing the beam width until the recall
    audits pass. Edges are verified in double precision: a few may be missed, but there are no false
    positives. Tasks return counts and one edge per vector rather than all matching pairs. The cost
    is O(vectors * shards).

    Returns each row's `vec_id`, `n_links` (edges to other rows), `component_id` (the minimum ID in
    its connected component) and `kept` (whether `vec_id` equals `component_id`). Audited rows also
    have `audited_links`, the exact brute-force edge count, for measuring recall.

    Null, empty and zero vectors, and vectors with a null, infinite or NaN element, match nothing.
    Vectors of different dimensions never match. Duplicate rows match each other and share the same
    `kept` value. A row with a null `vec_id` can match but is never kept. Other columns are ignored.

    Args:
        shard_bytes: Target size of a shard's vectors and edges. A task needs about six times that.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), _valid_vector()
    )
    vectors = vectors.withColumn(
        "digest", unhex(sha2(col("vector").cast("string"), 256))
    )
    vectors = materialise(vectors, "vectors")
    valid_df = vectors.filter("digest IS NOT NULL")
    nodes = valid_df.groupBy("digest").agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    nodes = materialise(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    total_bytes = (
        nodes.agg(F.sum(8 * (size("vector") + settings.degree))).first()[0] or 0
    )
    num_shards = max(min_shards, 1 + total_bytes // shard_bytes)
    matches = _search_shard_pairs(
        _build_shard_graphs(nodes, num_shards, threshold, settings),
        num_shards,
        threshold,
        settings,
    )
    labels = materialise(_label_components(nodes.drop("vector"), matches), "labels")

    sample = KeySample.draw(valid_df, ["digest"])
    labelled_df = salted_lookup_join(
        valid_df.select("vec_id", "digest"), labels, sample
    ).drop("digest")
    invalid_df = vectors.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_canonical = coalesce(col("vec_id") == col("component_id"), lit(False)).alias(
        "kept"
    )
    return labelled_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "vec_id", "n_links", "component_id", is_canonical, "audited_links"
    )


def _valid_vector() -> Column:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite & exists(vector, lambda x: x != 0), vector).alias("vector")


def _build_shard_graphs(
    nodes: DataFrame, num_shards: int, threshold: float, settings: SearchSettings
) -> DataFrame:
    sharded = nodes.select(
        "node",
        "copies",
        "vector",
        size("vector").alias("length"),
        xxhash64("digest").alias("draw"),
        pmod(F.hash("digest"), num_shards).cast("int").alias("shard"),
    )
    schema = f"{get_schema_ddl(sharded)}, links array<int>, beam int"
    graphs = _apply_per_group(
        sharded, "shard", num_shards, partial(build_graph, threshold, settings), schema
    )
    return materialise(graphs, "graphs")


def _search_shard_pairs(
    graphs: DataFrame, num_shards: int, threshold: float, settings: SearchSettings
) -> DataFrame:
    """Search every unordered pair of shards, including each shard against itself."""
    replicas = graphs.withColumn("host", explode(sequence(lit(0), lit(num_shards - 1))))
    high = greatest("shard", "host").cast("bigint")
    low = least("shard", "host")
    replicas = replicas.withColumn("meeting", shiftright(high * (high + 1), 1) + low)
    search = partial(link_shards, threshold, settings)
    num_pairs = num_shards * (num_shards + 1) // 2
    schema = ", ".join(f"{name} bigint" for name in SEARCH_RESULT_SCHEMA.names)
    return materialise(
        _apply_per_group(replicas, "meeting", num_pairs, search, schema), "findings"
    )


def _apply_per_group(
    df: DataFrame, group_col: str, num_groups: int, func: partial, schema: str
) -> DataFrame:
    """Apply `func` to vectors grouped by `group_col` and dimension.

    Each value of `group_col` gets its own task, up to `MOST_PARTITIONS` tasks.
    """

    def apply(group: pa.Table) -> pa.Table:
        return func(group.drop_columns("task"))

    num_partitions = min(num_groups, MOST_PARTITIONS)
    with_task = df.withColumn("task", (col(group_col) % num_partitions).cast("int"))
    groups = with_task.repartitionById(num_partitions, "task").groupBy(
        "task", group_col, "length"
    )
    return groups.applyInArrow(apply, schema)


def _label_components(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    edge_counts = matches.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.sum("audited_links").alias("audited_links")
    )
    components = assign_component_ids(
        nodes.select("node", "first_id"), matches.select("node", "other")
    )
    return (
        nodes.join(edge_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "copies - 1 + audited_links AS audited_links",
            "coalesce(component_id, first_id) AS component_id",
        )
    )
