"""Connected components of the student-payer graph.

Vertices are positive user ids (students and payers); each record with both ids
positive adds an undirected edge. Components are found with the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014): every round is a few aggregations and joins over the edge
list, the number of rounds grows with the log of the graph size, and at the end each
component is a star around its smallest vertex. No vertex's neighbours are ever
collected: a hub vertex (one sponsor paying for many students) is handled by
partial aggregation (min per vertex) and the skew-aware join. Each round's edges are
checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.session import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, self edges and repeats dropped."""
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _beside(minima: DataFrame) -> DataFrame:
    """Minima dealt by whole rows: the join with them then shuffles both sides itself, and Spark can split a hub's edges over tasks.

    Taken straight from their aggregate, they would tie the join to its partitions.
    """
    return minima.repartition("u", "_m")


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's closed neighbourhood."""
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = sym.groupBy("u").agg(F.min("v").alias("_m")).select(
        "u", F.least(F.col("u"), F.col("_m")).alias("_m"))
    out = sym.join(_beside(m), "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("_m").alias("v"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    m = e.groupBy("u").agg(F.min("v").alias("_m"))
    leaves = e.join(_beside(m), "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    centre = m.select(F.col("u"), F.col("_m").alias("v"))
    return _canonical(leaves.unionByName(centre))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes, which changes whenever the edges do."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component_id): the smallest vertex id of the vertex's component.

    ``vertices`` has one column ``vertex``; ``edges`` has columns ``u`` and ``v``.
    """
    checkpoint_root(edges.sparkSession)
    e = _canonical(edges).checkpoint()
    before = _state(e)
    while before[0]:
        e = _small_star(_large_star(e)).checkpoint()
        after = _state(e)
        if after == before:
            break
        before = after
    # in a star, each non-centre vertex has one edge to its centre
    centre = e.groupBy("u").agg(F.min("v").alias("component_id"))
    return (
        vertices.join(centre, vertices["vertex"] == centre["u"], "left")
        .select("vertex", F.coalesce(F.col("component_id"), F.col("vertex")).alias("component_id"))
    )


def payer_student_components(records: DataFrame) -> DataFrame:
    """One row per positive user id: its component and the component's size."""
    ids = records.select("user_id", "payment_user_id")
    pos_u = F.col("user_id") > 0
    pos_p = F.col("payment_user_id") > 0
    vertices = (
        ids.where(pos_u).select(F.col("user_id").alias("vertex"))
        .unionByName(ids.where(pos_p).select(F.col("payment_user_id").alias("vertex")))
        .distinct()
    )
    edges = ids.where(pos_u & pos_p).select(F.col("user_id").alias("u"), F.col("payment_user_id").alias("v"))
    comp = connected_components(vertices, edges).checkpoint()
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select(
        F.col("vertex").cast("bigint").alias("user_id"),
        F.col("component_id").cast("bigint").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"),
    )
