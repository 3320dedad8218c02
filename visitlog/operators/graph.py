"""The who-visits-whom graph: connected circles and influence ranks.

Nodes are person keys, visitors and visitees alike (the blank visitee
``[, ]`` is not a person). Every visit with a non-blank visitee is an edge
from its visitor to its visitee; repeated visits add weight.

Both algorithms iterate joins and aggregations over DataFrames. Edges are
aggregated to one row per pair before the first iteration, so a host with a
third of all visits brings one row per distinct visitor, and every iteration
is checkpointed to the shared folder, which keeps lineage short and lets a
lost executor cost one iteration's re-read rather than a recompute of all.
The loop itself only reads one scalar per iteration (the convergence test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.operators.visits import visitee_key, visitor_key
from visitlog.runtime import materialize

BLANK_PERSON = "[, ]"


def visit_edges(visits: DataFrame) -> DataFrame:
    """Directed ``(src, dst, w)``: visits per visitor and non-blank visitee."""
    linked = visits.select(visitor_key().alias("src"), visitee_key().alias("dst")).where(
        F.col("dst") != F.lit(BLANK_PERSON)
    )
    return linked.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def visit_nodes(visits: DataFrame) -> DataFrame:
    """Distinct person keys: every visitor and every non-blank visitee."""
    people = visits.select(F.inline(F.array(F.struct(visitor_key().alias("node")), F.struct(visitee_key().alias("node")))))
    return people.where(F.col("node") != F.lit(BLANK_PERSON)).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """``(node, component)``: the smallest node key of each node's component.

    Labels start as the node itself; each round every node takes the
    smallest label among itself and its neighbours, then jumps to the label
    of its label, which halves chains and bounds the rounds by about the log
    of the component diameter. Labels only ever move to smaller keys of the
    same component, so the fixed point is the component minimum.
    """
    adjacency = materialize(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    for _ in range(max_iterations):
        offered = (
            adjacency.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        relaxed = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        hop = relaxed.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        jumped = materialize(
            relaxed.join(hop, "label", "left").select(
                "node", "old", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
            )
        )
        # The previous label rides along, so the test for change is a filter
        # over the checkpointed round, not another join.
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_iterations} rounds")
    return labels.withColumnRenamed("label", "component")


def visit_graph_components(visits: DataFrame) -> DataFrame:
    """``(person, component, size)`` for every person in the visit graph."""
    components = connected_components(visit_nodes(visits), visit_edges(visits))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(F.col("node").alias("person"), "component", "size")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_iterations: int = 300
) -> DataFrame:
    """``(node, rank)``: weighted PageRank with dangling mass spread evenly.

    Solves r(v) = (1-d)/N + d * sum_u r(u) w(u,v)/W(u) + d * D/N, where D is
    the rank held by nodes without outgoing weight; ranks sum to 1.

    The solution is linear in the single number D: r = a + D * b, where
    a = (1-d)/N + d * P'a and b = d/N + d * P'b leave the dangling term out.
    Both are iterated together, one join per round. Without the dangling
    feedback they settle in about as many rounds as the longest chain of
    visits, instead of the many rounds the redistributed mass needs. D then
    follows exactly from D = D(a) / (1 - D(b)). Rounds stop when no entry of a
    or b moved by more than ``tolerance`` times the smallest possible rank
    (1-d)/N. Each round reads one number back.
    """
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = materialize(
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    flagged = nodes.select("node").join(
        out_weight.select(F.col("src").alias("node"), F.lit(True).alias("sends")), "node", "left"
    ).select("node", F.coalesce("sends", F.lit(False)).alias("sends"))
    flagged = materialize(flagged)
    n = flagged.count()
    if n == 0:
        return flagged.select("node", F.lit(None).cast("double").alias("rank"))
    base, spread = (1.0 - damping) / n, damping / n
    parts = materialize(flagged.select("node", "sends", F.lit(base).alias("a"), F.lit(spread).alias("b")))
    for _ in range(max_iterations):
        received = (
            transitions.join(parts.select(F.col("node").alias("src"), "a", "b"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("a") * F.col("p")).alias("in_a"), F.sum(F.col("b") * F.col("p")).alias("in_b"))
        )
        updated = materialize(
            parts.join(received, "node", "left").select(
                "node",
                "sends",
                (F.lit(base) + F.lit(damping) * F.coalesce("in_a", F.lit(0.0))).alias("a"),
                (F.lit(spread) + F.lit(damping) * F.coalesce("in_b", F.lit(0.0))).alias("b"),
                F.col("a").alias("prev_a"),
                F.col("b").alias("prev_b"),
            )
        )
        moved = updated.agg(
            F.max(F.abs(F.col("a") - F.col("prev_a")) + F.abs(F.col("b") - F.col("prev_b")))
        ).first()[0]
        parts = updated.drop("prev_a", "prev_b")
        if (moved or 0.0) < tolerance * base:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_iterations} rounds")
    sums = parts.where(~F.col("sends")).agg(F.sum("a").alias("da"), F.sum("b").alias("db")).first()
    dangling = (sums["da"] or 0.0) / (1.0 - (sums["db"] or 0.0))
    return parts.select("node", (F.col("a") + F.lit(dangling) * F.col("b")).alias("rank"))


def visitee_influence_rank(visits: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(person, rank)``: PageRank of every person over visit-weighted links."""
    ranks = pagerank(visit_nodes(visits), visit_edges(visits), damping)
    return ranks.select(F.col("node").alias("person"), "rank")
