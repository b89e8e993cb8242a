"""Shortest paths and PageRank on a directed graph whose edges are derived from shared keys.

A has an edge to B if a source key of A is a target key of B. A hot key would produce a quadratic number
of edges, so sources with the same set of hot keys are grouped into a virtual node, called a *bundle*,
and their edges are routed through it. The graph is exact, and linear in size for any single hot key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import literal_array
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import materialize

# A key with more source nodes than this is treated as a hot key.
CROWDED_ABOVE = 8

_HOPS_PER_JOB = 4
_HOPS_BETWEEN_COMPACTIONS = 64
_RANK_STEPS_PER_JOB = 5


@dataclass(frozen=True)
class Graph:
    """A graph with no duplicate edges or self-loops: direct ``edges`` (source, target, weight) plus bundled edges.

    ``members`` (source, bundle, weight) and ``bundle_edges`` (bundle, target, weight) are None if there are
    no hot keys. A negative-weight edge cancels the self-loop that a bundle would create for a member.
    """

    edges: DataFrame
    members: DataFrame | None = None
    bundle_edges: DataFrame | None = None

    @classmethod
    def through_keys(cls, source_keys: DataFrame, target_keys: DataFrame) -> "Graph":
        """Build from materialized, deduplicated ``source_keys`` (source, key) and ``target_keys`` (target, key)."""
        hot_keys = (
            source_keys.groupBy("key").count().filter(F.col("count") > CROWDED_ABOVE)
        )
        unit_weight = F.lit(1).alias("weight")

        def build_edges(sources: DataFrame) -> DataFrame:
            joined = lookup(target_keys, sources, ["key"]).filter("source != target")
            return joined.select("source", "target", unit_weight).distinct()

        if hot_keys.isEmpty():
            return cls(materialize(build_edges(source_keys), "edges"))

        hot_source_keys = lookup(source_keys, hot_keys, ["key"], "left_semi")
        key_set_hash = F.concat_ws(
            ":", *(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "key"))) for seed in (1, 2))
        )
        members = materialize(
            hot_source_keys.groupBy("source").agg(
                key_set_hash.alias("bundle"), unit_weight
            ),
            "bundles",
        )
        bundle_keys = (
            hot_source_keys.join(members, "source").select("bundle", "key").distinct()
        )
        bundle_edges = materialize(
            bundle_keys.join(target_keys, "key")
            .select("bundle", "target", unit_weight)
            .distinct(),
            "bundle-edges",
        )
        direct_edges = build_edges(
            lookup(source_keys, hot_keys, ["key"], "left_anti")
        ).join(members.drop("weight"), "source", "left")
        unbundled_edges = direct_edges.join(
            bundle_edges, ["bundle", "target"], "left_anti"
        )
        candidate_loops = members.withColumns(
            {"target": F.col("source"), "weight": F.lit(-1)}
        )
        self_loops = candidate_loops.join(
            bundle_edges, ["bundle", "target"], "left_semi"
        )
        return cls(
            materialize(
                unbundled_edges.unionByName(self_loops).drop("bundle"), "edges"
            ),
            members,
            bundle_edges,
        )

    def sum_from_sources(self, values: DataFrame) -> DataFrame:
        """Return the weighted sum of ``values`` (node, value) over each node's predecessors."""
        return self._gather(values, "source", "target", "sum(value * weight)")

    def sum_from_targets(self, values: DataFrame) -> DataFrame:
        """Return the weighted sum of ``values`` over each node's successors."""
        return self._gather(values, "target", "source", "sum(value * weight)")

    def least_from_targets(self, values: DataFrame) -> DataFrame:
        """Return the minimum of ``values`` over each node's successors, possibly including the node itself."""
        return self._gather(values, "target", "source", "min(value)")

    def normalised(self, nodes: DataFrame, total: float) -> "Graph":
        """Return a graph in which each node's outgoing edge weights sum to ``total``."""
        out_degrees = (
            self.sum_from_targets(nodes.withColumn("value", F.lit(1)))
            .filter("value > 0")
            .toDF("source", "degree")
        )

        def scale_weights(edges: DataFrame) -> DataFrame:
            weight = F.col("weight") * total / F.col("degree")
            return materialize(
                lookup(edges, out_degrees, ["source"])
                .withColumn("weight", weight)
                .drop("degree"),
                "edges",
            )

        return Graph(
            scale_weights(self.edges),
            None if self.members is None else scale_weights(self.members),
            self.bundle_edges,
        )

    def _gather(
        self, values: DataFrame, sender: str, receiver: str, aggregate: str
    ) -> DataFrame:
        agg_expr = F.expr(f"{aggregate} AS value")
        messages = values.toDF(sender, "value")
        if self.members is None:
            return (
                lookup(messages, self.edges, [sender])
                .groupBy(receiver)
                .agg(agg_expr)
                .toDF("node", "value")
            )

        # Treat direct edges as bundles with no second hop, so that ``values`` is referenced only once.
        # Otherwise the query plan would double in size with each chained step.
        hop_edges = {"source": self.members, "target": self.bundle_edges}
        direct_edges = self.edges.selectExpr(
            sender, "weight", f"{receiver} AS arrived", f"string({receiver}) AS bundle"
        )
        return (
            lookup(
                messages,
                direct_edges.unionByName(hop_edges[sender], allowMissingColumns=True),
                [sender],
            )
            .groupBy("bundle", "arrived")
            .agg(agg_expr)
            .join(hop_edges[receiver], "bundle", "left")
            .selectExpr(
                f"coalesce(arrived, {receiver}) AS node",
                "value",
                "coalesce(weight, 1) AS weight",
            )
            .groupBy("node")
            .agg(agg_expr)
        )


def find_nearest_goal(graph: Graph, goals: DataFrame) -> DataFrame:
    """Return (node, hops, goal) for every node that is in ``goals`` or can reach one, with no depth limit.

    ``hops`` is the shortest path length and ``goal`` is the minimum goal ID at that distance.
    """
    visited = materialize(
        goals.distinct().select(
            "node", F.lit(0).alias("step"), F.col("node").alias("value")
        ),
        "reach",
    )
    frontier, depth = visited, 0
    while not frontier.isEmpty():
        walks = _propagate_steps(
            frontier.select("node", "value"),
            graph.least_from_targets,
            depth,
            _HOPS_PER_JOB,
        )
        shortest = (
            walks.groupBy("node")
            .agg(F.min(F.struct("step", "value")).alias("best"))
            .select("node", "best.*")
        )
        discovered = materialize(shortest.join(visited, "node", "left_anti"), "reach")
        visited = visited.union(discovered)
        depth = depth + _HOPS_PER_JOB
        if depth % _HOPS_BETWEEN_COMPACTIONS == 0:
            visited = materialize(visited, "reach")
        frontier = discovered.filter(F.col("step") == depth)
    return visited.select(
        "node", F.col("step").cast("long").alias("hops"), F.col("value").alias("goal")
    )


def page_rank(
    graph: Graph, nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (node, in_degree, score) after exactly ``iterations`` PageRank updates from uniform initial scores.

    Dangling nodes redistribute their score to all nodes, which normally needs a global sum per iteration.
    However, an update only propagates scores along edges and adds the same constant to every node, so
    the result is a weighted sum of an all-ones vector propagated for 0, 1, 2, ... steps. The steps run
    without any global aggregation, and the weights are derived from their totals afterwards.
    """
    nodes = materialize(nodes.distinct(), "nodes")
    propagate = graph.normalised(nodes, damping).sum_from_sources
    steps = [nodes.select("node", F.lit(0).alias("step"), F.lit(1.0).alias("value"))]
    for last_step in range(0, iterations, _RANK_STEPS_PER_JOB):
        latest = steps[-1].filter(F.col("step") == last_step).drop("step")
        steps.append(
            materialize(
                _propagate_steps(
                    latest,
                    propagate,
                    last_step,
                    min(_RANK_STEPS_PER_JOB, iterations - last_step),
                ),
                "rank",
            )
        )
    step_values = reduce(DataFrame.union, steps)

    step_totals = dict(step_values.groupBy("step").sum("value").collect())
    weight = literal_array(_compute_step_weights(step_totals, iterations), "double")[
        F.col("step")
    ]
    scores = step_values.groupBy("node").agg(
        F.sum(F.col("value") * weight).alias("score")
    )
    in_degrees = graph.sum_from_sources(nodes.withColumn("value", F.lit(1))).toDF(
        "node", "in_degree"
    )
    return (
        scores.join(in_degrees, "node", "left")
        .fillna({"in_degree": 0})
        .select("node", "in_degree", "score")
    )


def _compute_step_weights(
    step_totals: dict[int, float], iterations: int
) -> list[float]:
    """Return the constant each iteration adds to every node, latest first, given the total mass after each step.

    Scores always sum to 1, so each iteration adds back the mass lost from earlier contributions.
    """
    n_nodes, weights = step_totals.get(0, 1.0), []
    for _ in range(iterations + 1):
        remaining_mass = sum(
            weight * step_totals.get(step, 0.0)
            for step, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - remaining_mass) / n_nodes)
    return weights


def _propagate_steps(
    start: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    last_step: int,
    n_steps: int,
) -> DataFrame:
    """Apply ``step_fn`` ``n_steps`` times in a single query plan and return (node, step, value) for every step."""
    results = []
    for step in range(last_step + 1, last_step + n_steps + 1):
        start = step_fn(start)
        results.append(start.select("node", F.lit(step).alias("step"), "value"))
    return reduce(DataFrame.union, results)
