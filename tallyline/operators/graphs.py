"""Iterative graph algorithms on edge lists with the columns ``src`` and ``dst``.

Each iteration is materialized to the checkpoint directory, so plans stay short and a lost executor
costs at most one iteration. Skew from high-degree nodes is handled by partial aggregation and
salted joins.
"""

from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import (
    HOT_KEY_ROWS,
    SALT_COLUMN,
    HotKeys,
    salted_lookup_join,
)
from tallyline.plans.lineage import (
    Workspace,
    checkpoint_dataframe,
    materialize_to_parquet,
)
from tallyline.plans.parallelism import kept_by

_ITERATIONS_PER_ORDER = 3


def connected_components(edges: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return each ``node`` with its component's size and smallest node ID (``component_id``).

    Edges are treated as undirected. An edge with one null endpoint only adds the other as a node.
    """
    roots = find_component_roots(edges, hot_rows)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return salted_lookup_join(roots, components, "root", hot_rows=hot_rows).drop("root")


def find_component_roots(edges: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Map each ``node`` to a ``root``, the representative node of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its
    first neighbour under some ordering until no edges remain. A random ordering shrinks any graph
    by a constant fraction, so even a long chain needs only a logarithmic number of iterations,
    each cheaper than the last.
    """
    with Workspace() as edge_workspace, Workspace() as mapping_workspace:
        remaining_edges = edge_workspace.stage(_to_undirected_edges(edges).dropna())
        levels = []
        while (edge_count := remaining_edges.count()) or not levels:
            assignments = mapping_workspace.stage(
                _choose_representatives(
                    remaining_edges, len(levels) // _ITERATIONS_PER_ORDER
                )
            )
            degrees, representatives = assignments.select(
                "node", "degree"
            ), assignments.select("node", "home")
            hot_keys = (
                HotKeys.of_sizes(degrees, hot_rows)
                if edge_count >= hot_rows
                else HotKeys("node")
            )
            levels.append((representatives, hot_keys))
            remaining_edges = edge_workspace.advance(
                _contract_edges(remaining_edges, representatives, hot_keys)
            )

        # Only high-degree nodes can represent many nodes, so the backward pass reuses each level's hot keys.
        roots = levels.pop()[0].toDF("node", "root")
        for representatives, hot_keys in reversed(levels):
            joined = replace(hot_keys, key="home").join(
                representatives, roots.toDF("home", "root"), "left"
            )
            roots = joined.select("node", F.coalesce("root", "home").alias("root"))
        return materialize_to_parquet(roots, "components")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    min_node = F.least("src", "dst")
    max_node = F.greatest("src", "dst")
    return edges.select(min_node.alias("src"), max_node.alias("dst")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree and representative (``home``).

    The representative is whichever of the node and its neighbours sorts first. Seed 0 sorts by ID,
    which contracts stars and cliques immediately; other seeds give a pseudorandom ordering.
    """

    def sort_key(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column) if seed else F.col(column)

    both_directions = F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("node"), F.col("src").alias("other")),
    )
    min_neighbour = F.min_by("other", sort_key("other")).alias("other")
    node_stats = edges.select(F.inline(both_directions)).groupBy("node")
    node_stats = node_stats.agg(min_neighbour, F.count("*").alias("degree"))
    representative = F.when(
        sort_key("other") < sort_key("node"), F.col("other")
    ).otherwise(F.col("node"))
    return node_stats.select("node", "degree", representative.alias("home"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for endpoint in ("src", "dst"):
        edges = hot_keys.join(
            edges.withColumnRenamed(endpoint, "node"), representatives
        )
        edges = edges.drop("node").withColumnRenamed("home", endpoint)
    return _to_undirected_edges(edges.filter(F.col("src") != F.col("dst")))


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by how often they occur.

    Scores start uniform and sum to 1. Each iteration propagates a ``damping`` fraction along the
    edges and teleports the rest uniformly, including the mass of dangling nodes. Teleported mass
    always propagates the same way, so one unit per node is tracked step by step, and a score is
    the sum over the steps, each weighted by the teleport mass from that many iterations earlier.
    Edges are partitioned once; a step shuffles only one value per node and partial sums.
    """
    with Workspace() as workspace:
        weighted_edges = workspace.stage(
            edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
        )
        nodes = weighted_edges.select(
            F.explode(F.array("src", "dst")).alias("src")
        ).distinct()
        steps = [checkpoint_dataframe(nodes.withColumn("amount", F.lit(1.0)))]

        hot_keys = HotKeys.measure(weighted_edges, "src", hot_rows)
        out_weights = weighted_edges.groupBy("src").agg(
            F.sum("weight").alias("outgoing")
        )
        transition_weight = (damping * F.col("weight") / F.col("outgoing")).alias(
            "share"
        )
        transitions = workspace.advance(
            hot_keys.join(weighted_edges, out_weights).select(
                "src", "dst", transition_weight
            )
        )
        cached_edges = workspace.enter_context(
            kept_by(hot_keys.scatter(transitions), "src", SALT_COLUMN)
        )
        for _ in range(iterations):
            contributions = cached_edges.join(
                hot_keys.replicate(steps[-1]), ["src", SALT_COLUMN]
            ).groupBy("dst")
            incoming_mass = contributions.agg(F.sum(F.col("amount") * F.col("share")))
            steps.append(checkpoint_dataframe(incoming_mass.toDF("src", "amount")))

    all_steps = reduce(
        DataFrame.union,
        (step.withColumn("age", F.lit(age)) for age, step in enumerate(steps)),
    )
    teleport_masses = _compute_teleport_masses(
        dict(all_steps.groupBy("age").sum("amount").collect()), iterations
    )
    score = F.sum(F.col("amount") * F.get(F.lit(teleport_masses), "age")).alias("score")
    return all_steps.groupBy(F.col("src").alias("node")).agg(score)


def _compute_teleport_masses(
    mass_by_age: dict[int, float], iterations: int
) -> list[float]:
    """Return the per-node teleport mass that makes scores sum to 1 in each iteration, latest first.

    ``mass_by_age`` maps a step count to the total mass remaining from an initial unit per node.
    """
    teleport_masses = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * mass_by_age.get(age, 0)
            for age, mass in enumerate(teleport_masses, start=1)
        )
        teleport_masses.insert(0, (1 - propagated_mass) / mass_by_age.get(0, 1))
    return teleport_masses


def compute_shortest_depths(
    edges: DataFrame, seeds: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Search breadth-first from ``seeds`` for each reachable ``node`` and its minimum ``depth``."""
    frontier = checkpoint_dataframe(
        seeds.select("node").distinct().withColumn("depth", F.lit(0))
    )
    levels = [frontier]
    hot_keys = HotKeys.measure(edges, "src", hot_rows)
    with kept_by(hot_keys.scatter(edges), "src", SALT_COLUMN) as cached_edges:
        for depth in count(1):
            visited = reduce(DataFrame.union, levels)
            if frontier.isEmpty():
                return visited
            salted_frontier = hot_keys.replicate(
                frontier.select(F.col("node").alias("src"))
            )
            neighbours = (
                cached_edges.join(salted_frontier, ["src", SALT_COLUMN], "left_semi")
                .select("dst")
                .toDF("node")
            )
            unvisited = neighbours.distinct().join(visited, "node", "left_anti")
            frontier = checkpoint_dataframe(unvisited.withColumn("depth", F.lit(depth)))
            levels.append(frontier)
