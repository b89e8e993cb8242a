from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from random import Random
from threading import Event

import pytest
from pyspark.sql import functions as F

from fleetvitals.operators.components import connected_components
from fleetvitals.operators.evaluation import meanwhile
from fleetvitals.operators.graph import Graph, find_nearest_goal, page_rank
from fleetvitals.operators.joins import fan_out_join
from fleetvitals.operators.ordering import running_totals, top_n_per_group
from fleetvitals.operators.similarity import find_candidate_pairs, similar_sets
from fleetvitals.operators.slicing import slice_by_position, slice_by_range
from fleetvitals.sql_definitions import definition
from fleetvitals.topology.queries import dependency_rank
from tests import brute_force
from tests.comparison import assert_rows, run_sql


def test_running_totals_span_slices_of_hot_key(spark, everything_is_hot):
    names = sorted(
        {
            "".join(Random(seed).choices("aZü\N{FULLWIDTH TILDE}\N{FLOPPY DISK}", k=5))
            for seed in range(300)
        }
    )
    amounts = [i % 5 - 2 for i in range(len(names))]
    df = spark.createDataFrame(
        [("hot", *row) for row in zip(names, amounts, strict=True)]
        + [("cold", "a", 9)],
        "key string, name string, amount long",
    )
    sliced_df, slice_id = slice_by_range(df, ["key"], "name")
    assert sliced_df.groupBy(slice_id).count().agg(F.max("count")).first()[0] < 20

    totals_df = running_totals(
        sliced_df,
        ["key"],
        ["name"],
        slice_id,
        {"so_far": F.col("amount")},
        {"size": F.lit(1)},
    )
    expected = [
        ("hot", name, total, len(names))
        for name, total in zip(names, accumulate(amounts), strict=True)
    ]
    assert_rows(
        totals_df.select("key", "name", "so_far", "size"),
        [*expected, ("cold", "a", 9, 1)],
    )


def test_slice_by_position_splits_every_group_with_many_hot_keys(
    spark, everything_is_hot
):
    df = spark.range(30_000).selectExpr("id % 1500 AS key", "id div 1500 AS position")
    slice_id = slice_by_position(df, ["key"], F.col("position"))
    assert df.groupBy("key", slice_id).count().agg(F.max("count")).first()[0] == 7


def test_top_n_rejects_limit_too_large_for_pushdown(spark):
    with pytest.raises(ValueError, match="running_totals"):
        top_n_per_group(spark.range(1), ["id"], ["id"], 5000, "rank")


def test_salted_join_matches_inner_join(spark, everything_is_hot):
    left_df = spark.range(40).selectExpr("least(id, 3) AS key", "id AS row")
    right_df = spark.range(1, 9).selectExpr("least(id, 3) AS key", "id AS use")
    assert_rows(
        fan_out_join(left_df, right_df, ["key"], ["row"]),
        left_df.join(right_df, "key").collect(),
    )


def test_background_step_runs_concurrently_and_propagates_exceptions(spark):
    entered = Event()
    with meanwhile(spark, lambda: entered.wait(timeout=30)) as future:
        entered.set()
    assert future.done() and future.result()
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass


def test_connected_components_on_long_chains_and_hubs(spark, as_if_large):
    nodes = Random(2).sample(range(-500, 500), 500)
    edges = [
        *pairwise(nodes[:300]),
        *((900, node) for node in nodes[300:450]),
        *pairwise(nodes[450:]),
        (7000, 7000),
    ]
    result_df = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert_rows(result_df, brute_force.components(edges))


def test_graph_with_hot_keys_matches_reference_without_materializing_all_edges(
    spark, everything_is_hot
):
    rng = Random(4)
    sources = [(node, "everyone") for node in range(20)] + [
        (rng.randrange(40), f"k{rng.randrange(15)}") for _ in range(35)
    ]
    targets = [(node, "everyone") for node in range(15, 35)] + [
        (rng.randrange(40), f"k{rng.randrange(15)}") for _ in range(20)
    ]
    sources += [(node + 1, f"chain{node}") for node in range(40, 52)]
    targets += [(node, f"chain{node}") for node in range(40, 52)]
    edges = {
        (src, dst)
        for src, src_key in sources
        for dst, dst_key in targets
        if src_key == dst_key and src != dst
    }

    graph = Graph.through_keys(
        spark.createDataFrame(sources, "source long, key string"),
        spark.createDataFrame(targets, "target long, key string"),
    )
    assert graph.edges.count() < len(edges) / 10
    goals = [17, 33, 40]
    result_df = find_nearest_goal(graph, spark.createDataFrame(zip(goals), "node long"))
    assert_rows(result_df, brute_force.find_nearest_targets(edges, goals))
    assert_rows(
        page_rank(graph, spark.range(55).toDF("node"), 7, 0.85),
        brute_force.compute_page_ranks(edges, range(55), 7),
    )


def test_dependency_rank_matches_reference_on_sample_fleet(spark, sample_fleet):
    _, edges = run_sql(definition("dependencies"), sample_fleet)
    _, nodes = run_sql("SELECT DISTINCT workbook_id FROM sheet_rows", sample_fleet)
    assert_rows(
        dependency_rank(spark, sample_fleet),
        brute_force.compute_page_ranks(edges, [node for (node,) in nodes], 20),
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1, 5)])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = Random(6)
    words = [f"w{i}" for i in range(150)]
    sets = set()
    for size in [1, 2, 3, 4, 5, 8, 12, 20, 36, 40, 44, 50, 100] * 2:
        base = rng.sample(words, size)
        for _ in range(10):
            max_changes = size // 6 + 1
            sets.add(
                frozenset(
                    base[rng.randint(0, max_changes) :]
                    + rng.sample(words, rng.randint(0, max_changes))
                )
            )
    sets.discard(frozenset())
    similarities = {
        frozenset((a, b)): Fraction(len(a & b), len(a | b))
        for a, b in combinations(sets, 2)
    }

    actual = similar_sets(
        spark.createDataFrame(zip(map(sorted, sets)), "words array<string>"), threshold
    ).collect()
    expected = {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }
    assert {
        frozenset((frozenset(a), frozenset(b))): similarity
        for a, b, similarity in actual
    } == expected
    assert len(actual) == len(expected) > 100


def test_large_sets_with_shared_vocabulary_yield_few_candidate_pairs(spark):
    rng = Random(7)
    words = [f"w{i}" for i in range(1000)]
    sets = [
        (sorted(rng.sample(words, 44) + [f"own{n}_{k}" for k in range(6)]), n)
        for n in range(4000)
    ]
    assert (
        find_candidate_pairs(
            spark.createDataFrame(sets, "words array<string>, id long"), Fraction(4, 5)
        ).count()
        < 4000
    )
