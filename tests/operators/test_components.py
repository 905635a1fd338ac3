import random
from collections import defaultdict

from pyspark.sql import functions as F

from martflow.operators.components import connected_components, link_members
from tests.helpers import (
    make_df,
    reference_connected_components,
    get_physical_plan,
    collect_sorted,
)


def group_by_component(labels_df):
    groups = defaultdict(list)
    for node, component in labels_df.collect():
        groups[component].append(node)
    assert all(
        component in nodes and len(nodes) == len(set(nodes))
        for component, nodes in groups.items()
    )
    return set(map(frozenset, groups.values()))


def test_finds_components_for_chains_stars_and_self_loops(spark):
    rng = random.Random(5)
    chain = rng.sample(range(10**6), 200)
    star = [(-1, -leaf) for leaf in range(2, 30)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (2**63 - 1, -(2**63)),
        (10**7, 10**7),
    ]
    assert group_by_component(
        connected_components(make_df(spark, "a long, b long", *edges))
    ) == reference_connected_components(edges)


def test_splitting_high_degree_node_preserves_its_component(spark, no_broadcast):
    edges = [(0, leaf) for leaf in range(1, 6000)] + [
        (-node, -node - 1) for node in range(1, 3000, 2)
    ]
    assert group_by_component(
        connected_components(make_df(spark, "a long, b long", *edges))
    ) == reference_connected_components(edges)


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a long, b long")).count() == 0


def test_link_members_builds_star_graph_per_group(spark):
    members_df = make_df(
        spark,
        "group string, id long",
        ("g", 3),
        ("g", 1),
        ("g", 2),
        ("alone", 9),
        ("alone", 9),
    )
    assert collect_sorted(link_members(members_df, ["group"], "id")) == [(1, 2), (1, 3)]


def test_duplicate_group_is_resolved_without_single_task_stage(spark):
    duplicates_df = spark.range(20_000).withColumn("group", F.lit("same"))
    labels_df = connected_components(link_members(duplicates_df, ["group"], "id"))
    assert "MapInArrow" not in get_physical_plan(labels_df)
    assert collect_sorted(labels_df.groupBy("component").count()) == [(0, 20_000)]
