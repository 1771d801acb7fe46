"""Test that the skew-handling operators match naive reference implementations."""

import random
from contextlib import ExitStack
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, sort_array

from routebook.operators.graphs import connected_components
from routebook.operators.ranks import rank_in_groups
from routebook.operators.sets import deduplicate_sets, find_similar_sets
from routebook.operators.skew import (
    TILE_ROWS,
    lookup,
    split_by_group_size,
    tiled_join,
    top_n_per_group,
)
from routebook.operators.walks import GroupWindow
from routebook.workspace import exists, scratch
from tests.compare import assert_same_rows


@pytest.mark.parametrize("hot", [False, True])
def test_group_window_matches_reference(spark, hot):
    rng = random.Random(1)
    groups = {
        "hot": [5, *[None] * 150, 7, *rng.choices([None, 1, -2], k=150), *[None] * 90],
        None: rng.choices([None, 3], k=120),
        "blank": [None] * 80,
        "single": [4],
    }
    rows, expected = [], []
    for key, values in groups.items():
        sums = list(
            accumulate(values, lambda acc, x: x if acc is None else acc + (x or 0))
        )
        for i, value in enumerate(values):
            prev_value = next(filter(None, reversed(values[:i])), None)
            next_value = next(filter(None, values[i + 1 :]), None)
            rows.append((key, -i, value))
            expected.append(
                (key, -i, value, prev_value, next_value, sums[i], sums[-1], i + 1)
            )
    rng.shuffle(rows)
    window = GroupWindow(
        ["key"], [desc("step")], "n", {"b": "v"}, {"a": "v"}, {"r": "v"}, {"t": "v"}
    )
    df = spark.createDataFrame(rows, "key string, step int, v int")
    assert_same_rows(window.over(df, hot), expected)


def test_group_window_assigns_unique_row_numbers_to_duplicates(cramped):
    duplicates_df = cramped.range(500).selectExpr("1 AS key", "2 AS step")
    numbered_df = GroupWindow(["key"], ["step"], position="n").over(duplicates_df)
    assert_same_rows(numbered_df.select("n"), [(n,) for n in range(1, 501)])


def test_split_by_group_size(cramped):
    df = cramped.range(13).selectExpr("id < 6 AS key")
    with scratch(cramped) as workspace:
        assert [
            part.count() for part in split_by_group_size(df, ["key"], workspace)
        ] == [6, 7]
        assert split_by_group_size(df.filter("key"), ["key"], workspace)[1] is None


def test_lookup_enables_aqe_skew_join_unlike_plain_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 0) key", "id"
    )
    lookup_df = session.range(50_000).groupBy(expr("id DIV 2 AS key")).count()

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
        totals_df.collect()
        totals_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert uses_skew_join(lookup(df, lookup_df, ["key"], "left"))
    assert not uses_skew_join(df.join(lookup_df, "key", "left"))


def test_lookup_never_broadcasts_left_side(spark, capsys):
    lookup(spark.range(10), spark.range(10**9), ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_lookup_matches_int_to_bigint_keys_but_not_nulls(spark):
    df = spark.createDataFrame([(1,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key bigint, name string"
    )
    assert_same_rows(lookup(df, lookup_df, ["key"], "left"), [(1, "one"), (None, None)])


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
    ).explain()
    assert "3, Partial" in capsys.readouterr().out


def test_tiled_join_emits_each_pair_exactly_once(spark):
    size = 2 * TILE_ROWS + 1
    df = spark.range(size)
    left, right = (
        df.selectExpr("0 AS key", f"{size} AS n", f"id AS {side}") for side in "ab"
    )
    pairs = tiled_join(left, right, ["key"], "n", ("a", "b"))
    assert tuple(pairs.selectExpr("count(*)", "count(DISTINCT a, b)").first()) == (
        size**2,
        size**2,
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_connected_components_on_long_chain_and_star_graphs(request, session):
    chain = [str(node_id) for node_id in random.Random(2).sample(range(400), 400)]
    edges = [(1, a, b) for a, b in zip(chain, chain[1:]) if b != chain[300]]
    edges += [(2, "0", leaf) for leaf in chain] + [
        (2, "x", "y"),
        (2, "y", "x"),
        (2, "z", "z"),
    ]
    edges_df = request.getfixturevalue(session).createDataFrame(
        edges, "net int, a string, b string"
    )
    components = connected_components(edges_df, ["net"]).groupBy("net", "component")
    expected = [
        (1, chain[:300]),
        (1, chain[300:]),
        (2, chain),
        (2, ["x", "y"]),
        (2, ["z"]),
    ]
    assert_same_rows(
        components.agg(sort_array(collect_list("node"))).drop("component"),
        [(net, sorted(nodes)) for net, nodes in expected],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 5)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    items_by_owner = {
        owner: {0, *rng.sample(range(14), rng.randint(0, 9))} for owner in range(120)
    }
    rows = [
        (1, owner, item) for owner, items in items_by_owner.items() for item in items
    ]
    sets = deduplicate_sets(
        spark.createDataFrame(rows, "s int, o int, i int"), ["s"], ["o"], "i"
    )
    distinct_sets = {row.set_id: items_by_owner[row.o] for row in sets.owners.collect()}
    expected = [
        (1, id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in product(distinct_sets.items(), repeat=2)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert len(distinct_sets) == len(set(map(frozenset, items_by_owner.values())))
    assert_same_rows(find_similar_sets(sets, threshold), expected)


def test_rank_in_groups_handles_skewed_group_with_many_ties(spark):
    groups = {
        "hot": [None] * 5 + [1] * 3000 + [*range(2, 900)],
        "pair": [None, 4],
        "single": [7],
    }
    expected = [
        (key, value, rank, len(values))
        for key, values in groups.items()
        for rank, value in enumerate(values)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(
        [row[:2] for row in expected[::-1]], "key string, value int"
    )
    with scratch(session) as workspace:
        assert_same_rows(rank_in_groups(df, ["key"], ["value"], workspace), expected)


def test_advance_deletes_previous_iteration_files(spark):
    with scratch(spark) as workspace:
        saved_df = workspace.save(spark.range(1))
        first_df = workspace.advance(spark.range(1))
        second_df = workspace.advance(first_df.selectExpr("id + 1 AS id"))
        assert not any(exists(spark, path) for path in first_df.inputFiles())
        assert_same_rows(saved_df.union(second_df), [(0,), (1,)])


def test_bucketed_table_avoids_shuffle_and_leaves_no_catalog_entry(spark, capsys):
    with scratch(spark) as workspace:
        bucketed_df = workspace.bucket(
            spark.range(100).selectExpr("id", "-id AS load"), ["id"]
        )
        joined_df = bucketed_df.join(spark.range(98, 200).hint("shuffle_hash"), "id")
        joined_df.explain()
        assert_same_rows(joined_df, [(98, -98), (99, -99)])
    assert capsys.readouterr().out.count("Exchange") == 1
    assert not [
        table for table in spark.catalog.listTables() if "scratch" in table.name
    ]


def test_session_config_is_restored_after_last_overlapping_job(spark):
    session = spark.newSession()
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as first_job, ExitStack() as second_job:
        for job in (first_job, second_job):
            job.enter_context(scratch(session)).settle(session.range(1))
        first_job.close()
        assert session.conf.get(conf_key) == "true"
    assert session.conf.get(conf_key) == "false"
