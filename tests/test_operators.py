"""Compare distributed operators with brute-force results, forcing small inputs through large-input code paths."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from stagebook.operators import matching
from stagebook.operators.components import connected_components
from stagebook.operators.joins import (
    anti_join,
    build_range_filter,
    keep_found,
    join_aggregate,
    with_match_flag,
)
from stagebook.operators.matching import first_come_first_served
from stagebook.operators.ordering import (
    GROUP_LIMIT_SETTING,
    has_large_group,
    with_chunked_row_number,
    with_row_number,
    with_running_columns,
)
from stagebook.operators.pagerank import pagerank
from stagebook.operators.similarity import (
    generate_candidate_pairs,
    find_similar_sets,
    find_shared_members,
)
from stagebook.session import temporary_settings
from tests.support import bag, exact_pagerank


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, 1), (2, 2)], "a int, b int")
    keys_df = df.where("a IS DISTINCT FROM 2")
    assert (
        bag(join_aggregate(df, keys_df, ["a", "b"]))
        == bag(keep_found(df, keys_df.union(keys_df), ["a", "b"]))
        == bag([(1, 1)])
    )
    assert bag(anti_join(df, keys_df, ["a", "b"])) == bag(
        [(1, None), (None, 1), (2, 2)]
    )
    assert bag(with_match_flag(df, keys_df, "found").where("found")) == bag(
        [(1, 1, True)]
    )


def test_range_filter_keeps_batch_range_and_matches_nothing_for_empty_batch(spark):
    history_df = spark.range(10)
    assert bag(
        history_df.where(build_range_filter(history_df.where("id IN (3, 5)"), "id"))
    ) == bag([(3,), (4,), (5,)])
    assert history_df.where(build_range_filter(history_df.limit(0), "id")).isEmpty()


@pytest.mark.parametrize("split", [False, True])
def test_running_columns_compute_cumulative_sums_and_lags(spark, as_if_huge, split):
    rng = Random(1)
    keys, tags = [1, 1, 1, 2, None], ["a", "b", None]
    rows = [
        (rng.choice(keys), n, rng.randint(-5, 5), rng.choice(tags)) for n in range(200)
    ]
    rows.append((3, 0, 7, "alone"))
    totals = defaultdict(int)
    previous_tags = {}
    expected = []
    for key, n, value, tag in sorted(rows, key=lambda row: -row[1]):
        totals[key] += value
        expected.append((key, n, value, tag, totals[key], previous_tags.get(key)))
        previous_tags[key] = tag
    df = spark.createDataFrame(rows, "key int, n int, value int, tag string")
    assert has_large_group(df, ["key"]) and not has_large_group(df, ["n"])
    result_df = with_running_columns(
        df,
        ["key"],
        [F.desc("n")],
        split=split,
        sums={"total": F.col("value")},
        previous={"before": F.col("tag")},
    )
    assert bag(result_df) == bag(expected)
    expected_numbered = [
        (*row, sum(key == row[0] and n >= row[1] for key, n, _, _ in rows))
        for row in rows
    ]
    assert bag(
        with_row_number(df, ["key"], [F.desc("n")], "place", split=split)
    ) == bag(expected_numbered)


def test_row_numbers_are_consecutive_across_chunks(spark):
    df = spark.range(-50, 50).selectExpr("pmod(id, 2) AS key", "id")
    numbered_df = with_chunked_row_number(
        df, ["key"], [F.shiftright("id", 3)], ["id"], "place"
    )
    assert bag(numbered_df) == bag(
        (n % 2, n, (n + 50) // 2 + 1) for n in range(-50, 50)
    )


def serve_sequentially(requests):
    reserved_slots, accepted = set(), []
    for day, hall, show, seq in sorted(requests, key=lambda request: request[3]):
        slots = {(day, "hall", hall), (day, "show", show)}
        if not slots & reserved_slots:
            reserved_slots |= slots
            accepted.append((day, hall, show, seq))
    return accepted


def generate_random_requests():
    rng = Random(2)
    return [
        (rng.choice([1, 1, 2, 3]), rng.randrange(25), rng.randrange(25), seq)
        for seq in range(300)
    ]


@pytest.mark.parametrize("limit", [16, 1000])
@pytest.mark.parametrize(
    "requests",
    [
        generate_random_requests(),
        [(1, (seq + 1) // 2, seq // 2, seq) for seq in range(45)],
        [(1, 0, seq, -seq) for seq in range(40)],
    ],
    ids=["random", "one chain of rivals", "all for one hall"],
)
def test_first_come_first_served(spark, as_if_huge, requests, limit):
    df = spark.createDataFrame(requests, "day int, hall int, show int, seq bigint")
    with temporary_settings(spark, {GROUP_LIMIT_SETTING: str(limit)}):
        assert bag(
            first_come_first_served(df, "seq", "day", ["hall"], ["show"])
        ) == bag(serve_sequentially(requests))


def test_only_conflicting_requests_are_passed_to_sweep(spark, monkeypatch):
    sweep_inputs, original_sweep = [], matching._sweep
    monkeypatch.setattr(
        matching,
        "_sweep",
        lambda input_df, *args: sweep_inputs.append(input_df)
        or original_sweep(input_df, *args),
    )
    requests = [(1, 1, 1, 1), (1, 1, 2, 2), (1, 3, 2, 3), (1, 4, 4, 4), (2, 1, 1, 5)]
    df = spark.createDataFrame(requests, "day int, hall int, show int, seq bigint")
    assert bag(first_come_first_served(df, "seq", "day", ["hall"], ["show"])) == bag(
        serve_sequentially(requests)
    )
    assert list(map(bag, sweep_inputs)) == [bag(requests[:3])]


def test_connected_components_of_paths_stars_and_isolated_nodes(spark, as_if_huge):
    path = range(100, 180)
    star = range(-30, 0)
    int64_bounds = (-(2**63), 2**63 - 1)
    edges = [
        *zip(path, path[1:]),
        *((star[-1], leaf) for leaf in star),
        int64_bounds,
        int64_bounds[::-1],
        (7, 7),
    ]
    components = [path, star, int64_bounds, [7], [8]]
    nodes_df = spark.createDataFrame(
        [(node,) for component in components for node in component], "node bigint"
    )
    result_df = connected_components(
        nodes_df, spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert bag(result_df) == bag(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def generate_graph_edges():
    rng = Random(3)
    random_edges = [
        (rng.randrange(30), rng.randrange(40), rng.randint(1, 9)) for _ in range(90)
    ]
    return (
        random_edges
        + [(0, target, 1) for target in range(40)]
        + [(50, 51, 1), (51, 50, 2), (52, 50, 1)]
    )


@pytest.mark.parametrize(
    ("links", "limit"),
    [
        (generate_graph_edges(), 1000),
        (generate_graph_edges(), 10),
        ([(node, node + 1, 1) for node in range(30)], 1000),
        ([(1, 2, 5)], 1000),
    ],
    ids=["tangle", "tangle with a hub", "one-way chain", "one link"],
)
def test_pagerank_matches_exact_solution(spark, links, limit):
    with temporary_settings(spark, {GROUP_LIMIT_SETTING: str(limit)}):
        rows = pagerank(
            spark.createDataFrame(links, "source bigint, target bigint, weight int")
        ).collect()
    assert {row.node: row.score for row in rows} == pytest.approx(
        exact_pagerank(links), rel=1e-7
    )
    for row in rows:
        assert row.weight_out == sum(
            weight for source, _, weight in links if source == row.node
        )
        assert row.weight_in == sum(
            weight for _, target, weight in links if target == row.node
        )


def test_pagerank_of_empty_graph_is_empty(spark):
    assert pagerank(
        spark.createDataFrame([], "source bigint, target bigint, weight int")
    ).isEmpty()


def test_finds_similar_sets_without_false_matches_from_universal_member(spark):
    sets = {n: {0, *range(100 * n, 100 * n + 19)} for n in range(1, 30)}
    sets |= {
        40: sets[1],
        41: {0, *range(200, 205), *range(9000, 9014)},
        42: {0, *range(300, 310)},
    }
    members_df = spark.createDataFrame(
        [(n, member) for n in sets for member in sets[n]] * 2,
        "set_id int, member bigint",
    )
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
    }
    expected = [
        (a, b, 20, 20, jaccard)
        for (a, b), jaccard in similarities.items()
        if jaccard >= 0.1 and b != 42
    ]
    assert len(expected) == 2
    assert bag(find_similar_sets(members_df, threshold=0.1, min_size=20)) == bag(
        expected
    )


@pytest.mark.parametrize("sets", [500, 3000])
def test_universal_members_cause_no_candidate_explosion_or_missed_pairs(spark, sets):
    unique_df = spark.range(sets * 16).selectExpr(
        f"id % {sets} AS set_id", "id AS member"
    )
    universal_df = spark.range(sets * 3).selectExpr(
        f"id % {sets}", f"-1 - id DIV {sets}"
    )
    pair_shared_df = spark.range(sets).selectExpr("id", "1000000 + id DIV 2")
    members_df = unique_df.union(universal_df).union(pair_shared_df)
    assert (
        generate_candidate_pairs(
            find_shared_members(members_df, threshold=0.1, min_size=20)
        ).count()
        == sets / 2
    )
    pairs_df = find_similar_sets(members_df, threshold=0.1, min_size=20)
    assert bag(pairs_df) == bag((n, n + 1, 20, 20, 4 / 36) for n in range(0, sets, 2))


def test_similar_sets_with_skewed_members_match_brute_force(spark):
    rng = Random(4)
    sets = {
        n: {int(2000 ** rng.random()) for _ in range(rng.randint(5, 60))}
        for n in range(400)
    }
    members_df = spark.createDataFrame(
        [(n, member) for n in sets for member in sets[n]], "set_id int, member bigint"
    )
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
    }
    expected = [
        (a, b, len(sets[a]), len(sets[b]), jaccard)
        for (a, b), jaccard in similarities.items()
        if jaccard >= 0.2
    ]
    assert (
        bag(find_similar_sets(members_df, threshold=0.2, min_size=1))
        == bag(expected)
        != bag([])
    )


def test_identical_sets_are_paired_exactly_once(spark):
    members_df = spark.range(250 * 20).selectExpr(
        "id % 250 AS set_id", "id DIV 250 AS member"
    )
    pairs_df = find_similar_sets(members_df, threshold=0.1, min_size=20)
    assert bag(pairs_df) == bag(
        (a, b, 20, 20, 1.0) for a, b in combinations(range(250), 2)
    )


def test_jaccard_similarity_of_large_sets_is_exact(spark):
    members_df = spark.range(100_000).selectExpr("1 AS set_id", "id AS member")
    members_df = members_df.union(spark.range(60_000, 200_000).selectExpr("2", "id"))
    (pair,) = find_similar_sets(members_df, threshold=0.1, min_size=20).collect()
    assert pair[:4] == (1, 2, 100_000, 140_000)
    assert pair.overlap == 0.2
