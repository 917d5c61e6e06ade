"""Tests comparing the generic operators with brute-force implementations on small random datasets."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, count

from cohortforge.operators import graph, joins, latest, sequences, temporal
from cohortforge.operators.itemsets import frequent_itemsets
from cohortforge.operators.outliers import clip_outliers
from cohortforge.operators.quantiles import exact_percentiles
from cohortforge.operators.similarity import find_closest_match
from cohortforge.operators.skew import build_hot_key_predicate
from cohortforge.operators.terms import TermDictionary
from cohortforge.session import changed_settings
from tests import brute_force
from tests.support import assert_same_rows

# Disable AQE coalescing so small shuffles span multiple partitions, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rng():
    return random.Random(7)


def random_date(rng):
    return date(1969, 12, 1) + timedelta(days=rng.randrange(90))


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, found int")
    assert_same_rows(
        joins.join_lookup(df, lookup_df, ["key"]), [("a", 1), ("", None), (None, None)]
    )
    assert_same_rows(
        joins.join_lookup(df, lookup_df, ["key"], match_nulls=True),
        [("a", 1), ("", None), (None, 2)],
    )
    assert_same_rows(
        joins.join_lookup(df, lookup_df, ["key"], "left_anti"), [("",), (None,)]
    )


def test_min_and_max_row_per_key_order_nulls_last(spark):
    rows = [(1, None, "z"), (1, "b", None), (1, "b", "a"), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, x string, y string")
    assert_same_rows(
        latest.max_row_per_key(df, ["k"], ["x", "y"]), [(1, "b", "a"), (2, None, None)]
    )
    assert_same_rows(
        latest.min_row_per_key(df, ["k"], ["x", "y"]), [(1, "b", "a"), (2, None, None)]
    )


def test_follow_pointers_handles_long_chains_and_cycles(spark, rng):
    nodes = rng.sample(range(1000), 400)
    pointers = {
        node: rng.choice([None, -1, node, *rng.sample(nodes, 12)]) for node in nodes
    }
    chain = nodes[:70]
    cycle = nodes[70:107]
    tail = nodes[107:150]
    pointers |= dict(pairwise([*chain, None])) | dict(
        pairwise([*tail, *cycle, cycle[0]])
    )
    result = graph.follow_pointers(
        spark.createDataFrame(pointers.items(), "node int, pointer int")
    )
    assert_same_rows(
        result, [(node, *brute_force.resolve_chain(pointers, node)) for node in nodes]
    )


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    nodes = rng.sample(range(1000), 400)
    edges = [*pairwise(nodes[:100]), *((nodes[100], node) for node in nodes[100:160])]
    edges += [tuple(rng.choices(nodes[160:], k=2)) for _ in range(130)]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    result = graph.connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    assert_same_rows(
        result,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_connected_components_planning_scales_to_many_iterations(spark):
    edges_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    assert_same_rows(
        graph.connected_components(edges_df)
        .groupBy("component")
        .count()
        .select("count"),
        [(20_000,)],
    )


def test_itemset_support_counts_distinct_owners_with_all_items_in_one_basket(
    spark, rng
):
    baskets = [
        (rng.randrange(25), sorted(rng.sample("abcdefgh", rng.randint(1, 6))))
        for _ in range(70)
    ]
    owners_by_itemset = defaultdict(set)
    for owner, items in baskets:
        for size in range(1, len(items) + 1):
            for itemset in combinations(items, size):
                owners_by_itemset[itemset].add(owner)
    # This basket has too many subsets to enumerate, so its infrequent items must be pruned first.
    rare_basket = (99, [f"rare{i:03}" for i in range(200)])
    result = frequent_itemsets(
        spark.createDataFrame(
            [*baskets, rare_basket], "owner int, items array<string>"
        ),
        3,
    )
    assert_same_rows(
        result,
        [
            (list(itemset), len(owners))
            for itemset, owners in owners_by_itemset.items()
            if len(owners) >= 3
        ],
    )


@pytest.mark.parametrize("resolution", [1, 4096])
def test_outlier_removal_is_exact_at_any_histogram_resolution(spark, rng, resolution):
    series = {
        "heavy tail": [rng.lognormvariate(0, 1) for _ in range(300)],
        "both signs": [rng.gauss(0, 1) for _ in range(300)] + [0.0, 50.0, -1e6],
        "equal": [0.1] * 30,
        "single": [3.0],
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in series.items() for x in values],
        "key string, x double",
    )
    inliers = {
        key: brute_force.remove_outliers(values, 3) for key, values in series.items()
    }
    expected = [
        (key, len(series[key]), len(x), min(x), max(x), statistics.fmean(x))
        for key, x in inliers.items()
    ]
    assert_same_rows(clip_outliers(df, "key", "x", 3, resolution), expected)


def test_percentiles_are_exact(spark, rng):
    sizes = {"a": 1, "b": 20, None: 333}
    groups = {
        key: sorted(rng.randrange(-50, 200) for _ in range(size))
        for key, size in sizes.items()
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x bigint",
    )
    value_counts_df = df.groupBy("key", "x").count()
    result = exact_percentiles(
        value_counts_df, ["key"], "x", {"a": 1, "b": 50, "c": 95}, bucket_bits=3
    )
    expected = [
        (key, *(x[math.ceil(p * len(x) / 100) - 1] for p in (1, 50, 95)))
        for key, x in groups.items()
    ]
    assert_same_rows(result, expected)


def test_hot_keys_must_meet_row_count_and_fraction_thresholds(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, 0, id div 50) AS key")
    assert build_hot_key_predicate(df, ["key"]) is None
    assert_same_rows(
        df.filter(build_hot_key_predicate(df, ["key"], min_rows=10)).distinct(), [(0,)]
    )


@pytest.mark.parametrize("min_hot_rows", [1, 10**6])
def test_lag_is_correct_across_range_partitions_of_hot_key(spark, rng, min_hot_rows):
    rows = [
        (rng.choice([0, 1, rng.randrange(2, 90)]), rng.randrange(60), rng.randrange(3))
        for _ in range(600)
    ]
    rows += [(0, 30, 1)] * 200
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        padded_rows = [None, *group_rows, None]
        for prev_row, row, next_row in zip(
            padded_rows, padded_rows[1:], padded_rows[2:]
        ):
            expected.append((*row, prev_row and prev_row[2], next_row is None))
    with changed_settings(spark, NO_COALESCE_CONF):
        df = spark.createDataFrame(rows, "key int, time int, x int")
        assert_same_rows(
            sequences.with_previous(df, ["key"], ["time", "x"], "x", min_hot_rows),
            expected,
        )


def test_rows_are_numbered_across_partitions(spark, rng):
    values = rng.sample(range(10_000), 500)
    with changed_settings(spark, NO_COALESCE_CONF):
        numbered = sequences.number_rows(
            spark.createDataFrame([(x,) for x in values], "x int"), ["x"], "place"
        )
        assert_same_rows(
            numbered.rows.select("place", "x"), enumerate(sorted(values), start=1)
        )
    assert numbered.total == len(values)


class TestJoinsByDate:
    @pytest.fixture(autouse=True)
    def tables(self, spark, rng):
        self.events = list(
            {(rng.choice(["a", "b", None]), random_date(rng)) for _ in range(30)}
        )
        self.rows = [
            (rng.choice(["a", "b", "c", None]), random_date(rng)) for _ in range(300)
        ]
        self.event_table = spark.createDataFrame(
            self.events, "key string, event_day date"
        )
        self.row_table = spark.createDataFrame(self.rows, "key string, day date")

    def event_days(self, key, day, days_before, days_after):
        days = [
            event_day
            for event_key, event_day in self.events
            if key is not None and event_key == key
        ]
        return sorted(
            event_day
            for event_day in days
            if -days_before <= (event_day - day).days <= days_after
        )

    def test_join_as_of(self):
        result = temporal.join_as_of(
            self.row_table, col("day"), self.event_table, "event_day", ["key"]
        )
        assert_same_rows(
            result,
            [
                (*row, max(self.event_days(*row, 999, 0), default=None))
                for row in self.rows
            ],
        )

    def test_join_nearest(self):
        def find_nearest_event_day(key, day):
            return min(
                self.event_days(key, day, 4, 4),
                key=lambda event_day: abs(event_day - day),
                default=None,
            )

        result = temporal.join_nearest(
            self.row_table, col("day"), self.event_table, "event_day", ["key"], 4
        )
        assert_same_rows(
            result, [(*row, find_nearest_event_day(*row)) for row in self.rows]
        )

    @pytest.mark.parametrize(("before", "after"), [(10, 0), (0, 10), (3, 5), (0, 0)])
    def test_summarize_within_days(self, before, after):
        anchors_df = self.row_table.distinct()
        agg_exprs = [count("event_day")]
        result = temporal.summarize_within_days(
            anchors_df,
            "day",
            self.event_table,
            "event_day",
            ["key"],
            agg_exprs,
            before,
            after,
        )
        assert_same_rows(
            result,
            [
                (*row, len(self.event_days(*row, before, after)))
                for row in set(self.rows)
            ],
        )


def test_fuzzy_match_agrees_with_brute_force_edit_distance(spark, rng):
    texts, labels = (
        {"".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(size)}
        for size in (300, 25)
    )
    closest = {
        text: min((brute_force.edit_distance(text, label), label) for label in labels)
        for text in texts
    }
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    labels_df = spark.createDataFrame([(label,) for label in labels], "label string")
    result = find_closest_match(texts_df, "text", labels_df, "label", max_edits=2)
    assert_same_rows(
        result,
        [
            (text, label, edits)
            for text, (edits, label) in closest.items()
            if edits <= 2
        ],
    )


@pytest.mark.parametrize("max_pattern_terms", [0, 500], ids=["joined", "as pattern"])
def test_join_and_regex_strategies_find_same_terms(spark, rng, max_pattern_terms):
    characters = "ab1é𝒜  -.\n😀"
    terms = {"".join(rng.choices(characters, k=rng.randint(1, 4))) for _ in range(120)}
    texts = list(
        enumerate(
            ["".join(rng.choices(characters, k=rng.randrange(25))) for _ in range(200)]
            + [None]
        )
    )
    terms_df = spark.createDataFrame(
        [(term,) for term in (*terms, "", None)], "term string"
    )
    dictionary = TermDictionary(terms_df, max_pattern_terms)
    texts_df = spark.createDataFrame(texts, "id int, text string")

    def find_occurrences(text):
        return sorted(
            (offset, -len(term), term)
            for term in terms
            for offset in brute_force.find_whole_word_offsets(text or "", term)
        )

    matches = {
        text_id: [term for *_, term in find_occurrences(text)]
        for text_id, text in texts
    }
    assert_same_rows(
        dictionary.find_all(texts_df, "text"),
        {(text_id, term) for text_id in matches for term in matches[text_id]},
    )
    first_matches = [
        (text_id, text, next(iter(matches[text_id]), None)) for text_id, text in texts
    ]
    assert_same_rows(dictionary.with_first(texts_df, "text", "first"), first_matches)
