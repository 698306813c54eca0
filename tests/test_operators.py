"""Test the generic operators against brute-force references, with skewed keys and many partitions."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from viewtide.operators import medians, merge, ordering, similarity
from viewtide.operators.components import with_connected_components
from viewtide.operators.cover import greedy_cover


@pytest.fixture
def events(spark):
    """Return skewed events: about half of the rows share one key, and some values are null."""
    rng = random.Random(3)
    keys = ["hot"] * 20 + [f"k{i}" for i in range(20)]
    rows = [(rng.choice(keys), seq, rng.choice([None, -2, 0, 5])) for seq in range(600)]
    return make_df(
        spark, "key string, turn int, value int", rng.sample(rows, len(rows))
    )


@pytest.mark.usefixtures("many_partitions")
class TestOrdering:
    @property
    def by_key(self):
        return Window.partitionBy("key").orderBy("turn")

    def test_range_slices_split_hot_key_evenly(self, events):
        sliced_df = ordering.with_range_slices(events, ["key", "turn"])
        assert (
            max(
                size
                for _, size in collect_rows(sliced_df.groupBy(ordering.SLICE).count())
            )
            < 600 / 5
        )

    def test_running_total_matches_window_sum(self, events):
        amount = F.coalesce("value", F.lit(1))
        sliced_df = ordering.with_range_slices(events, ["key", "turn"])
        totals_df = ordering.with_running_total(
            sliced_df, ["key"], ["turn"], amount, "total"
        )
        expected_df = events.withColumn("total", F.sum(amount).over(self.by_key))
        assert_rows_equal(totals_df.drop(ordering.SLICE), collect_rows(expected_df))

    def test_previous_matches_window_lag_with_nulls_at_slice_boundaries(self, events):
        sliced_df = events.withColumn(ordering.SLICE, F.floor(F.col("turn") / 7))
        lagged_df = ordering.with_previous(
            sliced_df, ["key"], ["turn"], "value", "previous"
        )
        expected_df = events.withColumn("previous", F.lag("value").over(self.by_key))
        assert_rows_equal(lagged_df.drop(ordering.SLICE), collect_rows(expected_df))

    def test_apply_ordered_by_key_slices_only_hot_key_and_deduplicates(
        self, events, monkeypatch
    ):
        monkeypatch.setattr(ordering, "HOT_KEY_SAMPLE", 1.0)
        monkeypatch.setattr(ordering, "HOT_KEY_ROWS", 1)
        assert ordering.hot_keys(events, "key") == ["hot"]

        def add_lag(df):
            return ordering.with_previous(df, ["key"], ["turn"], "turn", "previous")

        expected_df = events.withColumn("previous", F.lag("turn").over(self.by_key))
        lagged_df = ordering.apply_ordered_by_key(
            events.union(events), "key", ["turn"], add_lag
        )
        assert_rows_equal(lagged_df, collect_rows(expected_df))

    def test_row_number_has_no_gaps_with_ties_in_leading_column(self, events):
        order_by = [F.desc_nulls_last("value"), "turn"]
        expected_df = events.withColumn(
            "place", F.row_number().over(Window.orderBy(*order_by))
        )
        assert_rows_equal(
            ordering.with_row_number(events, order_by), collect_rows(expected_df)
        )

    def test_log_bucket_is_monotonic(self, spark):
        numbers = [-(2**63), -1000, -1, -0.5, 0, 1e-9, 1, 999, 1000, 2**62, 2**63]
        df = make_df(spark, "value double", [(float(number),) for number in numbers])
        buckets = collect_rows(df.select(ordering.log_bucket(F.col("value"))))
        assert buckets == sorted(buckets)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("values_per_part", [None, 3, 100_000])
def test_exact_medians_match_brute_force(spark, monkeypatch, values_per_part):
    if values_per_part:
        monkeypatch.setattr(medians, "SMALL_INPUT_BYTES", 0)
        monkeypatch.setattr(medians, "VALUES_PER_PART", values_per_part)
    rng = random.Random(5)

    def random_value():
        return rng.choice(
            [None, 0, 0, rng.randint(-9, 9), 10**9 + rng.randint(0, 99), 2**50]
        )

    keys = [rng.choice([0, rng.randrange(150)]) for _ in range(900)]
    rows = [(key, random_value(), random_value(), rng.randint(1, 3)) for key in keys]
    rows += [(-1, None, 1, 1), (-1, None, 2, 1), (-1, None, None, 1)]
    rows += [(-2, 10**9 + i * i, i % 2 or None, 2) for i in range(61)]
    groups = defaultdict(list)
    for key, a, b, weight in rows:
        groups[key] += [(a, b)] * weight

    def median_and_max(values):
        non_null = [value for value in values if value is not None]
        return (
            (float(statistics.median(non_null)), float(max(non_null)))
            if non_null
            else (None, None)
        )

    expected = [
        (
            key,
            len(pairs),
            *median_and_max(a for a, _ in pairs),
            *median_and_max(b for _, b in pairs),
        )
        for key, pairs in groups.items()
    ]
    df = make_df(spark, "key int, a long, b long, weight int", rows)
    measures = {"a": F.col("a"), "b": F.col("b")}
    result_df = medians.exact_medians(df, ["key"], measures, F.col("weight"))
    assert sorted(collect_rows(result_df)) == sorted(expected)
    assert (-1, 3, None, None, 1.5, 2.0) in expected


def test_median_totals_are_exact_and_do_not_affect_group_size(spark):
    rows = [(1, 2**60 + 1), (1, 2), (1, None), (1, 4), (2, None), (3, -5), (3, 5)]
    df = make_df(spark, "key int, a long", rows)
    value_col = F.col("a")
    result_df = medians.exact_medians(
        df, ["key"], {"a": value_col}, totals={"sum_a": value_col}
    )
    expected = [(1, 4, 4.0, 2**60 + 7), (2, 1, None, 0), (3, 2, 0.0, 0)]
    assert sorted(collect_rows(result_df.drop("max_a"))) == expected


class TestMerge:
    def test_upsert_matches_applying_rows_sequentially(self, spark):
        rng = random.Random(7)
        values = [None, "x", "y"]
        existing = {key: (rng.choice(values), rng.choice(values)) for key in range(30)}
        updates = [
            (rng.randrange(15, 45), *rng.choices(values, k=2), seq) for seq in range(90)
        ]
        expected = dict(existing)
        for key, insert_only_value, updated_value, _ in updates:
            expected[key] = (expected.get(key, (insert_only_value,))[0], updated_value)

        schema = "key int, kept string, fresh string"
        merged_df = merge.get_upserted_rows(
            make_df(spark, schema, [(key, *row) for key, row in existing.items()]),
            make_df(spark, f"{schema}, turn int", updates[::-1]),
            ["key"],
            ["turn"],
            refreshed=["fresh"],
        )
        source_keys = {key for key, *_ in updates}
        assert_rows_equal(
            merged_df, [(key, key in existing, *expected[key]) for key in source_keys]
        )

    @pytest.mark.parametrize("order", [["turn"], ["file", "turn"]])
    def test_inserts_entire_first_row_for_new_key(self, spark, order):
        target_df = make_df(spark, "key int", [(1,)])
        source_rows = [(1, "a", 1, 5), (2, "b", 3, 6), (2, "a", 2, None)]
        source_df = make_df(
            spark, "key int, file string, turn int, value int", source_rows
        )
        assert_rows_equal(
            merge.get_rows_to_insert(target_df, source_df, ["key"], order),
            [(2, "a", 2, None)],
        )


class TestComponents:
    def check(self, spark, nodes, edges):
        components_df = with_connected_components(
            make_df(spark, "node int", [(node,) for node in nodes]),
            "node",
            make_df(spark, "left int, right int", edges),
            "lowest",
            "members",
        )
        assert_rows_equal(components_df, brute_force.connected_components(nodes, edges))

    def test_long_chain_hub_self_loops_and_isolated_nodes(self, spark):
        rng = random.Random(11)
        chain = list(pairwise(range(1000)))
        hub = [(1200, spoke) for spoke in range(1000, 1400)]
        sparse = [
            (rng.randrange(1400, 1700), rng.randrange(1400, 1700)) for _ in range(150)
        ]
        self.check(spark, range(1750), [*chain, *hub, *sparse, *sparse, (1720, 1720)])

    def test_no_edges(self, spark):
        self.check(spark, range(3), [])


class TestSimilarity:
    def edges(self, spark, sets, thresholds, weight=lambda element: 1):
        members = [
            (set_id, element, weight(element))
            for set_id, elements in sets.items()
            for element in elements
        ]
        members_df = make_df(spark, "s int, e int, w int", members)
        return collect_rows(similarity.find_similarity_edges(members_df, *thresholds))

    @pytest.mark.parametrize("heaviest", [1, 4])
    @pytest.mark.parametrize("thresholds", [(Fraction(1, 10), 2), (Fraction(2, 5), 1)])
    def test_similarity_edges_match_brute_force(
        self, spark, monkeypatch, thresholds, heaviest
    ):
        monkeypatch.setattr(similarity, "HOLDERS_PER_BLOCK", 40)
        rng = random.Random(13)
        popularity = [1 / rank for rank in range(1, 301)]
        sizes = rng.choices([1, 2, 3, 5, 11, 20, 40, 90, 200], k=500)
        distinct_sets = {
            frozenset(rng.choices(range(300), popularity, k=size)) for size in sizes
        }
        sets = dict(enumerate(distinct_sets))

        def weight(element):
            return 1 + element % heaviest

        def expand_by_weight(elements):
            return {
                (element, i) for element in elements for i in range(weight(element))
            }

        edges = self.edges(spark, sets, thresholds, weight)
        unweighted_sets = {
            set_id: expand_by_weight(elements) for set_id, elements in sets.items()
        }
        expected = brute_force.similar_pairs(unweighted_sets, *thresholds)
        assert set(map(frozenset, edges)) == expected
        assert len(edges) == len(expected) > 100

    @pytest.mark.parametrize("thresholds", [(Fraction(1, 10), 2), (Fraction(2, 5), 1)])
    def test_connectivity_edges_preserve_connected_components(
        self, spark, monkeypatch, thresholds
    ):
        monkeypatch.setattr(similarity, "HOLDERS_PER_BLOCK", 15)
        monkeypatch.setattr(similarity, "CROWDED_HOLDERS", 10)
        rng = random.Random(29)
        sets = {
            set_id: {
                12 * (set_id % 9) + n
                for n in rng.sample(range(13), rng.choice([1, 2, 3, 6]))
            }
            for set_id in range(600)
        }
        members_df = make_df(
            spark, "s int, e int, w int", [(s, e, 1) for s in sets for e in sets[s]]
        )
        edges = collect_rows(
            similarity.find_connectivity_edges(members_df, *thresholds)
        )
        expected = brute_force.similar_pairs(sets, *thresholds)
        assert set(map(frozenset, edges)) < expected
        assert brute_force.connected_components(
            sets, edges
        ) == brute_force.connected_components(sets, expected)

    def test_connectivity_edge_count_is_linear_in_number_of_similar_sets(self, spark):
        rng = random.Random(31)
        members = [
            (set_id, element, 1)
            for set_id in range(2000)
            for element in rng.sample(range(20), 10)
        ]
        members_df = make_df(spark, "s int, e int, w int", members)
        edges = collect_rows(
            similarity.find_connectivity_edges(members_df, Fraction(1, 10), 2)
        )
        assert len(edges) < 7 * 2000
        assert {
            size for *_, size in brute_force.connected_components(range(2000), edges)
        } == {2000}

    def test_duplicate_sets_are_connected_without_enumerating_all_pairs(self, spark):
        sets = dict.fromkeys(range(3000), {1, 2}) | {
            5000: {1, 2, 3},
            5001: {1},
            5002: {1},
        }
        edges = self.edges(spark, sets, (Fraction(1, 10), 2))
        assert sorted(edges) == [(0, set_id) for set_id in [*range(1, 3000), 5000]]


@pytest.mark.parametrize(("elements", "limit"), [(60, 100), (2000, 20)])
def test_greedy_cover_matches_sequential_greedy_set_cover(spark, elements, limit):
    rng = random.Random(17)
    sets = {
        set_id: set(rng.sample(range(elements), rng.choice([4, 20, 20])))
        for set_id in range(45)
    }
    members = [
        (set_id, element)
        for set_id, set_elements in sets.items()
        for element in set_elements
    ]
    cover_df = greedy_cover(make_df(spark, "s long, e int", members), limit)
    assert_rows_equal(cover_df, brute_force.greedy_set_cover(sets, limit))
