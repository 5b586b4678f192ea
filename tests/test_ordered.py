"""Test sliced windows, exact percentiles, intervals and connected components against brute force."""

import math
import random
from itertools import combinations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runledger.operators.components import components_by_shared_value
from runledger.operators.dedup import build_key_bitmaps, filter_unseen
from runledger.operators.intervals import missing_ranges, overlapping_pairs
from runledger.operators.ordered import SlicedOrder, balanced_slices
from runledger.operators.quantiles import (
    lower_middle,
    percentile_rank,
    upper_middle,
    get_values_at_ranks,
)
from runledger.reports.hosts import failing_host_groups
from runledger.reports.hosts_sql import HOST_FAILURES
from tests.support.compare import run_sql, collect_tuples
from tests.support.rows import at, create_df
from tests.support.settings import configured

LONGS = st.integers(-(2**63), 2**63 - 1)


@pytest.mark.parametrize("slices", [1, 3, 500])
def test_running_aggregates_and_lag_are_independent_of_slice_count(spark, slices):
    choice = random.Random(slices).choice
    rows = [
        (choice("aaaabc"), n // 7, n, choice([None, -3, 0, 5, n])) for n in range(400)
    ]
    df = create_df(spark, "key string, major bigint, minor bigint, value bigint", rows)
    slice_id = balanced_slices(df, F.col("major"), F.col("minor"), slices=slices)
    order = SlicedOrder(["key"], ["major", "minor"], slice_id)
    value = F.col("value")

    preceding = [
        [v for k, _, _, v in rows[:n] if k == row[0]] for n, row in enumerate(rows)
    ]
    preceding_non_null = [[v for v in values if v is not None] for values in preceding]
    totals_df = order.with_preceding(df, sums={"sum": value}, maxima={"max": value})
    assert collect_tuples(totals_df, "minor", "sum", "max") == [
        (n, sum(values), max(values, default=None))
        for n, values in enumerate(preceding_non_null)
    ]
    assert collect_tuples(
        order.with_previous(df, "previous", value), "minor", "previous"
    ) == [(n, values[-1] if values else None) for n, values in enumerate(preceding)]


def test_slices_stay_balanced_when_first_sort_key_is_skewed(spark):
    id_col = F.col("id")
    df = spark.range(40_000).withColumn(
        "moment", F.when(id_col % 2 == 0, 7).otherwise(id_col**2)
    )
    sizes_df = df.groupBy(
        balanced_slices(df, F.col("moment"), id_col, slices=20)
    ).count()
    assert max(collect_tuples(sizes_df, "count"))[0] < 2 * 40_000 / 20


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 2]), st.integers(-(2**62), 2**62) | st.none()
        )
    )
)
@example([(None, 10**12 + n % 37) for n in range(200)] + [(1, -5), (1, 0), (2, None)])
def test_percentiles_match_full_sort(spark, broadcast_threshold, rows):
    ranks = {
        "p1": percentile_rank(1),
        "p95": percentile_rank(95),
        "low": lower_middle,
        "up": upper_middle,
    }
    df = create_df(spark, "key int, x bigint", rows)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        actual = collect_tuples(get_values_at_ranks(df, ["key"], F.col("x"), ranks))
    expected = []
    for key in (1, 2, None):
        if values := sorted(x for k, x in rows if k == key and x is not None):
            n = len(values)
            indexes = [
                math.ceil(n / 100) - 1,
                math.ceil(95 * n / 100) - 1,
                (n - 1) // 2,
                n // 2,
            ]
            expected.append((key, *(values[index] for index in indexes)))
    assert actual == expected


@given(st.sets(st.integers(-130, 130) | LONGS))
@example({-(2**63), -64, -1, 0, 1, 2, 63, 64, 127, 129, 2**20, 2**20 + 63, 2**63 - 1})
def test_key_bitmaps_contain_exactly_the_input_keys(spark, seen_seqs):
    def make_keys_df(seqs):
        return create_df(
            spark, "execution_run_id string, seq bigint", [("r", seq) for seq in seqs]
        )

    probe_seqs = seen_seqs | set(range(-130, 131))
    unseen_df = filter_unseen(
        make_keys_df(probe_seqs), build_key_bitmaps(make_keys_df(seen_seqs))
    )
    assert collect_tuples(unseen_df, "seq") == [
        (n,) for n in sorted(probe_seqs - seen_seqs)
    ]

    positive_seqs = sorted(n for n in seen_seqs if n >= 1)
    expected_gaps = [
        (low + 1, high - 1)
        for low, high in zip([0, *positive_seqs], positive_seqs)
        if high - low > 1
    ]
    gaps_df = missing_ranges(build_key_bitmaps(make_keys_df(positive_seqs)))
    assert collect_tuples(gaps_df, "first_missing", "last_missing") == expected_gaps


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(0)
    starts = [rng.randint(0, 300) for _ in range(250)]
    intervals = [
        (
            rng.choice([1, 1, 1, 2]),
            label,
            at(start),
            at(start + rng.choice([0, 0, 1, 4, 200])),
        )
        for label, start in enumerate(starts)
    ]
    df = create_df(
        spark, "host int, label int, first_at timestamp, last_at timestamp", intervals
    )
    pairs_df = overlapping_pairs(df, "host", "label").select(
        F.least("earlier.label", "later.label"),
        F.greatest("earlier.label", "later.label"),
    )
    assert collect_tuples(pairs_df) == [
        (a[1], b[1])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3]
    ]


def get_component_min_ids(memberships: list[tuple]) -> dict[int, int]:
    components: list[set] = []
    for node, *shared_key in memberships:
        edge = {node, tuple(shared_key)}
        connected = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*connected)
        ]
    component_nodes = [
        [member for member in component if isinstance(member, int)]
        for component in components
    ]
    return {node: min(nodes) for nodes in component_nodes for node in nodes}


def test_connected_components_handle_long_chains_and_large_hubs(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1150), 150)
    memberships = [(n, 0) for n in range(2000, 2200)] + [(5000, 1)]
    for offset, chain in ((10, range(130)), (500, shuffled_nodes)):
        for link, node in enumerate(chain, start=offset):
            memberships += [(node, link), (node, link + 1)]
    components_df = components_by_shared_value(
        create_df(spark, "node bigint, link int", memberships), "node", ["link"]
    )
    expected = get_component_min_ids(memberships)
    assert collect_tuples(components_df) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_failing_host_groups_match_reference_components(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    failures = collect_tuples(run_sql(data_dir, HOST_FAILURES))
    hosts = [row[0] for row in failures]
    component_ids = get_component_min_ids(failures)
    assert collect_tuples(failing_host_groups(spark, data_dir)) == [
        (
            host,
            hosts.count(host),
            component_id,
            list(component_ids.values()).count(component_id),
        )
        for host, component_id in sorted(component_ids.items())
    ]
