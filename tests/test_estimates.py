"""Tests that sketch-based reports stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from runledger.reports.hosts import approx_active_hosts
from runledger.reports.hosts_sql import HOST_DAYS
from runledger.reports.streams import approx_ingest_lag
from runledger.reports.streams_sql import DAILY_LAGS
from tests.support.compare import run_sql, collect_tuples


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_lag_percentile_rank_error_is_within_half_percent(spark, data_dir):
    lags_by_day = dict(collect_tuples(run_sql(data_dir, DAILY_LAGS)))
    approx_rows = collect_tuples(approx_ingest_lag(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [
        (day, len(lags)) for day, lags in lags_by_day.items()
    ]
    for day, n, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                lags_by_day[day][min_rank - 1]
                <= estimate
                <= lags_by_day[day][max_rank - 1]
            )


def test_distinct_host_counts_are_within_five_percent_for_any_date_range(
    spark, data_dir, output
):
    host_days = collect_tuples(run_sql(data_dir, HOST_DAYS))
    approx_rows = collect_tuples(approx_active_hosts(spark, data_dir, output=output))
    assert [row[:2] for row in approx_rows] == list(
        dict.fromkeys(row[:2] for row in host_days)
    )
    for organization, day, *estimates in approx_rows:
        org_activity = [
            ((day - active_day).days, host)
            for org, active_day, host in host_days
            if org == organization
        ]
        for window_days, estimate in zip((1, 7), estimates):
            hosts = {
                host for days_ago, host in org_activity if 0 <= days_ago < window_days
            }
            assert estimate == pytest.approx(len(hosts), rel=0.05, abs=2)

    sketches_df = spark.read.parquet(f"{output}/daily_host_sketches.parquet")
    [(total_estimate,)] = collect_tuples(
        sketches_df.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    )
    assert total_estimate == pytest.approx(
        len({host for _, _, host in host_days}), rel=0.05, abs=2
    )
