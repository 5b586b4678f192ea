"""Tests for physical plans: scan pruning, broadcast joins, shuffle volume and skew handling."""

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.clocks import FixedClock
from runledger.operators import dedup, resolve
from runledger.operators.dedup import deduplicate_messages
from runledger.operators.joins import broadcast_if_small, join_salted, join_state
from runledger.operators.ordered import SlicedOrder, balanced_slices
from runledger.plans import deliveries, events, views
from runledger.plans.projection import EVENT_LOG, Projection
from runledger.plans.retention import purge_finished_jobs
from runledger.sources.streams import ArchiveReplayer
from runledger.sources.tables import Tables
from tests.support.compare import collect_tuples
from tests.support.rows import (
    JOB_TEMPLATE,
    at,
    make_delivery,
    event,
    create_df,
    job,
    run,
    make_target,
    write_tables,
)
from tests.support.settings import configured
from tests.support.work import work_done

# Scale thresholds down so that Spark plans small tables as if they were very large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}
HOT_KEY_ROW_COUNT = 200_000


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.fixture
def one_hot_run(spark):
    """Return skewed events that all share the same run ID and host."""
    return spark.range(HOT_KEY_ROW_COUNT, numPartitions=8).select(
        F.col("id").alias("arrival"),
        F.format_string("r%d", F.col("id") * 0 + 1).alias("execution_run_id"),
        F.col("id").alias("seq"),
        F.format_string("web-%d", F.col("id") * 0).alias("host"),
    )


@pytest.fixture
def registry(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        execution_runs=[run()],
        unified_jobs=[job()],
        job_templates=[JOB_TEMPLATE],
        hosts=[{"id": 1, "inventory_id": 3, "name": "web-0"}],
    )
    return views.registry(Tables(spark, data_dir))


def test_duplicates_are_dropped_before_shuffle(spark, small_dir):
    plan = get_executed_plan(
        deduplicate_messages(Tables(spark, small_dir).event_stream)
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("listed", [0, dedup.MOST_LISTED_FLOODS])
def test_hot_block_duplicates_are_dropped_before_shuffle(
    spark, one_hot_run, monkeypatch, listed
):
    monkeypatch.setattr(dedup, "MOST_LISTED_FLOODS", listed)
    duplicated_df = one_hot_run.withColumn("seq", F.least("seq", F.lit(200)))
    with work_done(spark) as metrics:
        deduped_rows = collect_tuples(
            dedup.deduplicate_by_block(dedup.deduplicate_hot_blocks(duplicated_df)),
            "seq",
            "arrival",
        )
    assert sorted(deduped_rows) == [(n, n) for n in range(201)]
    assert metrics.rows_shuffled < 1000


def test_run_state_prunes_payload_columns_and_avoids_sorting_events(spark, small_dir):
    plan = get_executed_plan(events.run_state(spark, small_dir))
    assert not re.search("diagnostic|event_data|stdout_snippet", plan)
    assert "Window" not in plan and "SortAggregate" not in plan


def test_due_deliveries_pushes_down_status_filter(spark, small_dir):
    assert "PushedFilters: [In(status" in get_executed_plan(
        deliveries.due_deliveries(spark, small_dir)
    )


def test_lookup_is_broadcast_only_below_threshold(spark, small_dir):
    runs_df = Tables(spark, small_dir).runs
    assert broadcast_if_small(runs_df, bounded_by=runs_df) is not runs_df
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert broadcast_if_small(runs_df, bounded_by=runs_df) is runs_df


def test_hot_run_and_null_host_keys_are_salted(spark, registry, one_hot_run):
    null_host_df = one_hot_run.withColumn(
        "host", F.when(F.col("seq") < 0, F.col("host"))
    )
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        with_job_df = resolve.resolve_jobs(
            deduplicate_messages(one_hot_run), one_hot_run, registry
        )
        assert get_max_partition_fraction(with_job_df) < 0.3
        with_host_df = resolve.resolve_hosts(
            deduplicate_messages(null_host_df), null_host_df, registry
        )
        assert get_max_partition_fraction(with_host_df) < 0.3


def test_salted_join_distributes_hot_key_without_aqe(spark, one_hot_run):
    lookup_df = create_df(spark, "host string, rack int", [("web-0", 4), ("web-1", 5)])
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_salted(one_hot_run, lookup_df, ["host"], "seq")
        assert get_max_partition_fraction(joined_df) < 0.4
        assert collect_tuples(joined_df.groupBy("rack").count()) == [
            (4, HOT_KEY_ROW_COUNT)
        ]


def test_purge_shuffles_hot_run_payloads_once_without_skew(spark, tmp_path, output):
    random_bytes = Random(0).randbytes
    row_count = 4000
    payload_size = 2000
    data_dir = write_tables(
        tmp_path,
        unified_jobs=[job(1), job(2, status="failed", finished_at=at(0))],
        execution_runs=[run(), run("old", 2)],
        job_event_stream=[
            event(
                n,
                n,
                "TASK_OK",
                "r1" if n else "old",
                stdout_snippet=random_bytes(payload_size // 2).hex(),
            )
            for n in range(row_count)
        ],
    )
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        with work_done(spark) as metrics:
            report = collect_tuples(purge_finished_jobs(spark, data_dir, output=output))
    assert ("job_events", 1, row_count - 1) in report
    assert metrics.bytes_shuffled < 1.2 * row_count * payload_size
    grouped_by_file = spark.read.parquet(f"{output}/job_events.parquet").groupBy(
        "_metadata.file_name"
    )
    assert max(collect_tuples(grouped_by_file.count(), "count"))[0] < 0.3 * row_count


@pytest.mark.parametrize("query", [purge_finished_jobs, events.job_event_log])
def test_events_are_shuffled_once_with_broadcast_disabled(
    spark, tmp_path, output, query
):
    run_count = 100
    row_count = 6000
    hosts = ["web", "db", "gone", None]
    messages = [
        event(
            n,
            n // run_count,
            "TASK_OK",
            f"r{n % run_count}",
            host=hosts[n // run_count % 4],
        )
        for n in range(row_count)
    ]
    data_dir = write_tables(
        tmp_path,
        unified_jobs=[job(1), job(2, status="failed", finished_at=at(0))],
        execution_runs=[run("old", 2), *(run(f"r{n}") for n in range(run_count))],
        job_templates=[JOB_TEMPLATE],
        hosts=[{"id": n, "inventory_id": 3, "name": hosts[n]} for n in range(2)],
        job_event_stream=[event(row_count, 2, "TASK_OK", host="web"), *messages],
    )
    with configured(spark, LARGE_TABLE_CONF), work_done(spark) as metrics:
        log_df = query(spark, data_dir, output=output)
    assert metrics.rows_shuffled < 1.6 * row_count
    if query is purge_finished_jobs:
        log_df = spark.read.parquet(f"{output}/job_events.parquet")
    counts_by_host = dict(collect_tuples(log_df.groupBy("host_id").count()))
    assert counts_by_host == {
        0: row_count // 4,
        1: row_count // 4,
        None: row_count // 2,
    }


def test_replay_does_not_shuffle_already_logged_payloads(spark, tmp_path, output):
    random_bytes = Random(0).randbytes
    row_count = 1000
    payload_size = 4000
    # Use random stdout so that shuffle compression cannot hide the payload size.
    rows = [
        event(n, n, "TASK_OK", stdout_snippet=random_bytes(payload_size // 2).hex())
        for n in range(row_count)
    ]
    tables = Tables(
        spark, write_tables(tmp_path, execution_runs=[run()], job_event_stream=rows)
    )
    projection = Projection(tables, output)
    projection.apply(tables.event_stream.filter(~F.col("seq").isin(1, row_count - 1)))
    with work_done(spark) as metrics:
        assert projection.apply(tables.event_stream).events_projected == 2
    assert metrics.bytes_shuffled < 0.15 * row_count * payload_size


def test_small_batch_on_open_runs_reads_bounded_rows_as_history_grows(spark, tmp_path):
    def measure_rows_read(finished_run_count):
        result_fields = {"host": "web", "diagnostic": '{"outcome":"ok"}'}
        data_dir = write_tables(
            tmp_path / str(finished_run_count),
            execution_runs=[run(f"r{n}", n) for n in range(finished_run_count + 1)],
            unified_jobs=[job(n) for n in range(finished_run_count + 1)],
            job_templates=[JOB_TEMPLATE],
            hosts=[{"id": 1, "inventory_id": 3, "name": "web"}],
            job_event_stream=[
                event(
                    n,
                    1,
                    "JOB_COMPLETED" if n else "JOB_STARTED",
                    f"r{n}",
                    **result_fields,
                )
                for n in range(finished_run_count + 1)
            ],
        )
        projection_args = Tables(spark, data_dir), f"{data_dir}/output"
        Projection(*projection_args).apply(projection_args[0].event_stream)
        new_events = [event(9000, 2, "JOB_COMPLETED", "r0", **result_fields)]
        with work_done(spark) as metrics:
            counters = Projection(*projection_args).apply(
                create_df(spark, schemas.EVENT_MESSAGES, new_events)
            )
        assert counters.terminal_transitions["successful"] == 1
        return metrics.rows_read

    assert max(measure_rows_read(300), measure_rows_read(3000)) < 100


def test_batches_do_not_broadcast_state_that_is_small_only_when_compressed(
    spark, tmp_path, output
):
    random_bytes = Random(0).randbytes
    row_count = 20_000
    key_size = 32
    data_dir = write_tables(
        tmp_path,
        execution_runs=[
            run(),
            *(run(random_bytes(key_size // 2).hex()) for _ in range(row_count)),
        ],
        unified_jobs=[job()],
        notification_deliveries=[
            make_delivery(n, idempotency_key=random_bytes(key_size // 2).hex())
            for n in range(row_count)
        ],
    )
    projection = Projection(Tables(spark, data_dir), output)
    batches = [
        [event(1, 1, "JOB_STARTED")],
        [event(2, 2, "JOB_FAILED"), event(3, 1, "X", "unknown")],
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "300k"}):
        with work_done(spark) as metrics:
            for batch in batches:
                projection.apply(create_df(spark, schemas.EVENT_MESSAGES, batch))
    assert metrics.largest_result < 0.25 * row_count * key_size
    assert projection.counters().terminal_transitions["failed"] == 1
    assert collect_tuples(projection.held_events(), "arrival") == [(3,)]


def test_state_join_distributes_hot_key_across_partitions(spark, one_hot_run):
    state_df = create_df(spark, "host string, rack int", [("web-0", 4), ("web-1", 5)])
    other_hosts_df = create_df(
        spark, "host string, seq long", [("web-1", 0), ("unknown", 0), (None, 0)]
    )
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_state(
            one_hot_run.select("host", "seq").union(other_hosts_df),
            state_df,
            "host",
            "seq",
        )
        assert get_max_partition_fraction(joined_df) < 0.4
        assert dict(collect_tuples(joined_df.groupBy("rack").count())) == {
            4: HOT_KEY_ROW_COUNT,
            5: 1,
            None: 2,
        }


def test_replayer_splits_batches_without_buffering_rows_in_memory(spark, one_hot_run):
    with work_done(spark) as metrics:
        replayer = ArchiveReplayer(one_hot_run.union(one_hot_run))
    assert metrics.peak_memory == 0
    for batch_index in range(replayer.loads):
        replayer.release(batch_index)
        released_df = spark.read.option("recursiveFileLookup", True).parquet(
            replayer.inbox
        )
        row_count, max_arrival = released_df.agg(F.count("*"), F.max("arrival")).first()
        assert row_count == 2 * (max_arrival + 1)
        assert row_count / (2 * HOT_KEY_ROW_COUNT) == pytest.approx(
            (batch_index + 1) / replayer.loads, abs=0.1
        )
    assert row_count == 2 * HOT_KEY_ROW_COUNT


def test_staged_and_logged_payloads_are_compressed(spark, tmp_path, output):
    random_bytes = Random(0).randbytes
    row_count = 1000
    payload_size = 2000
    # Use random hex digits as stdout to mimic IDs and digests.
    rows = [
        event(n, n, "TASK_OK", stdout_snippet=random_bytes(payload_size // 2).hex())
        for n in range(row_count)
    ]
    tables = Tables(
        spark, write_tables(tmp_path, execution_runs=[run()], job_event_stream=rows)
    )
    replayer = ArchiveReplayer(tables.event_stream, loads=1)
    projection = Projection(tables, output)
    replayer.release(0)
    staged_df = spark.read.option("recursiveFileLookup", True).parquet(replayer.inbox)
    assert projection.apply(staged_df).events_projected == row_count
    for stored_df in (staged_df, projection.store.read(EVENT_LOG)):
        paths = [Path(uri.removeprefix("file:")) for uri in stored_df.inputFiles()]
        assert (
            0
            < sum(path.stat().st_size for path in paths)
            < 0.7 * row_count * payload_size
        )


def test_delivery_cycle_does_not_read_settled_deliveries(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        notification_deliveries=[
            make_delivery(-1),
            *(make_delivery(n, status="failed") for n in range(999)),
        ],
        notification_templates=[make_target()],
    )
    worker = deliveries.open_worker(spark, data_dir, output, FixedClock(at(0)))
    worker.ledger.take_in_waiting()
    with work_done(spark) as metrics:
        assert worker.run_cycle() == 1
    assert metrics.rows_read < 50


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_hot_host_key_is_salted(spark, registry, one_hot_run, adaptive):
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": adaptive}):
        resolved_df = resolve.resolve_hosts(
            deduplicate_messages(one_hot_run), one_hot_run, registry
        )
        assert get_max_partition_fraction(resolved_df) < 0.3
        assert collect_tuples(resolved_df.groupBy("host_id").count()) == [
            (1, HOT_KEY_ROW_COUNT)
        ]


def test_sliced_order_distributes_hot_key_across_partitions(spark, one_hot_run):
    with configured(spark, LARGE_TABLE_CONF):
        slices = balanced_slices(one_hot_run, F.col("arrival"))
        order = SlicedOrder(["execution_run_id"], ["arrival"], slices)
        assert (
            get_max_partition_fraction(order.with_row_number(one_hot_run, "place"))
            < 0.3
        )
        assert (
            get_max_partition_fraction(
                order.with_previous(one_hot_run, "before", F.col("seq"))
            )
            < 0.3
        )


def test_small_batch_prunes_large_lookup_tables_at_scan(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        execution_runs=[run(f"r{n}", n) for n in range(2000)],
        unified_jobs=[job(n) for n in range(2000)],
        job_templates=[JOB_TEMPLATE],
        hosts=[{"id": n, "inventory_id": 3, "name": f"web-{n}"} for n in range(2000)],
    )
    batch_df = create_df(
        spark, schemas.EVENT_MESSAGES, [event(1, 1, "TASK_OK", "r7", host="web-9")]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        registry = views.registry(Tables(spark, data_dir)).mentioned_in(batch_df)
        for lookup_df in (registry.runs, registry.jobs, registry.hosts):
            assert (
                "SortMergeJoin" not in get_executed_plan(lookup_df)
                and lookup_df.count() == 1
            )
        resolved_df = resolve.resolve_hosts(batch_df, batch_df, registry)
        assert collect_tuples(resolved_df, "unified_job_id", "host_id") == [(7, 9)]
