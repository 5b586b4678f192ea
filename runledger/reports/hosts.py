"""Reports on host health and host usage across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.text import lower_ascii
from runledger.functions.times import micros, utc_date
from runledger.operators import resolve
from runledger.operators.components import components_by_shared_value
from runledger.operators.intervals import find_bad_streaks, overlapping_pairs
from runledger.operators.joins import aggregate_for_skew_join
from runledger.operators.ordered import SlicedOrder, balanced_slices
from runledger.operators.summaries import host_results
from runledger.plans import views
from runledger.reports import TEMPLATE_ID
from runledger.sources.files import materialize, resolve_output_dir, write_table
from runledger.sources.tables import Tables
from runledger.vocabulary import FAILURE_OUTCOMES, SUCCESS_OUTCOMES

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14


def unmatched_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event host names not found in the job's inventories, with the likely reason."""
    tables = Tables(spark, data_dir)
    hosts = tables.hosts
    scopes = resolve.build_inventory_scopes(tables.templates)
    unmatched_counts = (
        views.hosted_events(tables)
        .filter((F.col("host") != "") & F.col("host_id").isNull())
        .groupBy(TEMPLATE_ID, "host")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("execution_run_id").alias("runs"),
        )
    )
    # The brackets prevent an all-space name from being treated as empty after trimming.
    normalized_names = {
        col_name: F.concat(F.lit("["), lower_ascii(F.trim(col_name)), F.lit("]"))
        for col_name in ("name", "host")
    }
    suggestions = resolve.build_host_lookup(
        scopes, hosts.withColumn("name", normalized_names["name"])
    ).withColumnsRenamed({"host": "spelling", "host_id": "suggested_host_id"})
    known_names = aggregate_for_skew_join(
        hosts, [F.col("name").alias("host")], F.lit(True).alias("exists")
    )
    reason = (
        F.when(F.col("scope").isNull(), "no_inventory")
        .when(F.col("suggested_host_id").isNotNull(), "spelling")
        .when(F.col("exists"), "other_inventory")
        .otherwise("unknown")
    )
    return (
        unmatched_counts.join(scopes, TEMPLATE_ID, "left")
        .withColumn("spelling", normalized_names["host"])
        .join(suggestions, ["scope", "spelling"], "left")
        .join(known_names, "host", "left")
        .select(
            TEMPLATE_ID,
            "host",
            "events",
            "runs",
            "suggested_host_id",
            reason.alias("reason"),
        )
    )


def host_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inventory host with its latest result, if any, and its last success time."""
    tables = Tables(spark, data_dir)
    result = F.struct("ts", "arrival", "outcome", "unified_job_id")
    success_ts = F.when(F.col("outcome").isin(*SUCCESS_OUTCOMES), F.col("ts"))
    host_stats = (
        host_results(views.get_matched_host_events(tables))
        .groupBy("host_id")
        .agg(
            F.count_distinct("unified_job_id").alias("jobs"),
            F.max(result).alias("latest"),
            F.max(success_ts).alias("last_good_at"),
        )
    )
    return (
        tables.hosts.withColumnRenamed("id", "host_id")
        .join(host_stats, "host_id", "left")
        .select(
            "host_id",
            "inventory_id",
            F.coalesce("jobs", F.lit(0)).alias("jobs"),
            F.col("latest.outcome").alias("last_outcome"),
            F.col("latest.unified_job_id").alias("last_job_id"),
            F.col("latest.ts").alias("last_event_at"),
            "last_good_at",
        )
    )


def host_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's periods of consecutive ``unreachable`` results, with the recovery time."""
    is_unreachable = F.col("bad")
    results = materialize(
        host_results(views.get_matched_host_events(Tables(spark, data_dir)))
        .withColumn("bad", F.col("outcome") == "unreachable")
        .withColumn("run", F.when(is_unreachable, F.col("execution_run_id")))
        .select("host_id", "ts", "arrival", "bad", "run")
    )
    slices = balanced_slices(results, micros("ts"), F.col("arrival"))
    aggregations = [
        F.min("ts").alias("first_at"),
        F.max(F.when(is_unreachable, F.col("ts"))).alias("last_at"),
        F.count_if(is_unreachable).alias("events"),
        F.count_distinct("run").alias("runs"),
        F.max(F.when(~is_unreachable, F.col("ts"))).alias("recovered_at"),
    ]
    outages = find_bad_streaks(
        results,
        SlicedOrder(["host_id"], ["ts", "arrival"], slices),
        aggregations,
        F.lit(True),
    )
    return outages.select(
        "host_id", "outage", "first_at", "last_at", "events", "runs", "recovered_at"
    )


def overlapping_host_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of runs that were active on the same host at once, with the overlap interval."""
    run_intervals = (
        views.get_matched_host_events(Tables(spark, data_dir))
        .groupBy("host_id", F.col("execution_run_id").alias("run"))
        .agg(F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
    )
    return overlapping_pairs(run_intervals, "host_id", "run").select(
        "host_id",
        F.least("earlier.run", "later.run").alias("run_a"),
        F.greatest("earlier.run", "later.run").alias("run_b"),
        F.col("later.first_at").alias("overlap_from"),
        F.least("earlier.last_at", "later.last_at").alias("overlap_to"),
    )


def failing_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into connected components, linked by failures in the same run on the same day."""
    failures = materialize(
        host_results(views.get_matched_host_events(Tables(spark, data_dir)))
        .filter(F.col("outcome").isin(*FAILURE_OUTCOMES))
        .groupBy("host_id", "execution_run_id", utc_date("ts").alias("day"))
        .count()
    )
    components = components_by_shared_value(
        failures, "host_id", shared=["execution_run_id", "day"]
    )
    non_root_counts = aggregate_for_skew_join(
        components, ["group_id"], F.count("*").alias("followers")
    )
    return (
        failures.groupBy("host_id")
        .agg(F.sum("count").alias("failures"))
        .join(components, "host_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "host_id"))
        .join(non_root_counts, "group_id", "left")
        .select(
            "host_id",
            "failures",
            "group_id",
            (F.coalesce("followers", F.lit(0)) + 1).alias("group_size"),
        )
    )


def approx_active_hosts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate each organization's distinct active hosts per day and trailing week.

    One sketch per organization and day is written to ``daily_host_sketches``. The sketches can be
    merged over any date range with ``hll_union_agg``, without rescanning the events.
    """
    tables = Tables(spark, data_dir)
    host_events = views.get_distinct_events(tables).filter(F.col("host") != "")
    sketches = write_table(
        views.join_known_runs(
            tables, host_events, resolve.get_template_owners(tables.templates)
        )
        .groupBy("organization_id", utc_date("ts").alias("day"))
        .agg(F.hll_sketch_agg("host", SKETCH_PRECISION).alias("sketch")),
        resolve_output_dir(spark, output),
        "daily_host_sketches",
    )
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("organization_id", F.date_add("day", F.col("age")).alias("day"))
        .agg(
            F.max(daily_estimate).alias("hosts_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("hosts_week"),
        )
        .filter(F.col("hosts_day").isNotNull())
    )
