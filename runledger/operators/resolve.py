"""Join events to their jobs and hosts, and build event log rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.events import stored_payload, task_outcome
from runledger.operators.dedup import (
    BLOCK_KEY,
    bit_mask,
    deduplicate_by_block,
    with_block,
)
from runledger.operators.joins import (
    aggregate_for_skew_join,
    broadcast_if_small,
    find_hot_keys,
    is_small,
    semi_join,
    shuffle_if_large,
)

# In a shuffle join, at most 2**10 events of one run share a join key.
SALT_BITS = 10


class Registry(NamedTuple):
    """Stored lookup tables used to resolve events."""

    runs: DataFrame
    jobs: DataFrame
    templates: DataFrame
    hosts: DataFrame

    def mentioned_in(self, messages: DataFrame) -> "Registry":
        """Filter large tables to the rows a small batch references, to avoid shuffling them."""
        run_ids = messages.select(F.col("execution_run_id").alias("id"))
        if not is_small(run_ids) or all(
            map(is_small, (self.runs, self.jobs, self.hosts))
        ):
            return self
        runs = semi_join(self.runs, run_ids)
        job_ids = runs.select(F.col("unified_job_id").alias("id"))
        jobs = semi_join(self.jobs, job_ids, bounded_by=run_ids)
        hosts = self.hosts
        if "host" in messages.columns:
            hosts = semi_join(hosts, messages.select(F.col("host").alias("name")))
        return Registry(runs, jobs, self.templates, hosts)


def select_run_ids(runs: DataFrame) -> DataFrame:
    """Return the ``execution_run_id`` of every run."""
    return runs.select(F.col("id").alias("execution_run_id"))


def select_run_jobs(runs: DataFrame) -> DataFrame:
    """Return the ``execution_run_id`` and ``unified_job_id`` of every run."""
    return runs.select(F.col("id").alias("execution_run_id"), "unified_job_id")


def join_run_templates(registry: Registry, *template_tables: DataFrame) -> DataFrame:
    """Join each run to its job's ``unified_job_template_id``, then to each of ``template_tables``.

    Building this lookup per run means that the far more numerous events need only one join.
    """
    jobs = registry.jobs.select(
        F.col("id").alias("unified_job_id"), "unified_job_template_id"
    )
    run_lookup = select_run_jobs(registry.runs).join(jobs, "unified_job_id", "left")
    for table in template_tables:
        run_lookup = run_lookup.join(table, "unified_job_template_id", "left")
    return broadcast_if_small(run_lookup, bounded_by=registry.runs)


def get_template_owners(templates: DataFrame) -> DataFrame:
    """Map each ``unified_job_template_id`` to the ``organization_id`` of its lowest-id template."""
    owner = F.min_by("organization_id", "id").alias("organization_id")
    return aggregate_for_skew_join(templates, ["unified_job_template_id"], owner)


def resolve_jobs(
    events: DataFrame,
    messages: DataFrame,
    registry: Registry,
    *template_tables: DataFrame
) -> DataFrame:
    """Keep the ``events`` of known runs, and add the columns from ``join_run_templates``.

    An event's job id is untrusted and is replaced with its run's. If neither side can be broadcast,
    the join is salted with the upper bits of ``seq``. Salt values come from the events' source
    ``messages``, so short runs are not replicated and hot runs are spread across partitions.
    """
    run_lookup = join_run_templates(registry, *template_tables)
    events = events.drop("unified_job_id")
    salt = F.shiftright("seq", SALT_BITS).alias("salt")
    run_salts = messages.select("execution_run_id", salt)
    if is_small(registry.runs) or is_small(run_salts):
        return events.join(run_lookup, "execution_run_id")
    salted_lookup = run_salts.distinct().join(run_lookup, "execution_run_id")
    return events.select("*", salt).join(salted_lookup, run_salts.columns).drop("salt")


def find_unknown_runs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct ``execution_run_id`` values in ``messages`` that are not registered."""
    run_ids = messages.select("execution_run_id").distinct()
    # Spark would push an anti-join below the ``distinct``, and shuffle a row for every message.
    known_runs = shuffle_if_large(select_run_ids(runs).withColumn("known", F.lit(True)))
    joined = run_ids.join(known_runs, "execution_run_id", "left")
    return joined.filter(F.col("known").isNull()).drop("known")


def build_inventory_scopes(templates: DataFrame) -> DataFrame:
    """Build the host lookup ``scope`` for each ``unified_job_template_id`` with an inventory.

    A scope is a comma-separated list of inventory ids. Templates with the same inventories share
    a scope, so the host lookup holds each host once per scope rather than once per template.
    """
    inventory_ids = F.sort_array(F.collect_set(F.col("inventory_id").cast("string")))
    return aggregate_for_skew_join(
        templates.dropna(subset=["unified_job_template_id", "inventory_id"]),
        ["unified_job_template_id"],
        F.array_join(inventory_ids, ",").alias("scope"),
    )


def build_host_lookup(scopes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the lowest ``host_id`` for each ``scope`` and non-empty ``host`` name."""
    inventory_ids = F.split("scope", ",").cast("array<bigint>")
    scope_inventories = (
        scopes.select("scope")
        .distinct()
        .withColumn("inventory_id", F.explode(inventory_ids))
    )
    return aggregate_for_skew_join(
        hosts.filter(F.col("name") != "").join(scope_inventories, "inventory_id"),
        ["scope", F.col("name").alias("host")],
        F.min("id").alias("host_id"),
    )


def resolve_hosts(
    events: DataFrame, messages: DataFrame, registry: Registry
) -> DataFrame:
    """Apply ``resolve_jobs``, and add ``host_id`` by exact name match in the job's inventories.

    Unmatched events are kept with a null id, and the join never duplicates events. If the hosts
    table is too large to broadcast, the most frequent host names in ``messages`` are salted.
    """
    scopes = build_inventory_scopes(registry.templates)
    scoped_events = resolve_jobs(events, messages, registry, scopes)
    has_host = F.col("host") != ""
    host_lookup = build_host_lookup(scopes, registry.hosts)
    if is_small(registry.hosts):
        return scoped_events.join(host_lookup, ["scope", "host"], "left").drop("scope")
    # The many events without a host or scope would skew the join, so they bypass the shuffle.
    needs_lookup = (has_host & F.col("scope").isNotNull()).eqNullSafe(True)
    hot_hosts = find_hot_keys(messages.filter(has_host), "host", 1 << SALT_BITS)
    num_salts = F.coalesce("salts", F.lit(1))
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_hosts = (
        host_lookup.join(hot_hosts, "host", "left")
        .withColumn("salt", salt_values)
        .drop("salts")
    )
    return (
        scoped_events.filter(needs_lookup)
        .join(hot_hosts, "host", "left")
        .withColumn("salt", F.pmod(F.hash("execution_run_id", "seq"), num_salts))
        .join(salted_hosts, ["scope", "host", "salt"], "left")
        .unionByName(scoped_events.filter(~needs_lookup), allowMissingColumns=True)
        .drop("scope", "salt", "salts")
    )


def collect_hosts_per_block(messages: DataFrame) -> DataFrame:
    """Return the lowest ``seq`` and the distinct ``hosts`` for each run and block.

    Expects ``messages`` to have passed through ``deduplicate_hot_blocks``.
    """
    blocks = with_block(messages).groupBy(*BLOCK_KEY)
    return blocks.agg(F.min("seq").alias("seq"), F.collect_set("host").alias("hosts"))


def resolve_blocks(
    block_hosts: DataFrame, seen_blocks: DataFrame, registry: Registry
) -> DataFrame:
    """Apply ``resolve_hosts`` to ``collect_hosts_per_block`` rows, which are far fewer than events.

    Each block of a known run gets its job, the matched ``host_names`` with their ``host_ids``,
    and the ``bits`` bitmap of its keys already recorded in ``seen_blocks``.
    """
    host_names = block_hosts.select(
        *BLOCK_KEY, "seq", F.explode_outer("hosts").alias("host")
    )
    # Spark's size estimate ignores the explode, so it would broadcast the names without the hint.
    resolved = resolve_hosts(host_names.hint("merge"), host_names, registry).withColumn(
        "known", F.lit(True)
    )
    host_match = F.when(F.col("host_id").isNotNull(), F.struct("host", "host_id"))
    return (
        resolved.unionByName(seen_blocks, allowMissingColumns=True)
        .groupBy(*BLOCK_KEY)
        .agg(
            F.bool_or("known").alias("known"),
            F.min("unified_job_id").alias("unified_job_id"),
            F.bit_or("bits").alias("bits"),
            F.collect_list(host_match).alias("matches"),
        )
        .filter("known")
        .withColumns(
            {"host_names": F.col("matches.host"), "host_ids": F.col("matches.host_id")}
        )
        .drop("known", "matches")
    )


def with_outcome(messages: DataFrame) -> DataFrame:
    """Add the task ``outcome``. Call this before a shuffle so the JSON column can be pruned."""
    return messages.withColumn("outcome", task_outcome(F.col("diagnostic")))


def with_stored_payload(messages: DataFrame) -> DataFrame:
    """Reduce ``event_data`` and ``diagnostic`` to the single ``event_data`` stored in the log."""
    payload = stored_payload(F.col("diagnostic"), F.col("event_data"))
    return messages.withColumn("event_data", payload).drop("diagnostic")


def build_event_log_rows(
    messages: DataFrame, blocks: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build event log rows from the first occurrence of each unseen message.

    Expects ``messages`` from ``deduplicate_hot_blocks`` and ``blocks`` from ``resolve_blocks``.
    ``extra_columns`` are passed through from ``blocks``. Events are shuffled and sorted once, by
    run and block, which is not a skewed key.
    """
    fallback_data = F.when(F.col("diagnostic").isNull(), F.col("event_data"))
    events = deduplicate_by_block(messages.withColumn("event_data", fallback_data))
    is_unseen = (
        F.coalesce(bit_mask(F.col("seq")).bitwiseAND(F.col("bits")), F.lit(0)) == 0
    )
    host_position = F.array_position("host_names", F.col("host")).cast("int")
    new_events = (
        events.drop("unified_job_id")
        .join(blocks.hint("merge"), BLOCK_KEY)
        .filter(is_unseen)
        .withColumn("host_id", F.get("host_ids", host_position - 1))
    )
    log_rows = with_stored_payload(with_outcome(new_events)).withColumnRenamed(
        "ts", "created_at"
    )
    return log_rows.select(*schemas.STORED_EVENT_LOG.names, *extra_columns)


def build_chunk_index_rows(chunks: DataFrame) -> DataFrame:
    """Convert chunk pointers to the chunk index schema."""
    return chunks.withColumnRenamed("ts", "created_at").select(
        *schemas.CHUNK_INDEX.names
    )
