"""Build queued outbox deliveries from accepted transitions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.deliveries import (
    idempotency_key,
    occurrence_id,
    run_id_from_occurrence,
)
from runledger.functions.json_text import integer_member
from runledger.functions.times import TimestampLike, as_timestamp
from runledger.operators.dedup import first_per_key
from runledger.operators.joins import (
    KEY_EXPANSION,
    is_small,
    semi_join,
    shuffle_if_large,
    push_down_keys,
)
from runledger.vocabulary import MAX_ATTEMPTS, MAX_SUBJECT_NAME_LENGTH

# Ids above this value are generated only here, so they cannot collide with another producer's
# counter. They are allocated in interleaved buckets, each of which is numbered independently.
MAX_EXTERNAL_ID = 1 << 62
NUM_ID_BUCKETS = 1 << 16


def _extract_inventory_source_id() -> Column:
    return integer_member(F.col("job_args"), "inventory_source_id")


def resolve_job_resources(
    jobs: DataFrame, templates: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return one row per job and referenced template, with the inventory source from its args."""
    template_ids = templates.select(
        "unified_job_template_id", F.col("id").alias("job_template_id")
    )
    source_lookup = sources.withColumnsRenamed(
        {"id": "inventory_source_id", "name": "source_name"}
    )
    return (
        jobs.select(
            F.col("id").alias("unified_job_id"),
            "unified_job_template_id",
            _extract_inventory_source_id().alias("wanted_source"),
        )
        .join(template_ids, "unified_job_template_id", "left")
        .join(
            source_lookup,
            F.col("wanted_source") == F.col("inventory_source_id"),
            "left",
        )
        .select(
            "unified_job_id",
            "job_template_id",
            "inventory_source_id",
            "source_name",
            "inventory_id",
            "inventory_name",
            "organization_id",
            "organization_name",
        )
    )


def build_subscriptions(
    policies: DataFrame, targets: DataFrame, templates: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the policies that job events can trigger.

    These have no team and reference an existing resource and target. The join key is
    ``(resource_type, link_id, event)``, where ``link_id`` is the id a job uses to reference the
    resource. Only the name and type of each target are selected; its config is never read.
    """
    resources = templates.select(
        F.lit("job_template").alias("resource_type"),
        F.col("id").alias("resource_id"),
        F.col("unified_job_template_id").alias("link_id"),
    ).unionByName(
        sources.select(
            F.lit("inventory_source").alias("resource_type"),
            F.col("id").alias("resource_id"),
            F.col("id").alias("link_id"),
            F.concat("organization_name", F.lit(" / "), "name").alias("source_title"),
        ),
        allowMissingColumns=True,
    )
    target_lookup = targets.select(
        F.col("id").alias("notification_template_id"),
        F.col("name").alias("target_name"),
        F.col("notification_type").alias("target_type"),
    )
    return (
        policies.filter(F.col("team_id").isNull())
        .withColumnRenamed("id", "notification_policy_id")
        .join(resources, ["resource_type", "resource_id"])
        .join(target_lookup, "notification_template_id")
    )


def filter_notifiable_transitions(transitions: DataFrame) -> DataFrame:
    """Keep the transitions that have a ``notification_event``, renaming it to ``event``."""
    return transitions.withColumnRenamed("notification_event", "event").filter(
        F.col("event").isNotNull()
    )


def match_policies(
    occurrences: DataFrame, jobs: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Join rows that have ``unified_job_id`` and ``event`` to their matching ``subscriptions``.

    A job can match on its template or its inventory source. Exploding both links into rows turns
    that OR condition into an equi-join.
    """
    links = F.create_map(
        F.lit("job_template"),
        F.col("unified_job_template_id"),
        F.lit("inventory_source"),
        _extract_inventory_source_id(),
    )
    exploded_links = F.explode(links).alias("resource_type", "link_id")
    job_lookup = jobs.select(
        F.col("id").alias("unified_job_id"),
        F.col("name").alias("job_name"),
        "unified_job_template_id",
        "job_args",
    )
    return (
        occurrences.join(job_lookup, "unified_job_id")
        .select(*occurrences.columns, "job_name", exploded_links)
        .join(subscriptions, ["resource_type", "link_id", "event"])
        .drop("link_id")
    )


def add_notification_identity(matches: DataFrame) -> DataFrame:
    """Add the idempotency key, occurrence and subject columns to each transition-policy match."""
    occurrence = occurrence_id(F.col("execution_run_id"), F.col("seq"))
    is_sync = F.col("resource_type") == "inventory_source"
    subject = F.when(is_sync, F.col("source_title")).otherwise(F.col("job_name"))
    return matches.withColumns(
        {
            "idempotency_key": idempotency_key(
                occurrence, F.col("notification_policy_id")
            ),
            "occurrence_type": F.lit("job_event"),
            "occurrence_id": occurrence,
            "subject_id": F.col("unified_job_id"),
            "subject_name": F.substring(subject, 1, MAX_SUBJECT_NAME_LENGTH),
            "subject_kind": F.when(is_sync, "inventory sync").otherwise("job"),
        }
    )


def find_unqueued_notifications(
    transitions: DataFrame, jobs: DataFrame, subscriptions: DataFrame, outbox: DataFrame
) -> DataFrame:
    """Return the notifications for these transitions whose idempotency key is not in the outbox.

    For a small batch, a large outbox is first filtered to the batch's keys, so only one of its
    columns is scanned and it is never shuffled.
    """
    notifications = add_notification_identity(
        match_policies(filter_notifiable_transitions(transitions), jobs, subscriptions)
    )
    queued_keys = outbox.select("idempotency_key")
    if is_small(transitions) and not is_small(queued_keys, KEY_EXPANSION):
        queued_keys = semi_join(
            queued_keys, notifications.select("idempotency_key"), bounded_by=transitions
        )
    return notifications.join(
        shuffle_if_large(queued_keys), "idempotency_key", "left_anti"
    )


def build_pending_deliveries(
    notifications: DataFrame, now: TimestampLike, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Convert notifications to outbox rows that are due immediately.

    Ids are assigned later by ``deduplicate_and_assign_ids``.
    """
    deliveries = notifications.withColumns(
        {
            "status": F.lit("pending"),
            "attempt_count": F.lit(0),
            "max_attempts": F.lit(max_attempts),
            "next_attempt_at": as_timestamp(now),
            "updated_at": as_timestamp(now),
        }
    )
    return deliveries.to(schemas.QUEUED_DELIVERIES)


def _find_existing_values(
    existing: DataFrame, incoming: DataFrame, col_name: str
) -> DataFrame:
    values = incoming.select(col_name).dropna()
    return semi_join(push_down_keys(existing.select(col_name), values), values)


def deduplicate_and_assign_ids(
    batches: Sequence[DataFrame], existing: DataFrame, max_id: Column
) -> DataFrame:
    """Return the deliveries whose idempotency key is not in ``existing``, each with a unique id.

    Duplicate keys are resolved by earliest batch, then lowest id. A row keeps its id unless that id
    is null, already in use or above ``MAX_EXTERNAL_ID``. Generated ids are greater than ``max_id``
    and follow the order of each run's transitions.
    """
    indexed_batches = (
        batch.to(schemas.QUEUED_DELIVERIES).withColumn("load", F.lit(index))
        for index, batch in enumerate(batches)
    )
    incoming = reduce(DataFrame.union, indexed_batches)
    key = F.col("idempotency_key")
    used_ids = _find_existing_values(existing, incoming, "id").withColumn(
        "taken", F.lit(True)
    )
    id_window = Window.partitionBy("id", F.when(F.col("id").isNull(), key)).orderBy(
        "load", key
    )
    is_id_available = F.col("taken").isNull() & (F.row_number().over(id_window) == 1)
    run_id = F.when(
        F.col("arrival").isNotNull(), run_id_from_occurrence(F.col("occurrence_id"))
    )
    bucket = F.pmod(F.xxhash64(F.coalesce(run_id, key)), F.lit(NUM_ID_BUCKETS))
    row_num = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("arrival", key))
        .cast("bigint")
    )
    generated_id = F.greatest(max_id, F.lit(MAX_EXTERNAL_ID)) + F.col("offset")
    return (
        first_per_key(incoming, [key], "load", F.asc_nulls_last("id"))
        .join(
            _find_existing_values(existing, incoming, "idempotency_key"),
            "idempotency_key",
            "left_anti",
        )
        .join(used_ids, "id", "left")
        .withColumn(
            "id",
            F.when(is_id_available & (F.col("id") <= MAX_EXTERNAL_ID), F.col("id")),
        )
        .withColumn("offset", row_num * NUM_ID_BUCKETS - bucket)
        .withColumn("id", F.coalesce("id", generated_id))
        .select(*schemas.DELIVERIES.names)
    )
