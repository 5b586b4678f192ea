"""Schemas of the input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType(schema.fields + columns(**types).fields)


EVENT_MESSAGES = columns(
    arrival=BIGINT,
    execution_run_id=STRING,
    seq=BIGINT,
    unified_job_id=BIGINT,
    event_type=STRING,
    ts=TIMESTAMP,
    host=STRING,
    task_name=STRING,
    play_name=STRING,
    event_data=STRING,
    diagnostic=STRING,
    stdout_snippet=STRING,
    received_at=TIMESTAMP,
)

CHUNK_MESSAGES = columns(
    arrival=BIGINT,
    execution_run_id=STRING,
    seq=BIGINT,
    storage_key=STRING,
    byte_length=BIGINT,
    ts=TIMESTAMP,
    received_at=TIMESTAMP,
)

RUNS = columns(
    id=STRING,
    unified_job_id=BIGINT,
    state=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    last_event_seq=BIGINT,
)

JOBS = columns(
    id=BIGINT,
    unified_job_template_id=BIGINT,
    name=STRING,
    status=STRING,
    job_args=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
)

TEMPLATES = columns(
    id=BIGINT,
    unified_job_template_id=BIGINT,
    inventory_id=BIGINT,
    organization_id=BIGINT,
    name=STRING,
    playbook=STRING,
)

HOSTS = columns(id=BIGINT, inventory_id=BIGINT, name=STRING)

INVENTORY_SOURCES = columns(
    id=BIGINT,
    inventory_id=BIGINT,
    name=STRING,
    inventory_name=STRING,
    organization_id=BIGINT,
    organization_name=STRING,
)

TARGETS = columns(
    id=BIGINT,
    organization_id=BIGINT,
    name=STRING,
    notification_type=STRING,
    config=STRING,
)

POLICIES = columns(
    id=BIGINT,
    organization_id=BIGINT,
    team_id=BIGINT,
    notification_template_id=BIGINT,
    resource_type=STRING,
    resource_id=BIGINT,
    event=STRING,
)

DELIVERIES = columns(
    id=BIGINT,
    idempotency_key=STRING,
    organization_id=BIGINT,
    team_id=BIGINT,
    notification_policy_id=BIGINT,
    notification_template_id=BIGINT,
    target_name=STRING,
    target_type=STRING,
    resource_type=STRING,
    resource_id=BIGINT,
    event=STRING,
    occurrence_type=STRING,
    occurrence_id=STRING,
    subject_id=BIGINT,
    subject_name=STRING,
    subject_kind=STRING,
    status=STRING,
    attempt_count=INT,
    max_attempts=INT,
    next_attempt_at=TIMESTAMP,
    first_attempt_at=TIMESTAMP,
    last_attempt_at=TIMESTAMP,
    lease_owner=STRING,
    lease_expires_at=TIMESTAMP,
    delivered_at=TIMESTAMP,
    failed_at=TIMESTAMP,
    failure_code=STRING,
    failure_reason=STRING,
    updated_at=TIMESTAMP,
)

ATTEMPTS = columns(
    delivery_id=BIGINT,
    attempt_number=INT,
    outcome=STRING,
    failure_code=STRING,
    failure_reason=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
)

SEND_RESULTS = columns(
    arrival=BIGINT,
    delivery_id=BIGINT,
    attempt_number=INT,
    lease_owner=STRING,
    error_kind=STRING,
    failure_code=STRING,
    failure_reason=STRING,
    retryable=BOOLEAN,
)

EVENT_LOG = columns(
    unified_job_id=BIGINT,
    execution_run_id=STRING,
    seq=BIGINT,
    event_type=STRING,
    host_id=BIGINT,
    task_name=STRING,
    play_name=STRING,
    event_data=STRING,
    stdout_snippet=STRING,
    created_at=TIMESTAMP,
)

# The stored event log includes the columns needed to derive every other table from it.
STORED_EVENT_LOG = extend_schema(
    EVENT_LOG, arrival=BIGINT, received_at=TIMESTAMP, outcome=STRING
)

# A database export of the event log. Within a run, ids increase in write order.
EXPORTED_EVENT_LOG = extend_schema(EVENT_LOG, id=BIGINT)

# `registered` is a hash of the row in the scheduler's table as of the last merge.
PROJECTED_RUNS = extend_schema(RUNS, registered=BIGINT)
PROJECTED_JOBS = extend_schema(JOBS, registered=BIGINT)

EXTERNAL_CHANGES = columns(
    id=STRING,
    unified_job_id=BIGINT,
    state=STRING,
    finished_at=TIMESTAMP,
    verdict=STRING,
)

# Deliveries queued by the projection have no id yet and carry their source event's `arrival`.
QUEUED_DELIVERIES = extend_schema(DELIVERIES, arrival=BIGINT)

# A delivery's latest claim stores the values it overwrote so that it can be rolled back.
CLAIM_OVERWRITTEN_COLUMNS = (
    "status",
    "first_attempt_at",
    "last_attempt_at",
    "failure_code",
    "failure_reason",
)
CLAIM = StructType(
    columns(name=STRING).fields
    + [DELIVERIES[name] for name in CLAIM_OVERWRITTEN_COLUMNS]
)
LEDGER_DELIVERIES = extend_schema(DELIVERIES, claim=CLAIM)

CHUNK_INDEX = columns(
    execution_run_id=STRING,
    seq=BIGINT,
    storage_key=STRING,
    byte_length=BIGINT,
    created_at=TIMESTAMP,
)

HOST_SUMMARIES = columns(
    unified_job_id=BIGINT,
    host_id=BIGINT,
    changed=BIGINT,
    failed=BIGINT,
    ok=BIGINT,
    skipped=BIGINT,
    unreachable=BIGINT,
    last_event_at=TIMESTAMP,
)

TRANSITIONS = columns(
    execution_run_id=STRING,
    seq=BIGINT,
    unified_job_id=BIGINT,
    from_state=STRING,
    to_state=STRING,
    terminal=BOOLEAN,
    notification_event=STRING,
    ts=TIMESTAMP,
    arrival=BIGINT,
)

# Bitmap of the sequence numbers seen for a run, in blocks of 64 consecutive numbers.
KEY_BLOCKS = columns(execution_run_id=STRING, block=BIGINT, bits=BIGINT)
