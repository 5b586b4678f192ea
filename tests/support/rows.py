"""Builders for small test tables. Columns omitted from a row default to null."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.defaults import SNAPSHOT_AT
from runledger.session import create_small_dataframe
from runledger.sources.tables import INPUT_SCHEMAS


def at(seconds: float) -> datetime:
    """Return the snapshot timestamp offset by the given number of seconds."""
    return SNAPSHOT_AT + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_dataframe(spark, values, schema)


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    assert {name for row in rows for name in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    temp_path.replace(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to the data directory. Omitted tables are written empty."""
    assert set(tables) <= set(INPUT_SCHEMAS)
    for name, schema in INPUT_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def to_json_line(row: dict) -> str:
    non_null_fields = {name: value for name, value in row.items() if value is not None}
    return json.dumps(non_null_fields, default=datetime.isoformat, ensure_ascii=False)


def event(arrival: int, seq: int, event_type: str, run: str = "r1", **more) -> dict:
    key = {"arrival": arrival, "execution_run_id": run, "seq": seq}
    return (
        key
        | {"event_type": event_type, "ts": at(arrival), "received_at": at(arrival)}
        | more
    )


def chunk(arrival: int, seq: int, run: str = "r1", **more) -> dict:
    key = {"arrival": arrival, "execution_run_id": run, "seq": seq}
    storage_ref = {"storage_key": f"logs/{arrival}", "byte_length": 10}
    return key | storage_ref | {"ts": at(arrival), "received_at": at(arrival)} | more


def run(run_id: str = "r1", job: int = 1, state: str = "pending", **more) -> dict:
    return {
        "id": run_id,
        "unified_job_id": job,
        "state": state,
        "last_event_seq": 0,
    } | more


def job(
    job_id: int = 1, template: int | None = 70, status: str = "pending", **more
) -> dict:
    return {"id": job_id, "unified_job_template_id": template, "status": status} | more


def make_target(target_id: int = 5, **more) -> dict:
    return {
        "id": target_id,
        "name": "ops",
        "notification_type": "webhook",
        "config": "{}",
    } | more


def policy(
    policy_id: int, event_name: str, resource_kind: str = "job_template", **more
) -> dict:
    resource = {"resource_type": resource_kind, "resource_id": 7, "event": event_name}
    return (
        {"id": policy_id, "organization_id": 1, "notification_template_id": 5}
        | resource
        | more
    )


def make_delivery(delivery_id: int = 1, **more) -> dict:
    return {
        "id": delivery_id,
        "idempotency_key": f"key-{delivery_id}",
        "notification_template_id": 5,
        "event": "success",
        "subject_id": 1,
        "subject_name": "Deploy",
        "subject_kind": "job",
        "status": "pending",
        "attempt_count": 0,
        "max_attempts": 5,
        "next_attempt_at": at(0),
    } | more


JOB_TEMPLATE = {
    "id": 7,
    "unified_job_template_id": 70,
    "inventory_id": 3,
    "organization_id": 1,
}
INVENTORY_SOURCE = {
    "id": 7,
    "name": "cloud scan",
    "inventory_id": 3,
    "organization_name": "Ops",
}
