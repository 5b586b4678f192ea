"""Generate small random tables of valid edge-case input.

All data, including the malformed JSON and error messages, is synthetic. Values are sampled from
small pools so that ties, duplicates, dangling foreign keys and boundary values are common.
Timestamps are out of order relative to arrival, and the data is skewed: one run, host, job and
target each account for a large share of rows.
"""

import random
from datetime import datetime
from pathlib import Path

from runledger.functions.times import DAY, HOUR
from tests.support.rows import at, job, run, write_tables

EVENT_TYPES = (
    ["TASK_OK"] * 24
    + ["TASK_STARTED"] * 10
    + ["TASK_FAILED"] * 6
    + ["HOST_UNREACHABLE", "JOB_FAILED ", "job_completed", ""]
    + ["JOB_STARTED"] * 5
    + ["JOB_COMPLETED"] * 3
    + ["JOB_FAILED", "JOB_FAILED", "JOB_CANCELED"]
)
HOST_NAMES = ["web-1"] * 6 + [
    "web-2",
    "db-1",
    "db-2",
    "WEB-1",
    " web-2 ",
    "É",
    "é",
    " ",
    "",
    None,
]
TASK_NAMES = ["install"] * 4 + ["restart", "Restart", "～", "\U0001f680", "", None]
OUTCOMES = [
    "ok",
    "changed",
    "changed",
    "changed",
    "failed",
    "unreachable",
    "skipped",
    "OK",
    "",
]
DIAGNOSTICS = [f'{{"outcome":"{outcome}"}}' for outcome in OUTCOMES] * 4 + [
    None,
    '{ "scope": "task", "outcome" : "failed" }',
    '{"previous":{"outcome":"failed"},"outcome":"\\u006fk"}',
    '{"previous":{"outcome":"failed"}}',
    '{"outcome":"failed"',
    '{"outcome":"failed"} and more',
    '{"outcome":["failed"]}',
    '[{"outcome":"failed"}]',
    "{'outcome':'failed'}",
    "null",
    "",
]
EVENT_DATA = [
    None,
    "{}",
    '{"rc":0,"load":1.5e3,"ok":true}',
    '{"rc":"0","tags":["a"],"trace":{"span":1,"span":2},"signal":null}',
    '{"a.b":1,"a/b":"{","\\u00e9":"true","":"\\"","$":false,"RC":-1}',
    '{"rc":1,"rc":2}',
    ' { "note" : "x,\\"y\\":1" } ',
    '{"note":"a,b:c","x,y":"]"}',
    '{"rc":',
    "[1]",
    "null",
    '"text"',
    "",
]
OUTPUTS = [
    None,
    "",
    "Step 12 FAILED\nsecond line",
    "step  7\tfailed \r\n",
    "\x1b[31;1mStep 3 failed\x1b[0m",
    "ÉCHEC ٣ \x1b[K",
    "\nblank first line",
    "long " * 400,
]
JOB_ARGS = [None, "{}", "[]", "{", '{"vars":{"inventory_source_id":1}}'] + [
    f'{{"inventory_source_id": {value}}}'
    for value in (1, 1, 2, 3, 9, '"1"', "1.0", "1.5", "true", "null", "[1]", 2**64)
]
RUN_STATES = ["pending"] * 5 + [
    "running",
    "lost",
    "reconciling",
    "queued",
    "failed",
    "canceled",
]
NOTIFICATIONS = ["started", "success", "error"] * 3 + ["approval", "timeout", "Error"]
STATUSES = [
    "pending",
    "retrying",
    "sending",
    "sending",
    "delivered",
    "failed",
    "Pending",
]
ATTEMPT_OUTCOMES = ["delivered", "permanent_failure", "lost"] + [
    "transient_failure"
] * 4
WORKERS = ["w1", "w1", "w1", "w2", None]
CODES = ["busy", "refused", "worker_lease_expired", "", None]


def _generate_stream_rows(
    rng: random.Random, run_ids: list[str], num_rows: int, make_payload
) -> list[dict]:
    def random_timestamp() -> datetime:
        day = rng.choice([0, 0, 0, 1, 14, 14, 21, 28])
        second = rng.choice([-HOUR, -1, 0, 0, 1, 61, 300, 300.000001, 600, 900, HOUR])
        return at(day * DAY + second + rng.choice([0, 0, rng.uniform(0, 2000)]))

    rows = []
    for arrival in rng.sample(range(-50, num_rows * 9), num_rows):
        run_id = rng.choice([run_ids[0], rng.choice(run_ids), rng.choice(run_ids)])
        seq = rng.randint(-1, 40)
        if run_id == run_ids[0]:
            seq = rng.choice([0, 50, 100, 2**14, 2**15, 2**40]) + rng.randint(-70, 70)
        ts = random_timestamp()
        key = {"arrival": arrival, "execution_run_id": run_id, "seq": seq}
        rows.append(
            key
            | {"ts": ts, "received_at": rng.choice([ts, random_timestamp()])}
            | make_payload()
        )
    originals = rng.sample(rows, num_rows // 20)
    redelivered = [
        row | {"arrival": num_rows * 9 + n} for n, row in enumerate(originals)
    ]
    rows += redelivered + rng.choices(rows, k=num_rows // 10) + [rows[0]] * 50
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_time_near_snapshot() -> datetime | None:
        return choice(
            [None, *map(at, (-DAY - 1, -DAY, -HOUR, -30.5, 0, 0, 20, 46, 500))]
        )

    def generate_run(run_id: str) -> dict:
        start_offset = choice([-20, -20, -3, 0, 14]) * DAY + choice(
            [0, 1800, rng.uniform(0, 9000)]
        )
        duration = choice([-5, 0, 60, 61, 62.5, 63, 64, 1800, 3 * HOUR])
        return {
            "id": run_id,
            "unified_job_id": choice([1, rng.randint(1, 45), rng.randint(1, 45)]),
            "state": choice(RUN_STATES + ["successful"] * 5),
            "started_at": choice([None, at(start_offset), at(start_offset)]),
            "finished_at": choice(
                [None, at(start_offset + duration), at(start_offset + duration)]
            ),
            "last_event_seq": choice([None, 0, 30]),
        }

    def generate_delivery(delivery_id: int) -> dict:
        occurrence = f"{choice(run_ids)}:{rng.randint(1, 40)}"
        policy_id = rng.randint(1, 70)
        return {
            "id": delivery_id,
            "idempotency_key": f"job-event:{occurrence}:policy:{policy_id}",
            "organization_id": choice([1, 2, None]),
            "notification_policy_id": choice([policy_id, None]),
            "notification_template_id": choice([1, 1, 1, 2, 3, 9, None]),
            "target_type": choice(["webhook", "chat", None]),
            "event": choice(NOTIFICATIONS),
            "occurrence_type": choice(["job_event", "approval", None]),
            "occurrence_id": choice([occurrence, occurrence.partition(":")[0], None]),
            "subject_id": rng.randint(1, 45),
            "subject_name": choice(['say "hi"\n', "倉庫", "", None]),
            "subject_kind": choice(["job", "inventory sync", ""]),
            "status": choice(STATUSES),
            "attempt_count": choice([-1, 0, 1, 1, 2, 2, 3, 9]),
            "max_attempts": choice([0, 1, 2, 3, 5, 5, 40]),
            "lease_owner": choice(WORKERS),
            "failure_code": choice(CODES),
            "failure_reason": choice(["earlier trouble", None]),
        } | {
            f"{name}_at": random_time_near_snapshot()
            for name in (
                "next_attempt",
                "first_attempt",
                "last_attempt",
                "lease_expires",
            )
            + ("delivered", "failed", "updated")
        }

    def generate_event_payload() -> dict:
        return {
            "unified_job_id": choice([None, 0, 1, 2]),
            "event_type": choice(EVENT_TYPES),
            "host": choice(HOST_NAMES + ["ghost"]),
            "task_name": choice(TASK_NAMES),
            "play_name": choice(["play", "", None]),
            "event_data": choice(EVENT_DATA),
            "diagnostic": choice(DIAGNOSTICS),
            "stdout_snippet": choice(OUTPUTS),
        }

    def generate_chunk_payload() -> dict:
        key = choice(
            ["logs/shared", f"logs/{rng.randint(1, 600)}", f"logs/{rng.random()}"]
        )
        return {"storage_key": key, "byte_length": choice([0, 7, 2**33])}

    run_ids = [f"{n % 16:x}-run-{n}" for n in range(5, 165)]
    event_run_ids = run_ids[:90] + ["0-unknown", "UNKNOWN"]
    attempt_keys = {
        (rng.randint(1, 310), choice([0, 1, 1, 1, 2, 2, 3, 4, 40])) for _ in range(700)
    }
    send_results = [
        {
            "arrival": arrival,
            "delivery_id": rng.randint(1, 310),
            "attempt_number": choice([0, 1, 1, 2, 2, 3, 4, 10]),
            "lease_owner": choice(WORKERS),
            "error_kind": choice([None, "typed", "typed", "untyped", "Typed", ""]),
            "failure_code": choice(CODES),
            "failure_reason": choice(["it broke", "", None]),
            "retryable": choice([True, True, False, None]),
        }
        for arrival in rng.sample(range(9000), 1500)
    ]
    return write_tables(
        data_dir,
        job_event_stream=_generate_stream_rows(
            rng, event_run_ids, 3000, generate_event_payload
        ),
        log_chunk_stream=_generate_stream_rows(
            rng, run_ids[:1] + run_ids[20:100] + [""], 700, generate_chunk_payload
        ),
        execution_runs=[
            generate_run(run_ids[0]) | {"unified_job_id": 1, "state": "pending"}
        ]
        + [generate_run(run_id) for run_id in run_ids[1:]]
        + [
            run(
                f"timed-{duration}",
                50,
                "successful",
                started_at=at(0),
                finished_at=at(duration),
            )
            for duration in (58, 59, 59.5, 60, 61, 65, 65.000001)
        ],
        unified_jobs=[job(50, template=75)]
        + [
            {
                "id": job_id,
                "unified_job_template_id": (
                    choice([70, 71, 72, 73, 79, None]) if job_id > 1 else 70
                ),
                "name": choice(["Deploy", "\U0001f680" * 300, "", None]),
                "status": choice(
                    ["pending", "pending", "running", "error", "failed", "canceled"]
                ),
                "job_args": choice(JOB_ARGS),
                "started_at": random_time_near_snapshot(),
                "finished_at": choice([None, at(0), at(14 * DAY)]),
            }
            for job_id in range(1, 41)
        ],
        job_templates=[
            {
                "id": n,
                "unified_job_template_id": unified_template_id,
                "inventory_id": inventory_id,
            }
            | {"organization_id": choice([1, 2, None])}
            for n, (unified_template_id, inventory_id) in enumerate(
                [(70, 1), (70, 2), (70, 1), (71, 2), (72, None), (73, 3), (None, 1)],
                start=1,
            )
        ],
        hosts=[
            {
                "id": n,
                "inventory_id": choice([1, 1, 2, 2, 4, None]),
                "name": choice(HOST_NAMES),
            }
            for n in rng.sample(range(100), 30)
        ],
        inventory_sources=[
            {"id": 1, "name": "scan", "inventory_id": 1, "organization_name": "Ops"},
            {"id": 2, "name": "scan", "inventory_name": "lab"},
            {
                "id": 3,
                "name": "é" * 200,
                "organization_id": 2,
                "organization_name": "ö" * 200,
            },
        ],
        notification_templates=[
            {"id": 1, "name": "ops", "notification_type": "webhook", "config": "{}"},
            {"id": 2, "notification_type": ""},
            {"id": 3, "name": "untyped"},
        ],
        notification_policies=[
            {
                "id": policy_id,
                "organization_id": choice([1, None]),
                "team_id": choice([None] * 6 + [1]),
                "notification_template_id": choice([1, 1, 1, 2, 3, 9, None]),
                "resource_type": choice(
                    ["job_template", "inventory_source"] * 4 + ["project", None]
                ),
                "resource_id": choice([1, 1, 1, 2, 3, 4, 7, 9, None]),
                "event": choice(NOTIFICATIONS + [None]),
            }
            for policy_id in range(1, 121)
        ],
        notification_deliveries=[generate_delivery(n) for n in range(1, 301)],
        notification_delivery_attempts=[
            {
                "delivery_id": delivery_id,
                "attempt_number": attempt_number,
                "outcome": choice(ATTEMPT_OUTCOMES),
                "failure_code": choice(CODES),
                "started_at": at(-rng.randint(1, 90)),
                "finished_at": at(-rng.uniform(0, 90)),
            }
            for delivery_id, attempt_number in sorted(attempt_keys | {(1, 2**31 - 1)})
        ],
        send_results=send_results + rng.choices(send_results, k=100),
        job_event_archive=[
            {
                "execution_run_id": run_id,
                "seq": seq,
                "id": rng.randint(-5, 5),
                "unified_job_id": 1,
                "event_type": choice(EVENT_TYPES),
                "host_id": choice([None, 1, 2]),
                "event_data": choice(DIAGNOSTICS),
                "created_at": at(rng.randint(0, 90)),
            }
            for run_id in event_run_ids
            for seq in rng.sample(range(-2, 31), rng.randint(1, 20))
        ],
    )
