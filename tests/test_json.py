"""Tests for strict JSON parsing and message decoding. All malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F

from runledger.functions.events import task_outcome
from runledger.functions.json_text import integer_member, is_object
from runledger.sources.messages import CHUNK_FORMAT, EVENT_FORMAT, LandingZone, decode
from runledger.sources.tables import Tables
from runledger.vocabulary import TASK_OUTCOMES
from tests.support.compare import assert_matches_sql, collect_records, collect_tuples
from tests.support.rows import chunk, event, create_df, to_json_line

JSON_DOCUMENTS = [
    '{"outcome":"ok","scope":"task","n":7}',
    '{"outcome":"failed","outcome":"changed","n":-9223372036854775808}',
    '{ "n": 7.0, "previous": {"outcome": "failed", "n": [1, {}]}, "outcome": "\\u006fk" }',
    '{"\\u006e":10,"note":"a \\"b\\" \\\\","flag":true,"none":null,"outcome":"skipped"}',
    '[{"outcome":"ok","n":1e2}]',
    '{"n":"7"}',
]


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_functions_match_strict_parser_on_fuzzed_input(spark):
    rng, texts = random.Random(0), set(JSON_DOCUMENTS)
    for _ in range(20_000):
        text = rng.choice(JSON_DOCUMENTS)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", "", "NaN", *"{}[]\"',:\\0-.e \n\x01é"])
            text = (
                text[:position]
                + replacement
                + text[position + rng.choice([0, 1, 99]) :]
            )
        texts.add(text)

    text_col = F.col("text")
    parsed_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        text_col,
        is_object(text_col),
        task_outcome(text_col),
        integer_member(text_col, "n"),
    )
    for text, is_valid, outcome, number in collect_tuples(parsed_df):
        reference = parse_strict_json_object(text)
        assert is_valid == (reference is not None), text
        raw_outcome = (reference or {}).get("outcome")
        n = (reference or {}).get("n")
        assert outcome == (raw_outcome if raw_outcome in TASK_OUTCOMES else None), text
        assert number == (n if type(n) is int and -(2**63) <= n < 2**63 else None), text


def test_json_injection_cannot_escape_wrapper_array(spark):
    valid_json = to_json_line(
        event(1, 1, "TASK_OK") | {"outcome": "failed", "inventory_source_id": 7}
    )
    texts = [
        '{"outcome":"failed"},{}]}',
        '{"outcome":"failed"},{}],"x":[{}',
        '{"inventory_source_id":7},{}]}',
        valid_json + ",{}]",
        valid_json + "]}",
        valid_json + ',{"_seal":""}]}',
        '{}],"items":[{},' + valid_json,
    ]
    raw_df = create_df(spark, "value string", [(text,) for text in texts])
    value_col = F.col("value")
    parsed_df = raw_df.select(
        is_object(value_col),
        task_outcome(value_col),
        integer_member(value_col, "inventory_source_id"),
    )
    assert collect_tuples(parsed_df) == [(False, None, None)] * len(texts)
    assert collect_tuples(decode(raw_df, EVENT_FORMAT), "reason") == [
        ("malformed_json",)
    ] * len(texts)


def test_decode_reports_rejection_reason_for_invalid_messages(spark):
    valid_event = event(1, 1, "TASK_OK")
    expected_reasons = {
        to_json_line(valid_event | {"unknown": [1]}): None,
        to_json_line(valid_event | {"ts": "2025-03-01T05:45:01+05:45"}): None,
        to_json_line(valid_event)[:-1]: "malformed_json",
        to_json_line(valid_event) + to_json_line(valid_event): "malformed_json",
        f"[{to_json_line(valid_event)}]": "malformed_json",
        "": "malformed_json",
        to_json_line(valid_event | {"seq": "1"}): "wrong_type:seq",
        to_json_line(valid_event | {"seq": 1.5}): "wrong_type:seq",
        to_json_line(valid_event | {"seq": 2**63}): "wrong_type:seq",
        to_json_line(valid_event | {"host": 7}): "wrong_type:host",
        to_json_line(valid_event | {"ts": 1740787200}): "wrong_type:ts",
        to_json_line(valid_event | {"ts": "2025-03-01T00:00:01"}): "wrong_type:ts",
        to_json_line(valid_event | {"ts": "2025-02-30T00:00:00Z"}): "wrong_type:ts",
        to_json_line(
            valid_event | {"execution_run_id": None}
        ): "missing:execution_run_id",
    }
    raw_df = create_df(
        spark, "value binary", [(text.encode(),) for text in expected_reasons]
    )
    assert collect_tuples(decode(raw_df, EVENT_FORMAT), "raw", "reason", "ts") == [
        *sorted(
            (text, reason, None) for text, reason in expected_reasons.items() if reason
        ),
        *[(None, None, valid_event["ts"])] * 2,
    ]


def test_events_round_trip_through_json_lines(spark, odd_dir, tmp_path, output):
    lines = [
        to_json_line(row)
        for row in collect_records(Tables(spark, odd_dir).event_stream)
    ]
    path = tmp_path / "events.jsonl"
    path.write_text("\n".join([*lines, "not json"]), encoding="utf-8")
    landing = LandingZone(spark, output, EVENT_FORMAT)
    landing.load(spark.read.text(str(path)))
    assert_matches_sql(landing.valid(), odd_dir, "SELECT * FROM job_event_stream")
    assert collect_tuples(landing.quarantined()) == [("not json", "malformed_json")]


def test_restarted_stream_ingests_each_message_exactly_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    landing = LandingZone(spark, output, CHUNK_FORMAT)
    for seq in (1, 2):
        message = chunk(seq, seq)
        lines = [
            to_json_line(message),
            to_json_line(message),
            to_json_line(message | {"storage_key": None}),
        ]
        (input_dir / f"{seq}.jsonl").write_text("\n".join(lines))
        landing.start(
            spark.readStream.text(str(input_dir)), until_idle=True
        ).awaitTermination()
    assert collect_tuples(landing.valid(), "arrival") == [(1,), (1,), (2,), (2,)]
    assert (
        collect_tuples(landing.quarantined(), "reason")
        == [("missing:storage_key",)] * 2
    )
