"""Tests for executor-side dispatch and the webhook sender. No test accesses the network."""

import time
import urllib.error

import pytest
from pyspark.sql import functions as F

from runledger.clocks import FixedClock
from runledger.operators.dispatch import Sender, SendError, SendRequest, dispatch
from runledger.senders import JsonPoster
from tests.support.compare import collect_tuples
from tests.support.rows import at, create_df


def make_requests_df(spark, leases):
    string_columns = ("idempotency_key", "notification_type", "config", "payload")
    leases_df = create_df(
        spark, "delivery_id bigint, lease_expires_at timestamp", leases
    )
    return leases_df.withColumns(
        {"attempt_number": F.lit(1)} | {name: F.lit(name) for name in string_columns}
    )


def test_sender_errors_and_timeouts_do_not_fail_job(spark):
    def send(request):
        if request.delivery_id % 5 == 1:
            time.sleep(60)
        if request.delivery_id % 5 == 2:
            raise SystemExit(request.config)
        if request.delivery_id % 5 == 3:
            raise SendError(503, "busy", 1)

    sender = Sender(send, timeout_seconds=0.5, concurrency=2, deliveries_per_task=20)
    leased_df = make_requests_df(spark, [(n, at(45)) for n in range(40)])
    results_df = dispatch(leased_df, sender, 40, FixedClock(at(0)))
    assert not {"config", "payload"} & set(results_df.columns)
    success = (None, None, None, None)
    untyped_error = ("untyped", None, None, None)
    expected = [
        success,
        untyped_error,
        untyped_error,
        ("typed", "503", "busy", True),
        success,
    ]
    columns = (
        "delivery_id",
        "error_kind",
        "failure_code",
        "failure_reason",
        "retryable",
    )
    assert collect_tuples(results_df, *columns) == [
        (n, *expected[n % 5]) for n in range(40)
    ]


def test_send_is_skipped_if_lease_could_expire_before_completion(spark):
    leased_df = make_requests_df(spark, [(1, at(35)), (2, at(34.999)), (3, at(-1))])
    results_df = dispatch(
        leased_df, Sender(repr), 3, FixedClock(at(0)), spare_seconds=5
    )
    assert collect_tuples(results_df, "delivery_id", "attempted") == [
        (1, True),
        (2, False),
        (3, False),
    ]


# The endpoints and the "sealed:" encryption scheme are fake test values.
def make_webhook_request(
    config='{"endpoint": "sealed:hooks.invalid/in"}', kind="webhook"
):
    return SendRequest(1, 1, "key-1", kind, '{"event":"success"}', 30, config)


def unseal(text):
    return text.replace("sealed:", "https://")


def test_request_repr_omits_config():
    assert "hooks.invalid" not in repr(make_webhook_request())


WRONG_KEY_ERROR = "the key does not decrypt the key_probe"


def wrong_key(text):
    raise ValueError("cannot decrypt with the key 0000")


@pytest.mark.parametrize(
    "options, complaints",
    [
        ({}, []),
        ({"unseal": unseal, "key_probe": ("sealed:a", "https://a")}, []),
        ({"unseal": unseal}, ["sealed endpoints need a key_probe"]),
        ({"unseal": unseal, "key_probe": ("a", "b")}, [WRONG_KEY_ERROR]),
        ({"unseal": wrong_key, "key_probe": ("a", "a")}, [WRONG_KEY_ERROR]),
    ],
)
def test_sender_validates_decryption_key_without_leaking_it(options, complaints):
    assert (
        Sender(JsonPoster({"hooks.invalid"}, **options)).problems(lease_seconds=45)
        == complaints
    )


def test_endpoint_decryption_failure_is_retryable():
    with pytest.raises(SendError) as exc_info:
        JsonPoster({"hooks.invalid"}, wrong_key)(make_webhook_request())
    assert (exc_info.value.code, exc_info.value.retryable) == ("unseal_failed", True)


def test_webhook_posts_payload_with_idempotency_key():
    calls = []
    JsonPoster({"hooks.invalid"}, unseal, post=lambda *args: calls.append(args))(
        make_webhook_request()
    )
    [(http_request, timeout)] = calls
    assert (http_request.get_method(), http_request.full_url) == (
        "POST",
        "https://hooks.invalid/in",
    )
    assert (http_request.data, timeout) == (b'{"event":"success"}', 30)
    assert http_request.get_header("Idempotency-key") == "key-1"


@pytest.mark.parametrize(
    "request_, status, code, retryable",
    [
        (make_webhook_request(), 503, "http_503", True),
        (make_webhook_request(), 429, "http_429", True),
        (make_webhook_request(), 404, "http_404", False),
        (make_webhook_request(), 302, "http_302", False),
        (make_webhook_request(kind="pager"), None, "unsupported_type", False),
        (make_webhook_request(None), None, "bad_config", False),
        (make_webhook_request("{}"), None, "bad_config", False),
        (
            make_webhook_request('{"endpoint": "sealed:other.invalid"}'),
            None,
            "host_not_allowed",
            False,
        ),
        (
            make_webhook_request('{"endpoint": "http://hooks.invalid"}'),
            None,
            "host_not_allowed",
            False,
        ),
    ],
)
def test_webhook_failures_raise_typed_errors_without_leaking_url(
    request_, status, code, retryable
):
    def post(http_request, timeout):
        raise urllib.error.HTTPError(
            http_request.full_url, status, "declined", None, None
        )

    with pytest.raises(SendError) as exc_info:
        JsonPoster({"hooks.invalid"}, unseal, post=post)(request_)
    assert (exc_info.value.code, exc_info.value.retryable) == (code, retryable)
    assert "invalid" not in str(exc_info.value)
