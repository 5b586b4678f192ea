"""Built-in senders: a webhook sender and two dry-run senders that make no network calls."""

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.dedup import first_per_key
from runledger.operators.delivery import ATTEMPT_KEY
from runledger.operators.dispatch import Sender, SendError, SendRequest

# HTTP status codes below 500 for which a retry may succeed.
RETRYABLE_STATUSES = (408, 425, 429)

# A dry run never blocks on network I/O, so it needs few threads and tasks.
_DRY_RUN_OPTIONS = {"concurrency": 1, "deliveries_per_task": 10_000}


def _send_noop(request: SendRequest) -> None:
    """Report success without sending anything."""


def accepting_sender() -> Sender:
    """Return a no-op sender that reports success for every message."""
    return Sender(_send_noop, **_DRY_RUN_OPTIONS)


def _replay_recorded_result(request: SendRequest) -> None:
    result = request.context
    if result is None:
        raise TimeoutError
    if result["error_kind"] == "typed":
        raise SendError(
            result["failure_code"], result["failure_reason"], result["retryable"]
        )
    if result["error_kind"] is not None:
        raise RuntimeError(result["failure_reason"])


def create_replay_sender(send_results: DataFrame) -> Sender:
    """Return a sender that replays each attempt's first recorded result, or times out if it has none."""
    result = F.struct("error_kind", "failure_code", "failure_reason", "retryable")
    first_results = first_per_key(send_results, ATTEMPT_KEY, "arrival").select(
        *ATTEMPT_KEY, result.alias("context")
    )
    return Sender(_replay_recorded_result, first_results, **_DRY_RUN_OPTIONS)


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disable redirects, which could bypass the host allowlist."""

    def redirect_request(self, *args, **kwargs) -> None:
        return None


def _post(request: urllib.request.Request, timeout: float) -> None:
    urllib.request.build_opener(_NoRedirectHandler).open(
        request, timeout=timeout
    ).close()


@dataclass(frozen=True)
class JsonPoster:
    """A ``send`` function that posts the message to the ``endpoint`` in the target's config.

    ``unseal`` decrypts the stored endpoint. It runs on the executor right before the request, so
    the plaintext URL never appears in a table or shuffle. It requires ``key_probe``, a (ciphertext,
    expected plaintext) pair used to detect a wrong key before any delivery is claimed.
    """

    allowed_hosts: Collection[str]
    unseal: Callable[[str], str] = str
    key_probe: tuple[str, str] | None = None
    notification_types: Collection[str] = ("webhook",)
    post: Callable[[urllib.request.Request, float], None] = _post

    def verify(self) -> None:
        """Raise ``ValueError`` unless endpoints are unencrypted or the key decrypts ``key_probe``."""
        if self.unseal is str:
            return
        if self.key_probe is None:
            raise ValueError("sealed endpoints need a key_probe")
        if self._unsealed(self.key_probe[0]) != self.key_probe[1]:
            raise ValueError("the key does not decrypt the key_probe")

    def _unsealed(self, ciphertext: str) -> str | None:
        try:
            return self.unseal(ciphertext)
        except Exception:
            # Suppress the exception because its message may leak the key.
            return None

    def __call__(self, request: SendRequest) -> None:
        if request.notification_type not in self.notification_types:
            raise SendError(
                "unsupported_type", "no sender handles this type of target", False
            )
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": request.idempotency_key,
        }
        http_request = urllib.request.Request(
            self._address(request), request.payload.encode(), headers
        )
        try:
            self.post(http_request, request.timeout_seconds)
        except urllib.error.HTTPError as error:
            retryable = error.code >= 500 or error.code in RETRYABLE_STATUSES
            raise SendError(
                f"http_{error.code}", "the receiver declined", retryable
            ) from None

    def _address(self, request: SendRequest) -> str:
        try:
            url = self._unsealed(json.loads(request.config)["endpoint"])
            url_parts = urlsplit(url)
        except (KeyError, TypeError, ValueError):
            raise SendError(
                "bad_config", "the target has no usable endpoint", False
            ) from None
        if url is None:
            raise SendError(
                "unseal_failed", "the endpoint could not be decrypted", True
            )
        if url_parts.scheme != "https" or url_parts.hostname not in self.allowed_hosts:
            raise SendError(
                "host_not_allowed", "the endpoint is not an allowed HTTPS host", False
            )
        return url
