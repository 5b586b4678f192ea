"""Constants shared by executors, stored tables and notification targets.

The value lists are not exhaustive: rows may contain other values, which get no special handling.
"""

# Target state of the run and its job for each lifecycle event.
STATE_BY_EVENT_TYPE = {
    "JOB_STARTED": "running",
    "JOB_COMPLETED": "successful",
    "JOB_FAILED": "failed",
    "JOB_CANCELED": "canceled",
}

# States with no outgoing transitions. "lost", "reconciling" and a job's "error" are provisional.
TERMINAL_STATES = ("successful", "failed", "canceled")

# Status assigned to a job when the state of one of its runs is set externally.
JOB_STATUS_BY_RUN_STATE = {
    "running": "running",
    "lost": "error",
    "successful": "successful",
    "failed": "failed",
    "canceled": "canceled",
}

# Possible outcomes of a single task on a single host.
TASK_OUTCOMES = ("changed", "failed", "ok", "skipped", "unreachable")
FAILURE_OUTCOMES = ("failed", "unreachable")
SUCCESS_OUTCOMES = ("changed", "ok")

# Notification event emitted when a run enters a state. Cancellation does not emit one.
NOTIFICATION_BY_STATE = {
    "running": "started",
    "successful": "success",
    "failed": "error",
}

# Status text used in notification messages. Unlisted events fall back to the event name.
STATUS_TEXT_BY_NOTIFICATION = {
    "success": "succeeded",
    "error": "failed",
    "approval": "needs approval",
    "timeout": "timed out",
}

# Failure codes assigned by the delivery worker itself, with the reason stored for each.
FAILURE_REASONS = {
    "worker_lease_expired": "notification worker stopped before recording an outcome",
    "attempts_exhausted": "notification delivery attempts were exhausted",
    "unclassified_failure": "notification delivery failed",
    "target_unavailable": "notification target is no longer available",
}

# Delivery statuses: those awaiting the next attempt, and all non-terminal ones.
WAITING_STATUSES = ("pending", "retrying")
OPEN_STATUSES = ("pending", "retrying", "sending")

# Delivery limits and timing.
MAX_SUBJECT_NAME_LENGTH = 255
MAX_ATTEMPTS = 5
INITIAL_BACKOFF_SECONDS = 5
MAX_BACKOFF_SECONDS = 300
SEND_TIMEOUT_SECONDS = 30
LEASE_SECONDS = 45
POLL_SECONDS = 1
