"""Default reporting dates, used by jobs unless overridden.

Only jobs that actually send messages read the wall clock. All others are deterministic: rerunning
them on the same export produces the same rows.
"""

from datetime import date, datetime, timezone

# Export time of the stored tables. Delivery jobs use this as "now".
SNAPSHOT_AT = datetime(2025, 3, 1, tzinfo=timezone.utc)

# Date range covered by the streams, and the timestamp at which that period closes.
PERIOD_FIRST_DAY = date(2025, 3, 1)
PERIOD_LAST_DAY = date(2025, 3, 28)
PERIOD_CLOSED_AT = datetime(2025, 3, 29, tzinfo=timezone.utc)

# Cutoff between two event loads, and the retention cutoff for finished jobs.
LOAD_CUTOFF = datetime(2025, 3, 15, tzinfo=timezone.utc)
RETAIN_FROM = datetime(2025, 3, 15, tzinfo=timezone.utc)

# Models are trained on data before these timestamps and evaluated on the rest.
HISTORY_HOLDOUT_FROM = datetime(2025, 2, 22, tzinfo=timezone.utc)
STREAM_HOLDOUT_FROM = datetime(2025, 3, 22, tzinfo=timezone.utc)
