"""Reports on streams, logs, runs, tasks, hosts and notifications."""

# Grouping columns shared by many reports.
TEMPLATE_ID = "unified_job_template_id"
TARGET_ID = "notification_template_id"
