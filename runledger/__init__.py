"""Turn job-execution event streams into queryable tables, notifications and reports on Spark."""

__version__ = "0.1.0"
