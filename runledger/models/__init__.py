"""Models trained on run history: failures, durations, volumes, hosts and output patterns."""
