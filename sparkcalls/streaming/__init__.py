"""Structured Streaming jobs: the call log, payments, trips and pages read as
streams, with checkpointed state and idempotent sinks."""
