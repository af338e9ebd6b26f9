"""Idempotent sinks that can be retried after a failure without duplicating rows."""
