"""Batch jobs that write to the warehouse. Each is idempotent and safe to restart after an interruption."""
