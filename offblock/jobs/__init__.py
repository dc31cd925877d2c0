"""Batch jobs. Each job is idempotent, writes its tables atomically, and reports its results."""
