"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns the running query. ``every`` sets the trigger interval; without
it, the query processes all available data and stops. The checkpoint is stored with the output, so restarting
a job on the same output resumes it. Results don't depend on micro-batch boundaries or restarts.

Polls can arrive days late and flight state must never expire, so a watermark can't bound it. The per-flight
jobs therefore keep their state in day-partitioned tables instead of the state store, and read only the
partitions that a micro-batch affects. Unchanged rows are never rewritten.
"""
