"""Idempotent table writes, so that reruns and restarts neither lose nor duplicate rows.

Caller-supplied paths are never deleted. Stored tables, snapshots and exports get new versions alongside the old
ones. Batches and sittings are replaced using Spark's overwrite mode, and only in subdirectories named by this package.
"""
