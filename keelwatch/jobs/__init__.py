"""Batch jobs that maintain tables in a store. Each can be interrupted at any point and safely rerun.

A job's `target` is its store directory. If omitted, the job starts from scratch in the cluster's checkpoint
directory, which is useful for trial runs. The source is never modified.
"""
