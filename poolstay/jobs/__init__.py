"""Batch jobs that write to the warehouse.

Jobs are idempotent: each writes its data before committing progress and skips rows that already exist.
Rerunning a job, or restarting it after a failure at any point, therefore produces the same tables.
"""
