"""Multi-step jobs that write data: loading, ingestion, budget updates and publishing.

Each job is idempotent and can be rerun after a failure.
"""
