"""End-to-end warehouse jobs: fetching, loading, publishing and data quality checks.

Every job is idempotent: rerunning it after an interruption at any point produces the same tables.
"""
