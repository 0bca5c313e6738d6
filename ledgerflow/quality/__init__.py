"""Data quality checks: profiling, source audits and reconciliation between stores."""
