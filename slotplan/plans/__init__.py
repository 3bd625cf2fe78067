"""Execution plans: skew-safe joins, the end-to-end schedule pipeline and its table-writing jobs."""
