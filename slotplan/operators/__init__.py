"""DataFrame-to-DataFrame operators: validation, profiling, assignment, scoring and audits."""
