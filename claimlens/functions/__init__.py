"""Column expressions and the per-page HTML helper used by the jobs."""
