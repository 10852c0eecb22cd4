"""Column-level helpers used across the jobs."""
