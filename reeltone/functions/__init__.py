"""Column expressions and their helpers. None of them starts a job."""
