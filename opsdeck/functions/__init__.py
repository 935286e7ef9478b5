"""Column expressions shared by the jobs: keyed draws, ids, keys, text rules."""
