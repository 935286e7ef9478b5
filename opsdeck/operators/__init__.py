"""DataFrame-to-DataFrame operators: reads, run analytics, mutations, checks, changes."""
