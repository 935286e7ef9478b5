"""Typed table scans, guarded loads, row-count audits and JDBC connectors."""
