"""opsdeck: Spark jobs for operational business data.

The library answers lookups, joins and summaries over whole tables of five
business domains (hotel, web shop, ERP, HR, department store), applies bulk
inserts, updates and deletes with key and constraint checks, replays change
logs onto snapshots, and turns load-test call logs into reports, in batch and
with Structured Streaming.  Every job is a DataFrame plan: Catalyst chooses
the physical strategy, and only scalar high-water marks ever reach the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
