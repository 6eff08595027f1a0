"""Batch jobs over the change feeds: merges, report refreshes, history and weekly snapshots."""
