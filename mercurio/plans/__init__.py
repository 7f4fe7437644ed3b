"""Models users call: staging, dimensions, facts, marts and multi-load runs."""
