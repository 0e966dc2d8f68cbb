"""Warehouse jobs for dimensions, facts, summaries and KPIs, and the load pipelines that orchestrate them."""
