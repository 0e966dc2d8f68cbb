"""Data sources and sinks: the warehouse, CSV extracts, source databases and exports."""
