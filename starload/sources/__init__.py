"""Data sources and sinks: input tables, CSV files, the rule store, the warehouse and scratch space."""
