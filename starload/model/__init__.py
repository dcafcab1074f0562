"""Warehouse data model: tables, feeds, constraints and default rules."""
