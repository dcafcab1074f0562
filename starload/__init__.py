"""Load, audit and report on a retail star schema with PySpark."""

__version__ = "0.1.0"
