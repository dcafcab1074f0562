"""The jobs of the retail warehouse, one package per area.

A job takes the session and the folder of input tables, and returns its result as a DataFrame. A job that writes
also takes `warehouse_dir`; without one it works in a new warehouse in scratch space. Beside the jobs, each package's
`sql` module states their results independently, in DuckDB's dialect, for the tests to compare with.
"""
