"""Job definitions. Each is a function ``(spark, data_dir, settings) -> DataFrame`` in a subpackage's ``jobs`` module.

A job reads the input tables in ``data_dir``, composes operators, publishes any output tables to the
warehouse, and returns its main result. The adjacent ``.sql`` files are DuckDB reference implementations
and are not designed to scale; the tests compare their results with those of the jobs.
"""
