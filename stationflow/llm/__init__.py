"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and returns one row
per input row. Other columns pass through, but are overwritten if they share a name with an output column.
Intermediate tables are written to the shared ``spark.checkpoint.dir`` directory, so losing an executor only
requires retrying its running tasks. Nothing else in the library imports this package.
"""
