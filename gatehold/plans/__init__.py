"""Batch jobs and reports, each a function of ``(spark, tables)`` that returns a DataFrame.

``tables`` specifies the input locations; see ``gatehold.sources.inputs``. Jobs that write output
take a ``warehouse`` directory as their third argument. Each module has a companion ``_sql`` module
with equivalent DuckDB queries, which the tests use as a reference.
"""
