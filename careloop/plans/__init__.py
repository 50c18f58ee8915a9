"""Batch jobs and reports, grouped by domain.

Each is a function ``(spark, source, ...)`` that returns a DataFrame. Jobs also take an ``output``
location, publish their tables there, and return a view of the written data. A ``.sql`` file of the
same name holds the reference query that the tests compare the result against.
"""
