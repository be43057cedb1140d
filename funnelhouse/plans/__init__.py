"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables (see :mod:`funnelhouse.sources.inputs`). Queries that write
data also take ``folder``, which defaults to a scratch directory that lasts until the application
ends. Queries that can be expressed in plain SQL have a reference version in ``sql/<name>.sql``.
"""
