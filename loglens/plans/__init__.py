"""Queries over a warehouse folder: each is ``f(spark, folder, **params) -> DataFrame``.

The folder holds the Parquet tables described in ``loglens.sources.tables``.
Parameters (pattern, interval) default to the standard run settings.
"""
