"""The jobs. Each module holds DataFrame transformations, entry points
``name(spark, base_dir)`` over a folder of tables, the jobs that publish to a
:class:`~offerlake.sources.store.TableStore`, and, where DuckDB can state a
result, its SQL as ``NAME_SQL``."""
