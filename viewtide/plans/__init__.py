"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per table. Queries that read only the star schema
also accept a warehouse. Those that compare the catalog with other tables read it from
``warehouse_dir``, if given. Load and streaming queries write to a new directory under
``spark.checkpoint.dir`` and do not modify ``data_dir``.

The ``*_sql`` modules define the equivalent queries in DuckDB SQL, and the tests compare results.
"""
