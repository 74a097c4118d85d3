"""Ready-made jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the Parquet tables ``readings``, ``feed_lines``,
``window_partials`` and ``feed_catalog``. Jobs that write files put them in a
fresh folder under the session's ``spark.checkpoint.dir`` and return what they
read back.
"""
