"""Jobs: each reads the source tables from a folder, runs operators and writes results.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per source (``<data_dir>/<name>.parquet``), and returns a DataFrame of its
result. Jobs that store tables write them to a new folder under the session's
``spark.checkpoint.dir`` and return the rows read back from storage.
"""
