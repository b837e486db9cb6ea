"""Ready-to-run jobs over the input tables in a data folder.

Each function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the
input tables as ``{name}.parquet``, and returns a DataFrame.  Jobs that
persist results write under the folder named by ``spark.checkpoint.dir``
unless an output folder is given.
"""
