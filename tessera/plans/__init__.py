"""Jobs over named input tables: each function takes ``(spark, base_dir, ...)`` and returns
a DataFrame.  ``base_dir`` is a folder of ``<table>.parquet`` files.  Where SQL can state a
result exactly, the module carries that SQL (DuckDB dialect) as a constant beside the job,
and the tests compare the two."""
