"""Named jobs. Each takes (spark, data_dir, **params) and returns a DataFrame.

``data_dir`` is the folder holding the landed tables as ``{name}.parquet``.
Where a job's result can be stated in plain SQL, the SQL sits beside it as a
module constant named ``<JOB>_SQL``; it is written for DuckDB over views
named after the tables and serves as an independent check.
"""
