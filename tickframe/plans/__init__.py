"""Jobs: each reads the project's tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus optional parameters that default
to the workflow's constants (50 s windows, a 5-point threshold, ...).
Where a job's result can be stated in SQL, the module holding the job also
holds that statement as a ``<JOB>_SQL`` constant (DuckDB dialect, with the
tables registered as views under their names); the tests compare the two.
"""
