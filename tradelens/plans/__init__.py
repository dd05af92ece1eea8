"""The named jobs. Each is a function of ``(spark, tables_dir)`` that reads the
Parquet tables of ``tables_dir`` and returns a DataFrame; see the README's
job catalogue. ``plans/sql`` holds reference SQL for the jobs SQL can state.
"""
