"""Whole jobs over the stored tables.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the Parquet tables ``landed_readings``, ``temperature_log``,
``offset_commits``, ``station_wide`` and ``summary_appends``, and returns the
job's result as a DataFrame.
"""
