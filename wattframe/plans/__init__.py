"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables by name (``<data_dir>/<table>.parquet``).
"""
