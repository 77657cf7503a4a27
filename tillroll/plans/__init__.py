"""End-to-end jobs and reports: each public function reads its inputs, runs the
operators and sinks, and returns the result as a DataFrame.

Report functions take ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``.
"""
