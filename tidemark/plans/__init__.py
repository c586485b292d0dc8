"""Jobs: each binds operators to the event tables found in a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds
one Parquet table per name (``user_behavior.parquet``, ``access_log.parquet`` ...).
"""
