"""End-to-end jobs: one function per named query, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
"""
