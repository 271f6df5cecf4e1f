"""End-to-end jobs. Each query function takes ``(spark, data_dir)``, where ``data_dir``
holds the raw tables as ``<name>.parquet``, and returns the job's result DataFrame."""
