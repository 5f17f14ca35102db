"""End-to-end jobs: functions of `(spark, data_dir)` that read the inputs, persist tables and return a result."""
