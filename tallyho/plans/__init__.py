"""Table-level queries ``f(spark, data_dir) -> DataFrame`` and whole file jobs."""
