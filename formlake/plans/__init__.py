"""Whole jobs.  Each ``job(spark, data_dir) -> DataFrame`` reads the input tables
under ``data_dir`` and returns its result lazily; jobs that write tables or run
streams keep them under a fresh folder of ``spark.checkpoint.dir``."""
