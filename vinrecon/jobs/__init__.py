"""Ready-made jobs of ``(spark, tables_dir)`` over a folder of Parquet tables named after their contents."""
