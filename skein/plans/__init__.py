"""Complete queries over the raw-line tables; each is a function of ``(spark, tables_dir)``."""
