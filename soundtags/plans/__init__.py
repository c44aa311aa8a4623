"""End-to-end jobs over a folder of tables, each taking ``(spark, folder)``."""
