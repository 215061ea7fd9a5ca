"""Jobs over a folder of input tables, one function per report, each taking
``(spark, tables_dir)`` and returning a DataFrame."""
