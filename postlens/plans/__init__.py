"""Jobs: each reads the landed tables from a folder, composes operators and
returns the result as a DataFrame (stream jobs run their stream to the end
of the available input first). Every job takes ``(spark, tables_dir)``."""
