"""Jobs over the landed tables: each takes ``(spark, root)``, where ``root`` is the folder
holding one Parquet file per table, and returns a DataFrame."""
