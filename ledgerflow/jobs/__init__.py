"""Jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``topic_messages.parquet``, ``landed_rows.parquet``, ...), and
returns a DataFrame. Jobs set a UTC session, as the tables' times are UTC.
"""
