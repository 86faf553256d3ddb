"""Jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``: it reads the tables it needs from
``<tables_dir>/<name>.parquet``, runs the operators, and returns a DataFrame.
Jobs that land data (zones, read-back checks) write under the session's
shared checkpoint folder.
"""
