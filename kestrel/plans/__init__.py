"""End-to-end jobs over a folder of tables.

Each job is a function ``job(spark, tables_dir, **parameters) -> DataFrame``. It reads the tables it
needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``), runs the operators and returns the
result lazily, except where the job's purpose is to write a table: those write first (under
:func:`kestrel.session.output_root`) and return the written data read back.

Expected-result SQL for the jobs whose result can be stated exactly sits beside them as ``*_SQL``
constants, written for DuckDB over the same tables registered as views under their names.
"""
