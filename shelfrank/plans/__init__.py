"""End-to-end jobs. Each takes a SparkSession and the directory of input tables, and returns its main result.

Jobs that write results also take ``output_dir``, which defaults to a new directory under the session's shared
directory. Each module has a matching ``*_sql.py`` with the DuckDB reference queries used by the tests.
"""
