"""Complete jobs. Each takes a session and a data folder, and returns its main result table.

Jobs that store tables also take an ``output_dir``. Beside a module of jobs, ``<module>_sql`` states
their results a second time in DuckDB's SQL, and the tests compare the two.
"""
