"""Predefined queries and jobs over a directory of input tables, called as ``(spark, data_dir)``.

Plans that write also accept an ``output`` directory, defaulting to a new one on shared storage.
Companion ``*_sql`` modules provide equivalent DuckDB SQL, used as a reference in the tests.
"""
