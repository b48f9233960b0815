"""Built-in queries over a log store or a directory of exported tables. Each is a function of `(spark, data_dir)`.

Queries that can be expressed in plain SQL are paired with a DuckDB reference statement. It defines
the expected result without the scalability optimizations, and the tests assert that the two match.
"""
