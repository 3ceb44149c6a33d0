"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

Jobs that also store something take an ``output_dir``; by default they use a new folder inside the shared folder.
A ``*_sql`` module restates its neighbour's jobs in DuckDB SQL, and the tests compare the two.
"""
