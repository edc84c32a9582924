"""The jobs.

Each takes a session and the folder of input tables, and returns its main result as a DataFrame. Jobs that also
store tables, reports or models take an `output` folder. The `*_sql` modules state many of the results a second
time in plain DuckDB SQL, as a specification that the tests hold the jobs to.
"""
