"""Entry points: functions of `(spark, data_dir)` that read the input tables, run a job and return its result.

All other arguments are keyword-only. Entry points that accept `out_dir` write tables or files there; if it is
omitted, they use a scratch folder that is deleted at application exit. Each package's .sql files define the expected
results for the default arguments in DuckDB SQL, and the tests compare the two implementations.
"""
