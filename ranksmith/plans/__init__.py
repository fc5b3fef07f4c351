"""End-to-end jobs over a folder of tables.

Each job takes the session and the folder holding the input tables
(``<folder>/<table>.parquet``) plus its parameters, and returns a lazy
DataFrame.  Jobs that must leave files behind (models, exports, quarantine
tables) write them under a fresh folder in the session's checkpoint
directory, or under a folder the caller passes.

Several modules also carry DuckDB SQL constants that state what a job
returns, over the same tables registered as views; the tests compare the
jobs with them.
"""
