"""Named jobs: each takes (spark, folder of Parquet tables) and returns a DataFrame.

Where a job's result can be stated in plain SQL, a ``*_SQL`` constant beside
it gives that statement over the same tables (registered as views under
their names) for use as an independent check.
"""
