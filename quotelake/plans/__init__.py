"""Predefined jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write tables use a new directory in the cluster's shared storage and read their results back
from those tables. Each module has a companion `<module>_sql` with independently written DuckDB
reference queries, which the tests compare the job results against.
"""
