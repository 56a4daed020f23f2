"""Predefined queries over a data directory containing the standard tables as `<name>.parquet`.

Each query takes a SparkSession and the data directory and returns a DataFrame. Jobs write their
outputs to a new directory under `spark.checkpoint.dir`. Queries expressible in plain SQL have an
adjacent constant with reference SQL in the DuckDB dialect, which the tests validate them against.
"""
