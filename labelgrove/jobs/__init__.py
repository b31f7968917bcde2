"""Built-in jobs for a study that classifies fungi as poisonous or edible.

A job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module provides DuckDB SQL reference implementations of the matching jobs, and the tests compare the two.
"""
