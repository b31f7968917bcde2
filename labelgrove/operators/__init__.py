"""Generic operators for labelled data. They take and return DataFrames, with no hard-coded table names or paths."""
