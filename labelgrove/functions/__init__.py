"""Column expressions and conversion helpers. None of them triggers a Spark job."""
