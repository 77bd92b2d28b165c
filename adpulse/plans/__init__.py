"""End-to-end jobs: each takes a SparkSession and a data folder holding the
Parquet tables and returns its result as a DataFrame (nothing is collected)."""
