"""The analyses: functions from DataFrames to DataFrames built from Spark operators."""
