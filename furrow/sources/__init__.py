"""Sources and sinks: Parquet layers, CSV files and landed CSV lines."""
