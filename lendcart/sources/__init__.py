"""Sources and sinks: catalog tables, Parquet, text, CSV ID lists and updatable tables."""
