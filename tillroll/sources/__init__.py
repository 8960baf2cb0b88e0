"""Sources and sinks: the Parquet log, CSV extracts, stored model builds and CSV exports."""
