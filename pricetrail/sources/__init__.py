"""Sources and sinks: wide Parquet sources, landed snapshots, the manifest, model tables and feeds."""
