"""Table sources and sinks: Parquet tables, headed CSV path files and reports."""
