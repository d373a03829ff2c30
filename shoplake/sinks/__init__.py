"""Output sinks: atomically updated Parquet tables, change files and catalog views."""
