"""Data sources and sinks: Parquet extracts, warehouse tables, databases and APIs."""
