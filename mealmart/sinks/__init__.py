"""Output sinks: Parquet directories, updatable tables and declared warehouse tables."""
