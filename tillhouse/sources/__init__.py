"""Data sources and sinks: sales files, warehouse tables, extracts and databases."""
