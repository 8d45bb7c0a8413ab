"""Data sources and sinks: exported input tables and warehouse tables."""
