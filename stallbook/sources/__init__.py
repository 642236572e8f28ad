"""Data sources and sinks: input directories, Bronze JSON and warehouse tables."""
