"""Data sources and sinks: files, column contracts and warehouse tables."""
