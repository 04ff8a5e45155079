"""Data sources and storage: input directories, topics and warehouse tables."""
