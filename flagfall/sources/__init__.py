"""Data sources and storage: directories, landed files and warehouse tables."""
