"""Data sources and sinks: files, catalog tables, exports and model clients."""
