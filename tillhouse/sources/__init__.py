"""Data sources and sinks: inputs, topics, lake tables and the catalog."""
