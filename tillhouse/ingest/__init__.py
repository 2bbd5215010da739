"""Ingestion of CSV order exports into the topic and then the lake."""
