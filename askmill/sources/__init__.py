"""Data sources and sinks: explicit schemas, dump files, stored documents and updatable tables."""
