"""Data sources and sinks: tables, topics, archive directories, the catalog and the weather API."""
