"""Data sources and sinks: declared schemas, Parquet and text folders, and the ``Books`` table store."""
