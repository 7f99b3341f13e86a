"""Data sources and sinks: landing directories, CSV exports, Parquet datasets and the warehouse."""
