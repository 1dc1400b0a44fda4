"""Data sources: landing folders of CSV and Excel files, and data folders of Parquet tables."""
