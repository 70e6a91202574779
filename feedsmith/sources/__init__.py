"""Inputs: the stored tables (batch and streaming reads), XLSX workbooks decoded into cells, SQLite
catalog files read through a Spark data source, and listing rows extracted from stored pages."""
