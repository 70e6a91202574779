"""feedsmith: Spark jobs for media-catalog feeds, translation workbooks and stored listing pages.

The package is organised by role:

* ``sources``   – loading the raw tables and decoding stored files (HTML pages, XLSX workbooks,
  SQLite catalog files) into DataFrames.
* ``functions`` – column expressions (XML escaping, item rendering, number parsing, blank tests).
* ``operators`` – reusable DataFrame operators (latest-version merge, first row per group,
  distributed ordinal numbering, ordered document assembly).
* ``plans``     – the queries themselves, grouped by family (catalog, related content,
  data quality, localization, listings, export).
* ``streaming`` – Structured Streaming jobs that keep the current tables and listing rows up to date.
* ``sinks``     – writers for XML feeds, translation bundles, language tables and text reports.
* ``jobs``      – one ``(spark, path)`` entry point per query, reading the tables under ``path``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
