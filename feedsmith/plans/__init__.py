"""The queries as DataFrame plans, by family: ``catalog`` (current tables and feeds), ``related``
(related content), ``history`` (feeds as of a time and their changes), ``quality`` (catalog
reports), ``export`` (XML feed documents), ``localization`` (workbook remap and locale bundles) and
``listings`` (stored result pages). Each ``<query>.sql`` file beside them states a query's result
in DuckDB SQL, for the tests."""
