"""Column expressions used by the plans: XML text (escaping, items, messages) and listing text
(blank tests, whole-number parsing, report lines). All are native Spark expressions."""
