"""Reusable DataFrame operators: one whole row per key (latest version, first under an ordering)
and distributed row numbering within groups."""
