"""Writers for feed documents, translation bundles, language tables and listing reports.

Every document is written as ordered text lines, never as one value: the lines are partitioned by
document and sorted within partitions, so that one task streams each document into one file without
holding it in memory.
"""

__all__ = [
]
