"""Structured Streaming jobs: versioned exports upserted into current tables (``changes``) and
listing rows and the price screen appended as pages arrive (``listings``)."""
