"""Reference SQL (DuckDB dialect) stating the results of queries, kept beside the plans.

Each ``<name>.sql`` file in this folder computes what the query of that name returns, over views
named as the input tables. The tests compare the Spark plans with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Streaming jobs whose final table is stated by the SQL of the batch job they keep up to date.
STREAM_RESULTS = {"asset_change_stream": "current_assets", "text_change_stream": "current_texts"}


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside the plans."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}


def stream_oracle_queries() -> dict[str, str]:
    """Streaming job name -> SQL of the batch result its final table must equal."""
    sql = oracle_queries()
    return {stream: sql[batch] for stream, batch in STREAM_RESULTS.items()}
