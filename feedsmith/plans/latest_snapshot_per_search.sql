-- Newest page per distinct search, ties to the smallest id, with page counts.
SELECT zone, category, search_text, snapshot_id, captured_at, pages FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, category, search_text ORDER BY captured_at DESC, snapshot_id) AS rn,
           count(*) OVER (PARTITION BY zone, category, search_text) AS pages
    FROM market_snapshot
) WHERE rn = 1
