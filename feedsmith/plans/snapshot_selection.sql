-- Pages of the screened zones (no category or item filter).
SELECT snapshot_id, zone, category, search_text, captured_at FROM market_snapshot WHERE zone IN ('4', '10', '11', '12', '13')
