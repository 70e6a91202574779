-- Rows, exact repeats and superseded versions per export table and kind.
WITH ca AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY asset_kind, asset_id
            ORDER BY modified_at DESC, cms_id ASC NULLS FIRST, series_id ASC NULLS FIRST,
                     episode_number ASC NULLS FIRST, display_order ASC NULLS FIRST,
                     display_order_cell ASC NULLS FIRST, category ASC NULLS FIRST,
                     showcase_type ASC NULLS FIRST, poster_small ASC NULLS FIRST,
                     poster_medium ASC NULLS FIRST, poster_large ASC NULLS FIRST) AS rn
        FROM media_asset) WHERE rn = 1
),
ct AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY asset_kind, asset_id, language_id
            ORDER BY modified_at DESC, title ASC NULLS FIRST, description ASC NULLS FIRST,
                     artist_name ASC NULLS FIRST) AS rn
        FROM asset_text) WHERE rn = 1
)
SELECT 'media_asset' AS source_table, asset_kind, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM media_asset m WHERE m.asset_kind = o.asset_kind)) AS repeats,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM media_asset m WHERE m.asset_kind = o.asset_kind))
         - (SELECT count(*) FROM ca WHERE ca.asset_kind = o.asset_kind) AS superseded
FROM media_asset o GROUP BY asset_kind
UNION ALL
SELECT 'asset_text', asset_kind, count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_text m WHERE m.asset_kind = o.asset_kind)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_text m WHERE m.asset_kind = o.asset_kind))
         - (SELECT count(*) FROM ct WHERE ct.asset_kind = o.asset_kind)
FROM asset_text o GROUP BY asset_kind
UNION ALL
SELECT 'asset_genre', asset_kind, count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_genre m WHERE m.asset_kind = o.asset_kind)), 0
FROM asset_genre o GROUP BY asset_kind
