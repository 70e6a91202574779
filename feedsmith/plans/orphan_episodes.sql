-- Current episodes with a NULL or unknown series.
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
)
SELECT e.asset_id AS episode_id, e.series_id,
       CASE WHEN e.series_id IS NULL THEN 'null_series' ELSE 'missing_series' END AS reason, e.episode_number
FROM ca e
WHERE e.asset_kind = 'tv_episode'
  AND (e.series_id IS NULL OR (e.series_id <> 0 AND e.series_id NOT IN (SELECT asset_id FROM ca WHERE asset_kind = 'tv_series')))
