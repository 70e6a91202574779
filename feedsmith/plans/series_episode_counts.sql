-- Episodes, language reach and existence per series id of current episodes.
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
SELECT e.series_id, count(DISTINCT e.asset_id) AS episodes,
       count(DISTINCT t.language_id) AS languages,
       bool_or(s.asset_id IS NOT NULL AND e.series_id <> 0) AS series_found
FROM ca e
LEFT JOIN ct t ON t.asset_kind = 'tv_episode' AND t.asset_id = e.asset_id
LEFT JOIN ca s ON s.asset_kind = 'tv_series' AND s.asset_id = e.series_id
WHERE e.asset_kind = 'tv_episode'
GROUP BY e.series_id
