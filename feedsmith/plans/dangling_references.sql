-- References to no current object or genre, counted per table, check and id.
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
SELECT source_table, check_name, ref_id, count(*) AS rows FROM (
    SELECT 'asset_genre' AS source_table, 'object' AS check_name, ag.asset_id AS ref_id FROM asset_genre ag
    WHERE NOT EXISTS (SELECT 1 FROM ca WHERE ca.asset_kind = ag.asset_kind AND ca.asset_id = ag.asset_id)
    UNION ALL
    SELECT 'asset_genre', 'genre', ag.genre_id FROM asset_genre ag
    WHERE ag.genre_id NOT IN (SELECT genre_id FROM genre)
    UNION ALL
    SELECT 'media_asset', 'series', e.series_id FROM ca e
    WHERE e.asset_kind = 'tv_episode' AND e.series_id IS NOT NULL AND e.series_id <> 0
      AND e.series_id NOT IN (SELECT asset_id FROM ca WHERE asset_kind = 'tv_series')
    UNION ALL
    SELECT 'object_relationship', 'target',
           CASE WHEN r.relation_series_id = 0 THEN r.relation_content_id ELSE r.relation_series_id END
    FROM object_relationship r
    WHERE NOT (r.relation_series_id = 0 AND r.relation_content_id IN (SELECT asset_id FROM ca))
      AND NOT (r.relation_content_id = 0 AND r.relation_series_id IN (SELECT asset_id FROM ca WHERE asset_kind = 'tv_series'))
    UNION ALL
    SELECT 'asset_text', 'object', t.asset_id FROM ct t
    WHERE NOT EXISTS (SELECT 1 FROM ca WHERE ca.asset_kind = t.asset_kind AND ca.asset_id = t.asset_id)
) GROUP BY 1, 2, 3
