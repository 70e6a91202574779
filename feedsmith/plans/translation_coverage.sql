-- Share of current objects per feed kind with text in each interface language.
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
),
k AS (
    SELECT * FROM (VALUES ('showcase'), ('aod'), ('vod'), ('tv_episode'), ('tv_series'), ('game')) AS v(asset_kind)
)
SELECT asset_kind, language_id, objects, with_text,
       CASE WHEN objects = 0 THEN 0.0 ELSE with_text / objects END AS coverage
FROM (
    SELECT k.asset_kind, l.language_id,
           (SELECT count(*) FROM ca WHERE ca.asset_kind = k.asset_kind) AS objects,
           (SELECT count(*) FROM ca JOIN ct ON ct.asset_kind = ca.asset_kind AND ct.asset_id = ca.asset_id
            WHERE ca.asset_kind = k.asset_kind AND ct.language_id = l.language_id) AS with_text
    FROM k CROSS JOIN (SELECT DISTINCT language_id FROM gui_language) l
)
