-- Distinct linkable content per language.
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
es AS (
    SELECT e.asset_id AS episode_id, et.language_id,
           CASE WHEN e.series_id = 0 THEN e.asset_id ELSE 0 END AS content_id,
           e.series_id, s.asset_id IS NOT NULL AS series_found,
           COALESCE(s.display_order, e.episode_number) AS display_order,
           COALESCE(s.poster_small, e.poster_small) AS poster_small,
           COALESCE(s.poster_medium, e.poster_medium) AS poster_medium,
           COALESCE(s.poster_large, e.poster_large) AS poster_large,
           COALESCE(st.title, et.title) AS title,
           COALESCE(st.description, et.description) AS description,
           st.asset_id IS NOT NULL AS series_text_found, st.description AS series_description,
           et.description AS episode_description, e.cms_id
    FROM ca e
    JOIN ct et ON et.asset_kind = 'tv_episode' AND et.asset_id = e.asset_id
    LEFT JOIN ca s ON s.asset_kind = 'tv_series' AND s.asset_id = e.series_id AND e.series_id <> 0
    LEFT JOIN ct st ON st.asset_kind = 'tv_series' AND st.asset_id = s.asset_id AND st.language_id = et.language_id
    WHERE e.asset_kind = 'tv_episode'
),
ads AS (
    SELECT a.asset_id AS ad_id, l.language_id, a.cms_id, a.poster_small, '' AS title
    FROM ca a CROSS JOIN (SELECT DISTINCT language_id FROM gui_language) l
    WHERE a.asset_kind = 'ad'
),
ci AS (
    SELECT DISTINCT * FROM (
        SELECT a.asset_id AS content_id, CAST(0 AS BIGINT) AS series_id, a.cms_id, a.poster_small, t.title,
               t.language_id, a.asset_kind AS content_kind
        FROM ca a JOIN ct t ON t.asset_kind = a.asset_kind AND t.asset_id = a.asset_id
        WHERE a.asset_kind IN ('vod', 'aod', 'game')
        UNION ALL
        SELECT content_id, series_id, cms_id, poster_small, title, language_id, 'tv_episode' FROM es
        UNION ALL
        SELECT ad_id, CAST(0 AS BIGINT), cms_id, poster_small, title, language_id, 'ad' FROM ads
    )
)
SELECT * FROM ci
