-- Current ads times interface languages.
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
ads AS (
    SELECT a.asset_id AS ad_id, l.language_id, a.cms_id, a.poster_small, '' AS title
    FROM ca a CROSS JOIN (SELECT DISTINCT language_id FROM gui_language) l
    WHERE a.asset_kind = 'ad'
)
SELECT ad_id, language_id, cms_id, poster_small, title FROM ads
