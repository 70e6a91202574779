-- Home tiles in language 25 with a current text, numbered for display.
WITH ca AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY asset_kind, asset_id
            ORDER BY modified_at DESC, cms_id ASC NULLS FIRST, series_id ASC NULLS FIRST,
                     episode_number ASC NULLS FIRST, display_order ASC NULLS FIRST,
                     display_order_cell ASC NULLS FIRST, category ASC NULLS FIRST,
                     showcase_type ASC NULLS FIRST, poster_small ASC NULLS FIRST,
                     poster_medium ASC NULLS FIRST, poster_large ASC NULLS FIRST) AS rn
        FROM media_asset) WHERE rn = 1
), ct AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY asset_kind, asset_id, language_id
            ORDER BY modified_at DESC, title ASC NULLS FIRST, description ASC NULLS FIRST,
                     artist_name ASC NULLS FIRST) AS rn
        FROM asset_text) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY s.display_order ASC NULLS FIRST, s.display_order_cell ASC NULLS FIRST,
                                   s.asset_id) AS position,
       s.asset_id AS showcase_id, s.category AS section, s.poster_large AS poster,
       s.poster_small, s.poster_medium, s.poster_large, t.title
FROM ca s
JOIN ct t ON t.asset_kind = 'showcase' AND t.asset_id = s.asset_id AND t.language_id = 25
WHERE s.asset_kind = 'showcase' AND s.showcase_type = 'home'
  AND s.category IS NOT NULL AND s.category NOT IN ('ad', 'application')
