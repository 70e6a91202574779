-- Audio under listen genres in language 25, numbered for display.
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
g AS (
    SELECT DISTINCT genre_id, language_id, display_order AS genre_order, genre_type, genre_name FROM genre
),
ag AS (SELECT DISTINCT asset_kind, asset_id, genre_id FROM asset_genre)
SELECT row_number() OVER (ORDER BY g.genre_order NULLS FIRST, a.display_order NULLS FIRST, g.genre_id, a.asset_id) AS position,
       g.genre_id, a.asset_id AS aod_id, a.poster_small, a.poster_medium, a.poster_large, t.title, t.artist_name AS subheader
FROM ca a
JOIN ct t ON t.asset_kind = 'aod' AND t.asset_id = a.asset_id AND t.language_id = 25
JOIN ag ON ag.asset_kind = 'aod' AND ag.asset_id = a.asset_id
JOIN g ON g.genre_id = ag.genre_id AND g.language_id = 25 AND g.genre_type = 'listen'
WHERE a.asset_kind = 'aod'
