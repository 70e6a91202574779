-- Tags of current objects matched to their texts and to genres of the text's language.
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
SELECT ag.asset_kind, ag.asset_id, ag.genre_id, t.language_id, g.genre_type, g.genre_name, g.genre_order, t.title
FROM ag
JOIN ca a ON a.asset_kind = ag.asset_kind AND a.asset_id = ag.asset_id
JOIN ct t ON t.asset_kind = ag.asset_kind AND t.asset_id = ag.asset_id
JOIN g ON g.genre_id = ag.genre_id AND g.language_id = t.language_id
