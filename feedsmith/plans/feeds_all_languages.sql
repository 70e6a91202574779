-- Watch feed of every interface language, numbered per language.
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
ag AS (SELECT DISTINCT asset_kind, asset_id, genre_id FROM asset_genre),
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
wc AS (
    SELECT *, CASE WHEN series_id = '0' THEN content_id ELSE series_id END AS group_key FROM (
        SELECT 'movie' AS content_type, t.language_id, g.genre_id, g.genre_order, g.genre_type, g.genre_name,
               a.display_order, a.poster_small, a.poster_medium, a.poster_large, t.title, t.description,
               CAST(a.asset_id AS VARCHAR) AS content_id, '0' AS series_id
        FROM ca a
        JOIN ct t ON t.asset_kind = 'vod' AND t.asset_id = a.asset_id AND t.language_id IN (SELECT language_id FROM gui_language)
        JOIN ag ON ag.asset_kind = 'vod' AND ag.asset_id = a.asset_id
        JOIN g ON g.genre_id = ag.genre_id AND g.language_id = t.language_id AND g.genre_type = 'watch'
        WHERE a.asset_kind = 'vod'
        UNION ALL
        SELECT 'tv', es.language_id, g.genre_id, g.genre_order, g.genre_type, g.genre_name,
               es.display_order, es.poster_small, es.poster_medium, es.poster_large, es.title,
               CASE WHEN es.series_text_found THEN es.series_description ELSE es.episode_description END,
               CASE WHEN es.series_id = 0 THEN CAST(es.episode_id AS VARCHAR) ELSE '0' END,
               CAST(es.series_id AS VARCHAR)
        FROM es
        JOIN ag ON ag.asset_kind = 'tv_episode' AND ag.asset_id = es.episode_id
        JOIN g ON g.genre_id = ag.genre_id AND g.language_id = es.language_id AND g.genre_type = 'watch'
        WHERE es.language_id IN (SELECT language_id FROM gui_language)
    )
),
wg AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY language_id, genre_id, group_key
            ORDER BY display_order NULLS FIRST, poster_small NULLS FIRST, poster_medium NULLS FIRST,
                     poster_large NULLS FIRST, title NULLS FIRST, content_id NULLS FIRST,
                     series_id NULLS FIRST, content_type NULLS FIRST) AS rn
        FROM wc) WHERE rn = 1
)
SELECT language_id,
       row_number() OVER (PARTITION BY language_id ORDER BY genre_order NULLS FIRST, display_order NULLS FIRST, genre_id,
                                                         group_key NULLS FIRST) AS position,
       genre_id, group_key, poster_small, poster_medium, poster_large, title, content_id, series_id, content_type
FROM wg
