-- Current texts: the latest version per (asset_kind, asset_id, language_id); ties keep the
-- smallest title, description, artist_name, NULLs first.
SELECT asset_kind, asset_id, language_id, title, description, artist_name, modified_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY asset_kind, asset_id, language_id
        ORDER BY modified_at DESC, title ASC NULLS FIRST, description ASC NULLS FIRST,
                 artist_name ASC NULLS FIRST) AS rn
    FROM asset_text
) WHERE rn = 1
