-- Current catalog objects: the latest version per (asset_kind, asset_id); ties keep the row
-- smallest by the remaining columns in table order, NULLs first.
SELECT asset_kind, asset_id, cms_id, series_id, episode_number, display_order, display_order_cell,
       category, showcase_type, poster_small, poster_medium, poster_large, modified_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY asset_kind, asset_id
        ORDER BY modified_at DESC, cms_id ASC NULLS FIRST, series_id ASC NULLS FIRST,
                 episode_number ASC NULLS FIRST, display_order ASC NULLS FIRST,
                 display_order_cell ASC NULLS FIRST, category ASC NULLS FIRST,
                 showcase_type ASC NULLS FIRST, poster_small ASC NULLS FIRST,
                 poster_medium ASC NULLS FIRST, poster_large ASC NULLS FIRST) AS rn
    FROM media_asset
) WHERE rn = 1
