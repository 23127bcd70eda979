-- Path of each page URL without the leading slash and the query string.
WITH s AS (SELECT page_id, replace(replace(url, 'http://', ''), 'https://', '') AS s FROM pages)
SELECT page_id,
       CASE WHEN s IS NULL THEN NULL
            WHEN strpos(s, '/') > 0 THEN split_part(substr(s, strpos(s, '/') + 1), '?', 1)
            WHEN strpos(s, '?') > 0 THEN ''
            ELSE s END AS url_path
FROM s
