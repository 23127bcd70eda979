-- Raw value of the utm_source query parameter of each page URL.
SELECT page_id,
       CASE WHEN strpos(url, 'utm_source=') > 0
            THEN nullif(split_part(substr(url, strpos(url, 'utm_source=') + length('utm_source=')), '&', 1), '') END
       AS url_parameter
FROM pages
