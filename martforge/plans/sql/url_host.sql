-- Host of each page URL, with or without a scheme.
SELECT page_id,
       split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS url_host
FROM pages
