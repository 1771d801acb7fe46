WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           'word:' || list_min(list_intersect(
               regexp_extract_all(host, '\p{L}+'),
               ['ads', 'adult', 'bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'spam',
                'viagra', 'xxx'])) AS listed
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule,
       coalesce(verdict, if(listed IS NULL, 'allow', 'block')) AS verdict, listed
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
