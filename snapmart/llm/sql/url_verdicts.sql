-- Every rule is tried on every URL, without an index.
WITH sites(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
patterns(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
    FROM unnest(['casino', 'bets', 'betting', 'poker', 'pills', 'viagra', 'porn', 'xxx']) AS _(word)
    UNION ALL
    VALUES ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)'), ('/wp-admin/', '/wp-admin/'),
        ('/cart/*checkout^', '/cart/.*checkout([^a-z0-9]|$)'),
        ('^sessionid=', '(^|[^a-z0-9])sessionid=')
),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address
    FROM pages
),
fitted AS (
    SELECT *,
        (SELECT arg_max(s.host || s.path, length(s.host || s.path)) FROM sites AS s
         WHERE ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)) AS rule,
        (SELECT arg_max(pattern, (length(pattern), pattern)) FROM patterns
         WHERE regexp_matches(p.address, regex, 'is')) AS found
    FROM parsed AS p
)
SELECT page_id, f.host, f.path, rule,
    coalesce(s.verdict, IF(found IS NULL, 'allow', 'block')) AS verdict,
    IF(rule IS NULL, found, NULL) AS pattern
FROM fitted AS f LEFT JOIN sites AS s ON s.host || s.path = rule
