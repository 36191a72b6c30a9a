-- Each URL's longest fitting rule, or else the first blocked word of its host.
WITH
rules (rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
decided AS (
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict,
           [word FOR word IN regexp_split_to_array(host, '[^a-z]+') IF rule_host IS NULL AND word IN (
               'adult', 'escort', 'porn', 'xxx', 'ads', 'adserver', 'popunder', 'bets', 'betting', 'casino', 'poker',
               'pills', 'viagra', 'malware', 'phishing', 'spam', 'warez')][1] AS blocked_word
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(blocked_word IS NULL, 'allow', 'block')) AS verdict, blocked_word
FROM decided
