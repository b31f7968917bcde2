"""DuckDB reference queries for the corpus jobs that do not depend on a model, hash ordering or tokeniser."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM split JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.n)) AS word
    FROM windows doc JOIN windows item ON doc.gram = item.gram WHERE item.is_item AND NOT doc.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""

URL_VERDICTS = r"""
WITH rules(action, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host, nullif(regexp_extract(
        host,
        '(^|[.@])((ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org))\.?(:\d*)?$',
        2
    ), '') AS blocked_domain
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
    coalesce(action, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY source, md5(coalesce(text, ''))) AS page FROM documents
), lines AS (
    SELECT doc_id, source, page, unnest(parts) AS line,
        generate_subscripts(parts, 1) AS line_no, trim(unnest(parts), E' \t\r\f' || chr(11)) AS bare
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM numbered)
), ends AS (
    SELECT source, page, strlen(bare) AS size, unnest(['<' || left(bare, 32), '>' || right(bare, 32)]) AS line_end
    FROM lines WHERE bare != ''
), alike AS (
    SELECT page FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, line_end) > 1 AS shared FROM ends)
    GROUP BY page HAVING 3 * sum(if(shared, size, 0)) >= sum(size)
), shingles AS (
    SELECT DISTINCT source, page,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM numbered JOIN alike USING (page))
), families AS (
    SELECT page, list(n ORDER BY n)[count(*) // 5 + 1] AS copies
    FROM (SELECT page, count(*) OVER (PARTITION BY source, shingle) AS n FROM shingles) GROUP BY page
), weights AS (
    SELECT source, page, 1 / coalesce(copies, 1) AS weight,
        round(sum(weight) OVER (PARTITION BY source), 6) AS host_pages
    FROM (SELECT DISTINCT source, page FROM numbered) LEFT JOIN families USING (page)
), judged AS (
    SELECT page, bare, round(sum(weight) OVER (PARTITION BY source, bare), 6) AS pages,
        pages / host_pages AS share,
        bare != '' AND share > 0.02 AND (pages >= 5 OR pages >= 2 AND share >= 0.5) AS dropped
    FROM (SELECT DISTINCT page, bare FROM lines) JOIN weights USING (page)
), cleaned AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped) AS kept,
        count(*) FILTER (dropped) AS n_dropped_lines
    FROM lines JOIN judged USING (page, bare) GROUP BY doc_id
)
SELECT doc_id, source, if(text IS NULL, NULL, coalesce(kept, '')) AS text, n_dropped_lines
FROM documents JOIN cleaned USING (doc_id)
"""
