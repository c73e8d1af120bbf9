"""DuckDB reference queries for the text jobs' output columns that plain SQL can express, used as test oracles."""

_ASCII_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS_SQL = rf"regexp_extract_all({_ASCII_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

RULE_MEASUREMENTS = rf"""WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WHITESPACE_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
           AS five
    FROM placed),
repeated AS (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, len({_WHITESPACE_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""

BENCHMARK_HITS = f"""WITH
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item, width, words[start : start + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)),
split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
           AS ten
    FROM placed),
tried AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM ahead),
hit AS (
    SELECT doc_id, item, unnest(range(place, place + tried.width)) AS word
    FROM tried JOIN windows ON windows.width = tried.width AND phrase = ten[1 : tried.width]),
totals AS (SELECT doc_id, count(DISTINCT word) AS n, list_sort(list_distinct(list(item))) AS ids FROM hit GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN totals USING (doc_id)"""

BASE_LICENSE_POSITIONS = f"""WITH split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING)
           AS four
    FROM placed),
labelled AS (
    SELECT *, CASE WHEN four = ['under', 'the', 'mit', 'license'] THEN 'mit'
                   WHEN four = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                   WHEN four[1:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM ahead),
found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word, list(DISTINCT label) AS labels
    FROM labelled WHERE label IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(array_to_string(list_sort(labels), ','), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)"""

MATCHING_URL_RULES = f"""WITH parsed AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/'))
SELECT *, (SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
           WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS rule
FROM parsed"""
