"""DuckDB reference SQL for selected corpus queries, without hash-based matching or sketches."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT_SQL = "coalesce(text, '')"

_LINES_CTE = rf"""
lines AS (
    SELECT doc_id, line_no, line,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split({_TEXT_SQL}, chr(10)) AS parts FROM documents)))"""

TEXTS_WITHOUT_COMMON_LINES = f"""
WITH {_LINES_CTE},
judged AS (
    SELECT *, trimmed != ''
        AND count(DISTINCT doc_id) OVER (PARTITION BY {_LOWERCASE_SQL.format("trimmed")}) >= 10 AS common
    FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT common), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id"""

HOST_VERDICTS = f"""
WITH {_LINES_CTE},
texts AS (SELECT doc_id, source AS host, {_WORDS_SQL.format(_TEXT_SQL)} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE three IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        len(regexp_extract_all(coalesce(array_to_string(words, ''), ''), '[#*$%&|<>]'))
            AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM lines
            WHERE lines.doc_id = texts.doc_id AND trimmed != '') AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = texts.doc_id)
            AS n_repeat_words
    FROM texts),
judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measured),
hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (base_failed) AS failures
    FROM judged WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT sum(failures) / sum(n) AS mean,
        sum(failures ** 2 / n) - sum(n) * mean ** 2 - mean * (1 - mean) * (count(*) - 1) AS excess,
        mean * (1 - mean) * (sum(n) - sum(n ** 2) / sum(n) - count(*) + 1) AS most,
        least(greatest(IF(excess > 0, most / excess - 1, 1e6), 2), 1e6) AS strength
    FROM hosts),
rates AS (
    SELECT *, (SELECT (failures + mean * strength) / (n + strength) FROM prior) AS rate FROM hosts)
SELECT judged.* EXCLUDE (host), NOT base_failed AND coalesce(rate <= 0.5, true) AS kept, host,
    n AS host_documents, failures AS host_failures, rate AS host_rate,
    coalesce(rate > 0.5, false) AS host_rejected
FROM judged LEFT JOIN rates USING (host)"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL.format(_TEXT_SQL))} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER w AS shingle FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER w = 5),
held AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
sets AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)"""
