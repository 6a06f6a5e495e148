"""DuckDB queries for the corpus reports that are straightforward to express in SQL."""

from matchform.llm.quality import INSULTS

_SEVERE_INSULTS = [word for word, weight in INSULTS.items() if weight == 2]
_WHITESPACE_SPLIT_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS content, {_WHITESPACE_SPLIT_WORDS} AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        [w FOR w IN regexp_extract_all(lower(content), '\p{{L}}+') IF w IN {list(INSULTS)}] AS insults
    FROM documents
),
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS phrase FROM places
),
repeated AS (SELECT * FROM phrases WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (SELECT row_no, count(DISTINCT place - back) AS n FROM repeated, range(5) AS steps(back) GROUP BY row_no),
echoes AS (SELECT row_no, count(*) AS n FROM phrases WHERE phrase[-1] = phrase[-2] GROUP BY row_no)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 100 * coalesce(echoes.n, 0) <= 30 * n_words
        AND 4 * n_symbols <= n_words
        AND 100 * len(regexp_extract_all(content, '\p{{Lu}}')) <= 40 * word_chars
        AND (200 * len(insults) <= n_words OR len(list_distinct(insults)) + len(list_intersect(insults, {_SEVERE_INSULTS})) < 3)
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN covered USING (row_no) LEFT JOIN echoes USING (row_no)
"""

BENCHMARK_HITS = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_LOWERCASE_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWERCASE_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT row_no, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hit_words AS (
    SELECT row_no, item_id, unnest(range(place, place + size)) AS hit FROM phrases JOIN windows USING (phrase)
),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""
