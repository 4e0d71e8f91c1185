"""DuckDB reference queries for output columns expressible in SQL. Other columns are tested against brute force."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TEXT_STATISTICS = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, {_WORDS.format("body")} AS words,
               list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five FROM placed
    ),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT word) AS n
        FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS word FROM repeated) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""

LICENSE_PHRASES = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
    labelled AS (
        SELECT doc_id, place, CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
            WHEN [word, lead(word) OVER onward, lead(word, 2) OVER onward] = ['general', 'public', 'license'] THEN 'gpl'
        END AS label
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, len(any_value(words)) AS n_words, count(label) AS n_base,
           min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN (SELECT * FROM labelled WHERE label IS NOT NULL) USING (doc_id)
    GROUP BY doc_id
"""

PAGE_REVISITS = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes,
           CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM firsts
"""
