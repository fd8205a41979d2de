"""DuckDB reference SQL that the tests use to validate the corpus queries, for results expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "ifnull(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WHITESPACE = r"\x20\x09-\x0D"
_WORD = f"'[^{_WHITESPACE}]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_sort(list_distinct(
        [array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(greatest(len(w) - 4, least(len(w), 1)))])) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS w FROM documents)),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM held a JOIN held b USING (shingle)
    GROUP BY here, there, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS copy_of
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

# Compute CRC-32 bit by bit using the reversed polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> b) & 1 FOR b IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)), 4294967295::BIGINT))"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERED}, {_WORD}), '')) AS token
    FROM (SELECT *, {_ID_CRC32} % 10 = 0 AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT ifnull(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((ifnull(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

TEXTS_WITHOUT_BOILERPLATE = f"""
WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number, parts <> [''] AS has_text
    FROM (SELECT *, string_split({_TEXT}, chr(10)) AS parts FROM documents)),
trimmed AS (SELECT *, regexp_replace(line, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g') AS content FROM numbered),
judged AS (SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS goes FROM trimmed)
SELECT doc_id, ifnull(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
    count(*) FILTER (has_text) AS n_lines, count(*) FILTER (goes) AS n_removed
FROM judged GROUP BY doc_id
"""

QUALITY_COUNTS = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS w, regexp_extract_all({_TEXT}, '[#*$%&|<>]') AS symbols,
        [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
starts AS (
    SELECT doc_id, i
    FROM (SELECT doc_id, unnest([{{'i': i, 'gram': w[i + 1:i + 5]}} FOR i IN range(len(w) - 4)], max_depth := 2)
        FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
repeats AS (SELECT doc_id, count(DISTINCT i + step) AS covered FROM starts, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, ifnull(length(array_to_string(w, '')), 0) AS word_chars, len(symbols) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, ifnull(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
labelled AS (
    SELECT doc_id, [
        CASE WHEN w[i + 1:i + 2] IN (['mit', 'license'], ['apache', 'license']) THEN w[i + 1]
            WHEN w[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl' END FOR i IN range(len(w))] AS found
    FROM split)
SELECT doc_id, len(found) AS n_words, len(places) AS n_base, places[1] AS first_word, places[-1] AS last_word,
    ifnull(array_to_string(list_sort(list_distinct(found)), ','), '') AS base_labels
FROM (SELECT *, [i FOR i IN range(len(found)) IF found[i + 1] IS NOT NULL] AS places FROM labelled)
"""
