"""DuckDB reference SQL for the exact corpus queries. It follows the definitions directly and is not optimised."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT DISTINCT doc_id, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelled FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
said_before AS (FROM windows QUALIFY row_number() OVER (PARTITION BY spelled ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM said_before),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len({_WORDS}) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM documents LEFT JOIN kept USING (doc_id)
"""

BASE_QUALITY_COUNTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS copy, doc_id, {_WORDS} AS words, coalesce(text, '') AS whole,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
places AS (SELECT copy, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT copy, place, string_agg(word, ' ') OVER ahead AS spelled FROM places
    WINDOW ahead AS (PARTITION BY copy ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5),
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY copy, spelled) > 1),
covered AS (
    SELECT copy, count(DISTINCT place) AS n_covered
    FROM (SELECT copy, unnest(range(place, place + 5)) AS place FROM repeats) GROUP BY copy)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (copy)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place:place + 4])::INT + 1] FOR place IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(original < page_id, 'revisit', 'response') AS record_type, if(original < page_id, original, NULL) AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT DISTINCT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
texts AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS linked FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    FROM links UNION SELECT reached.doc_id, links.linked FROM reached JOIN links ON reached.linked = links.doc_id),
components AS (SELECT doc_id, min(linked) AS least FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(least, doc_id) AS component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components USING (doc_id)
"""
