"""DuckDB reference queries for the ``jobs`` whose results can be expressed in SQL."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_BARE_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_BARE_WORDS} AS words FROM documents
), item_windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM (SELECT item_id, {_BARE_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (width, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hit_words USING (doc_id) GROUP BY doc_id
"""

PAGE_ARCHIVE = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS html FROM pages
), marked AS (
    SELECT *, if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM marked
"""

REPEATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER}) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER}), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def chats_read_back(conversations: str = "conversations") -> str:
    """Return the reference query for ``chat.audit_chats``.

    Formatting adds 24 characters plus the role name per block, 10 per additional turn in a block, and 1 per escape.
    """
    return rf"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {conversations}
), ordered AS (
    SELECT *, row_number() OVER chat AS place, role IS DISTINCT FROM lag(role) OVER chat AS opens
    FROM turns WINDOW chat AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), chats AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS spelled,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS learned,
        sum(if(opens, 24 + length(role), 10) + length(text) + len(regexp_extract_all(text, '<[|\\]'))) AS chars
    FROM ordered GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spelled) AS turns_sha256, length(learned) AS loss_chars,
    sha256(learned) AS loss_sha256, chars::BIGINT AS formatted_chars
FROM chats
"""
