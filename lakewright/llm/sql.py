"""DuckDB reference SQL for the corpus queries, covering the columns that do not depend on a model."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _windows(size: int) -> str:
    ngram_expr = " || ' ' || ".join(
        f"lead(word, {offset}) OVER in_order" for offset in range(size)
    )
    return f"""
    split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents),
    windows AS (
        SELECT doc_id, first, {ngram_expr} AS run
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS first FROM split)
        WINDOW in_order AS (PARTITION BY doc_id ORDER BY first) QUALIFY run IS NOT NULL
    )"""


WORD_AND_LINE_COUNTS = rf"""
WITH {_windows(3)},
repeats AS (SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n FROM (SELECT doc_id, unnest(range(first, first + 3)) AS word FROM repeats)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

REPEATED_PASSAGE_WORDS = f"""
WITH {_windows(50)},
repeats AS (
    SELECT doc_id, first, row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1 AS seen_before
    FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1
),
covered AS (SELECT doc_id, seen_before, unnest(range(first, first + 50)) AS word FROM repeats)
SELECT doc_id, count(DISTINCT word) AS repeated_words, count(DISTINCT word) FILTER (WHERE seen_before) AS removed_words
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

RULE_MATCH_COUNTS = """
WITH matched AS (
    SELECT doc_id, regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS keys, regexp_extract_all(text, '[0-9a-f]+') AS digits,
           regexp_extract_all(
               text, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
           ) AS assigned
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT doc_id, len([1 FOR found IN assigned IF length(found) >= 6]) AS n_assign,
       len([1 FOR found IN keys IF length(found) >= 20]) AS n_access,
       len([1 FOR found IN digits IF length(found) >= 24]) AS n_hex
FROM matched
"""

# Water-filling: cap each source at three times its size and redistribute the excess until none exceeds its cap.
SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT sum(source_size) / sum(weight) AS level FROM sources
    UNION
    SELECT (
        SELECT (sum(source_size) - sum(if(level * weight > 3 * source_size, 3 * source_size, 0)))
               / sum(if(level * weight > 3 * source_size, 0, weight))
        FROM sources
    ) FROM levels
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
