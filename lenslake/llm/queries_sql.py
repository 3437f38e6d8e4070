"""DuckDB SQL equivalents of the queries in `queries`, written against views named after the corpus tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, text, if(text <> '', string_split(text, chr(10)), []) AS lines FROM documents),
lines AS (SELECT DISTINCT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
filled AS (SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line FROM lines),
windows AS (
    SELECT doc_id, number AS opens, lead(number, 2) OVER onward AS closes,
        [line, lead(line, 1) OVER onward, lead(line, 2) OVER onward] AS content
    FROM filled WHERE line <> '' WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM windows WHERE closes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, opens) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(opens, closes + 1)) AS number FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY number) AS remaining
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_removed,
    if(text IS NULL, NULL, coalesce(remaining, '')) AS text
FROM split LEFT JOIN kept USING (doc_id)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT DISTINCT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM split),
windows AS (
    SELECT doc_id, number, string_agg(word, ' ') OVER onward AS content, count(*) OVER onward AS n_words
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
later AS (
    SELECT * FROM windows WHERE n_words = 20
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(number, number + 20)) AS number FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY number) AS remaining
    FROM words ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(remaining, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""
