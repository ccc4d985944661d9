"""DuckDB reference queries for exact line and substring deduplication by direct comparison."""

_WORD = r"[^\x20\x09-\x0D]+"

LINE_DEDUP = f"""
    WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
    lines AS (SELECT doc_id, generate_subscripts(lines, 1) AS no, unnest(lines) AS line FROM split),
    runs AS (
        SELECT doc_id, size, no AS first_no, (list(no) OVER ahead)[size] AS last_no,
            (list(line) OVER ahead)[:size] AS run
        FROM lines, (VALUES (1), (2), (3)) AS sizes(size) WHERE regexp_matches(line, '{_WORD}')
        WINDOW ahead AS (
            PARTITION BY doc_id, size ORDER BY no ROWS BETWEEN 0 PRECEDING AND 2 FOLLOWING)),
    later AS (
        SELECT * FROM runs
        WHERE last_no IS NOT NULL
            AND (size = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '{_WORD}')) > 50)
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_no) > 1),
    removed AS (
        SELECT DISTINCT doc_id, unnest(generate_series(first_no, last_no)) AS no, true AS goes
        FROM later)
    SELECT doc_id, count(line) AS n_lines, count(goes) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY no) FILTER (goes IS NULL),
                 IF(n_lines > 0, '', NULL)) AS text
    FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, no)
    GROUP BY doc_id"""

SUBSTRING_DEDUP = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(text, '{_WORD}') AS words FROM documents),
    words AS (SELECT doc_id, generate_subscripts(words, 1) AS no, unnest(words) AS word FROM split),
    phrases AS (
        SELECT *, IF(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS phrase
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY no ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)),
    counted AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) AS uses FROM phrases),
    judged AS (
        SELECT *, max(uses) OVER (PARTITION BY doc_id ORDER BY no ROWS 34 PRECEDING) > 1 AS goes
        FROM counted)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY no) FILTER (NOT goes), '')) AS kept_sha256
    FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
