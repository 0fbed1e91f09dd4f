-- What is left of each document once every line that also occurs at an earlier place is deleted.
-- Blank lines go only from between two lines that also follow each other at an earlier place.
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM split
), filled AS (
    SELECT *, lead(line_no) OVER document AS next_line_no, lead(line) OVER document AS next_line
    FROM lines
    WHERE trim(line, ' ' || chr(9) || chr(13)) != ''
    WINDOW document AS (PARTITION BY doc_id ORDER BY line_no)
), runs AS (
    SELECT doc_id, line_no AS first_line, line_no AS last_line, [line] AS run FROM filled
    UNION ALL
    SELECT doc_id, line_no, next_line_no, [line, next_line] FROM filled WHERE next_line IS NOT NULL
), later AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS line_no, true AS gone FROM later
)
SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text
FROM lines LEFT JOIN deleted USING (doc_id, line_no)
GROUP BY doc_id
