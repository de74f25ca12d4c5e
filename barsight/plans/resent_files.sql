-- Ordered pairs of different files with the same line count and text at every line number.
WITH content AS (
    SELECT file_path, count(*) AS n, string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
    FROM bar_lines GROUP BY file_path
)
SELECT a.file_path, b.file_path AS same_as
FROM content a JOIN content b ON a.n = b.n AND a.body = b.body AND a.file_path <> b.file_path
