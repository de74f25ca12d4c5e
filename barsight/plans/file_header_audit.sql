-- Header of every delivered file, its field count and whether it has the required columns.
WITH heads AS (
    SELECT file_path, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^[ \r]+|[ \r]+$', '', 'g') AS header
    FROM bar_lines WHERE line_no = 1
),
fields AS (
    SELECT file_path, header,
           list_transform(string_split(header, ','),
                          lambda f: regexp_replace(regexp_replace(regexp_replace(f, '^[ \r]+|[ \r]+$', '', 'g'),
                                                             '^"(.*)"$', '\1'), '^ +| +$', '', 'g')) AS parts
    FROM heads
)
SELECT file_path, header, CAST(len(string_split(header, ',')) AS INTEGER) AS n_fields,
       list_contains(parts, 'Date') AND list_contains(parts, 'ticker')
         AND list_contains(parts, 'close') AND list_contains(parts, 'volume') AS has_required,
       header = 'Date,ticker,close,volume' AS standard
FROM fields
