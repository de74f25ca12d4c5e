-- Every logged daily-average-return request with the first failed check of its bounds.
WITH checked AS (
    SELECT request_id,
           CASE WHEN from_date IS NULL OR to_date IS NULL THEN 'missing_bound'
                WHEN NOT (regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) THEN 'bad_pattern'
                WHEN try_cast(from_date AS DATE) IS NULL OR try_cast(to_date AS DATE) IS NULL THEN 'no_such_date'
                WHEN CAST(from_date AS DATE) > CAST(to_date AS DATE) THEN 'reversed'
           END AS reason
    FROM range_requests WHERE endpoint = '/metrics/daily-average-return'
)
SELECT request_id, reason IS NULL AS valid, reason FROM checked
