-- Point-years that never got a successful response, with their last error.
WITH g AS (
    SELECT point_id, year, count(*) AS attempts, bool_or(payload IS NOT NULL) AS ok,
           max(struct_pack(requested_at, request_id, http_status, error)) AS last
    FROM weather_payloads GROUP BY 1, 2
)
SELECT point_id, CAST(year AS INTEGER) AS year, CAST(attempts AS BIGINT) AS attempts,
       last.requested_at AS last_requested_at, CAST(last.http_status AS INTEGER) AS last_status,
       last.error AS last_error
FROM g WHERE NOT ok
