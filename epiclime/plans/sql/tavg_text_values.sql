-- Every distinct raw tavg text with the number it reads as and its frequency.
SELECT tavg AS raw_text, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS value, CAST(count(*) AS BIGINT) AS row_count FROM weather_daily GROUP BY 1
