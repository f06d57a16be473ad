-- One row per record of each good landed page, in DuckDB SQL.
WITH pages AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) AS rn FROM api_pages) WHERE rn = 1
), checked AS (
    SELECT page_id, user_id, endpoint, fetched_at, body,
           CASE WHEN NOT json_valid(body) THEN 'unparsable'
                WHEN json_type(body, '$.records') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
                WHEN EXISTS (SELECT 1 FROM unnest(json_extract(body, '$.records[*]')) AS t(e) WHERE json_type(e) <> 'OBJECT') THEN 'no_records'
                WHEN EXISTS (SELECT 1 FROM unnest(json_extract(body, '$.records[*]')) AS t(e) WHERE (json_type(e, '$.created_at') = 'VARCHAR' AND NOT regexp_matches(json_extract_string(e, '$.created_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$')) OR (json_type(e, '$.updated_at') = 'VARCHAR' AND NOT regexp_matches(json_extract_string(e, '$.updated_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$')) OR (json_type(e, '$.start') = 'VARCHAR' AND NOT regexp_matches(json_extract_string(e, '$.start'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$')) OR (json_type(e, '$.end') = 'VARCHAR' AND NOT regexp_matches(json_extract_string(e, '$.end'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$'))) THEN 'bad_instant'
           END AS reason
    FROM pages
), records AS (
    SELECT c.page_id, c.endpoint, CAST(i AS INTEGER) AS record_index,
           json_extract(c.body, '$.records[' || i || ']') AS e
    FROM checked AS c, range(CAST(json_array_length(c.body, '$.records') AS BIGINT)) AS t(i)
    WHERE c.reason IS NULL
)
SELECT page_id, endpoint, record_index,
       CAST(json_extract(e, CASE WHEN endpoint = 'recovery' THEN '$.cycle_id' ELSE '$.id' END) AS BIGINT) AS record_id,
       CAST(json_extract(e, '$.user_id') AS BIGINT) AS user_id,
       CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS created_at,
       CAST(json_extract_string(e, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
       json_extract_string(e, '$.score_state') AS score_state
FROM records
