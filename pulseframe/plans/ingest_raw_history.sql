-- Records, good pages and bad pages per dataset from the landed pages, in DuckDB SQL.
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
), names AS (
    SELECT * FROM (VALUES ('cycles'), ('recoveries'), ('sleeps'), ('workouts')) AS t(dataset)
), page_counts AS (
    SELECT CASE endpoint WHEN 'cycle' THEN 'cycles' WHEN 'recovery' THEN 'recoveries' WHEN 'activity/sleep' THEN 'sleeps' WHEN 'activity/workout' THEN 'workouts' END AS dataset, count(*) FILTER (WHERE reason IS NULL) AS pages,
           count(*) FILTER (WHERE reason IS NOT NULL) AS bad_pages
    FROM checked GROUP BY 1
), record_counts AS (
    SELECT CASE endpoint WHEN 'cycle' THEN 'cycles' WHEN 'recovery' THEN 'recoveries' WHEN 'activity/sleep' THEN 'sleeps' WHEN 'activity/workout' THEN 'workouts' END AS dataset, count(*) AS records FROM records GROUP BY 1
)
SELECT n.dataset, coalesce(r.records, 0) AS records, coalesce(p.pages, 0) AS pages, coalesce(p.bad_pages, 0) AS bad_pages
FROM names AS n LEFT JOIN page_counts AS p USING (dataset) LEFT JOIN record_counts AS r USING (dataset)
