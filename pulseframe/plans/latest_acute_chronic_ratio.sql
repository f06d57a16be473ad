-- Acute-to-chronic strain ratio on each user's latest 30 recovery dates, in
-- DuckDB SQL: each current recovery paired with every current cycle created on
-- the previous local day; 7-row over 30-row mean of that cycle's strain.
WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY updated_at DESC) AS rn
        FROM recoveries) WHERE rn = 1
), c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
        FROM cycles) WHERE rn = 1
), paired AS (
    SELECT r.user_id,
           CAST(timezone('UTC', r.created_at) AS DATE) AS recovery_date,
           r.created_at AS r_created_at,
           r.cycle_id,
           cy.id AS y_cycle_id,
           cy.score.strain AS y_strain
    FROM r
    LEFT JOIN c AS cy
      ON cy.user_id = r.user_id
     AND CAST(timezone('America/Chicago', cy.created_at) AS DATE)
         = CAST(timezone('America/Chicago', r.created_at) AS DATE) - INTERVAL 1 DAY
), rolled AS (
    SELECT *,
           avg(y_strain) OVER (PARTITION BY user_id ORDER BY r_created_at, cycle_id, y_cycle_id NULLS LAST
                               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS acute,
           avg(y_strain) OVER (PARTITION BY user_id ORDER BY r_created_at, cycle_id, y_cycle_id NULLS LAST
                               ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS chronic,
           count(y_strain) OVER (PARTITION BY user_id ORDER BY r_created_at, cycle_id, y_cycle_id NULLS LAST
                                 ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS chronic_n,
           row_number() OVER (PARTITION BY user_id, recovery_date
                              ORDER BY r_created_at, cycle_id, y_cycle_id NULLS LAST) AS day_rank
    FROM paired
), firsts AS (
    SELECT user_id, recovery_date,
           CASE WHEN chronic_n >= 14 AND chronic <> 0 THEN acute / chronic END AS acute_chronic_strain
    FROM rolled WHERE day_rank = 1
)
SELECT user_id, recovery_date, acute_chronic_strain
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY recovery_date DESC) AS latest FROM firsts)
WHERE latest <= 30
