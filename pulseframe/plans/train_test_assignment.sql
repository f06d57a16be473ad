-- Reproducible 80/20 assignment from md5 of seed, user and date, in DuckDB SQL.
SELECT user_id, recovery_date,
       CASE WHEN ('0x' || substr(md5(concat_ws('|', '2', CAST(user_id AS VARCHAR), CAST(recovery_date AS VARCHAR))), 1, 8))::UBIGINT
                 < 3435973836 THEN 'train' ELSE 'test' END AS split
FROM training_table
