-- Training rows whose previous day had a recorded workout, in DuckDB SQL.
SELECT user_id, recovery_date, day_of_week, workout_strain, y_workout_strain
FROM training_table
WHERE na_workout = 0
