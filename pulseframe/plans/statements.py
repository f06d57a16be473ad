"""DuckDB statements of what jobs return, read from the ``.sql`` files beside them."""

from __future__ import annotations

from pathlib import Path

#: Statements that select from the result of another one, by its name.
READS = {
    "training_table": "daily_features",
    "serving_table": "daily_features",
    "workout_days": "training_table",
    "train_test_assignment": "training_table",
    "model_matrix": "training_table",
}


def statement(name: str) -> str:
    """The whole statement for job ``name``, with those that it reads from."""
    own = (Path(__file__).parent / f"{name}.sql").read_text()
    return f"WITH {READS[name]} AS (\n{statement(READS[name])})\n{own}" if name in READS else own
