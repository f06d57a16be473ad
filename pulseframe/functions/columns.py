"""Column-selection and per-column expressions used across the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

MILLIS_PER_HOUR = 3_600_000


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def select_names(
    df: DataFrame,
    *,
    names: Iterable[str] = (),
    prefixes: Iterable[str] = (),
    contains: Iterable[str] = (),
    numeric_only: bool = False,
) -> list[str]:
    """Names of ``df`` chosen by list, prefix or substring, in schema order."""
    wanted = set(names)
    prefixes = tuple(prefixes)
    contains = tuple(contains)
    numeric = set(numeric_columns(df))
    chosen = []
    for name in df.columns:
        hit = (
            name in wanted
            or (bool(prefixes) and name.startswith(prefixes))
            or any(part in name for part in contains)
        )
        if hit and (not numeric_only or name in numeric):
            chosen.append(name)
    return chosen


def map_columns(df: DataFrame, names: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to each named column in one projection."""
    names = list(names)
    if not names:
        return df
    return df.withColumns({n: fn(F.col(n)) for n in names})


def prefix_columns(
    df: DataFrame, prefix: str, keep: Iterable[str] = ("user_id",), drop: Iterable[str] = ()
) -> DataFrame:
    """Prefix every column name except ``keep``; ``drop`` names (before prefixing) are removed."""
    keep, drop = set(keep), set(drop)
    return df.select(
        *[F.col(c) if c in keep else F.col(c).alias(f"{prefix}{c}") for c in df.columns if c not in drop]
    )


def round_numeric(df: DataFrame, digits: int = 1) -> DataFrame:
    """Round every fractional column half to even; integers keep their type."""
    fractional = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return map_columns(df, fractional, lambda c: F.bround(c, digits))


def millis_to_hours(c: Column) -> Column:
    return c / MILLIS_PER_HOUR


def recovery_band(score: Column) -> Column:
    """red up to 33, yellow up to 67, green above; null stays null."""
    return F.when(score <= 33, "red").when(score <= 67, "yellow").when(score > 67, "green")


def leaf_paths(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of every non-struct leaf of a schema, depth first in field order."""
    paths: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, StructType):
            paths.extend(leaf_paths(field.dataType, path))
        else:
            paths.append(path)
    return paths


def leaf_column(path: tuple[str, ...]) -> Column:
    col = F.col(path[0])
    for part in path[1:]:
        col = col.getField(part)
    return col


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """One column per leaf of every struct, named by its path joined with ``sep``.

    A null struct makes all its leaves null, and the output columns depend only
    on the schema, never on the data.
    """
    paths = leaf_paths(df.schema)
    names = [sep.join(p) for p in paths]
    if len(set(names)) != len(names):
        raise ValueError(f"flattened names collide: {sorted(n for n in names if names.count(n) > 1)}")
    return df.select(*[leaf_column(p).alias(n) for p, n in zip(paths, names)])


def underscore_names(columns: Iterable[str]) -> list[str]:
    """Dotted header names with '.' replaced by '_'; a collision is an error."""
    columns = list(columns)
    renamed = [c.replace(".", "_") for c in columns]
    seen: dict[str, str] = {}
    for original, new in zip(columns, renamed):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {original!r} both map to {new!r}")
        seen[new] = original
    return renamed
