"""SQL MERGE semantics for DataFrames, since Parquet tables do not support MERGE."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(
    old: DataFrame,
    new: DataFrame,
    key_cols: Sequence[str],
    update_condition: str,
    updates: Mapping[str, str],
) -> DataFrame:
    """Upsert `new` into `old` on `key_cols`. Keys must be unique and non-null in both inputs.

    A matched key keeps its old row unless `update_condition` holds, in which case it takes the new row
    with the column overrides in `updates`. Both are SQL and can reference columns as `old.x` and `new.x`.
    """
    join_condition = F.expr(
        " AND ".join(f"old.{name} = new.{name}" for name in key_cols)
    )
    merge_exprs = (f"""CASE WHEN old.{key_cols[0]} IS NULL THEN new.{name}
            WHEN new.{key_cols[0]} IS NOT NULL AND ({update_condition}) THEN {updates.get(name, f"new.{name}")}
            ELSE old.{name} END AS {name}""" for name in old.columns)
    return (
        old.alias("old")
        .join(new.alias("new"), join_condition, "full")
        .selectExpr(*merge_exprs)
    )
