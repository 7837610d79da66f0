"""Join-based operators for upserting a batch into a target. Both sides must have at most one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

INSERTED = "inserted"
UPDATED = "updated"


def find_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target, using null-safe equality."""
    join_condition = [
        col(f"batch.{key}").eqNullSafe(col(f"target.{key}")) for key in keys
    ]
    return batch.alias("batch").join(
        target.alias("target"), join_condition, "left_anti"
    )


def update_matched(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    matched_col: str | None = None,
) -> DataFrame:
    """Overwrite ``columns`` in target rows that have a matching update, even if the new values are null.

    No rows are inserted. If ``matched_col`` is given, add a boolean column of that name flagging the matched rows.
    """
    joined = target.join(
        updates.select(*keys, struct(*columns).alias("_update")), list(keys), "left"
    )
    update = col("_update")
    assignments = {
        name: when(update.isNotNull(), update[name]).otherwise(col(name))
        for name in columns
    }
    if matched_col:
        assignments[matched_col] = update.isNotNull()
    return joined.withColumns(assignments).drop("_update")


def find_changed_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], change_type_col: str
) -> DataFrame:
    """Return the batch rows to upsert, labelled ``inserted`` or ``updated`` in ``change_type_col``."""
    values = struct(*batch.drop(*keys).columns)
    target_values = col("_stored")
    return (
        batch.join(target.select(*keys, values.alias("_stored")), list(keys), "left")
        .filter(~values.eqNullSafe(target_values))
        .select(
            *batch.columns,
            when(target_values.isNull(), INSERTED)
            .otherwise(UPDATED)
            .alias(change_type_col),
        )
    )
