"""Stateful folds over per-tick series, for recurrences that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def with_fold(
    series: DataFrame,
    key: str,
    order_by: str,
    state_schema: str,
    step: Callable[[Any, dict], Any],
) -> DataFrame:
    """Add the column declared by `state_schema`, computed as `step(previous_state, row)`.

    Each key's initial state is None. A recurrence is sequential, so each key's rows stream through
    a single task in constant memory; aggregate them to one row per tick beforehand. If `step` is a
    local function, it can run on executors that do not have this package installed.
    """
    (field,) = StructType.fromDDL(state_schema).fields
    state_col = field.name
    arrow_type = to_arrow_type(field.dataType)

    def fold_partition(batches):
        import pyarrow as pa

        current_key, state = None, None
        for batch in batches:
            states = []
            for row in batch.drop_columns(order_by).to_pylist():
                state = step(state if row[key] == current_key else None, row)
                current_key = row[key]
                states.append(state)
            yield batch.append_column(state_col, pa.array(states, arrow_type))

    sorted_df = series.repartition(key).sortWithinPartitions(key, order_by)
    return sorted_df.mapInArrow(
        fold_partition, StructType([*series.schema.fields, field])
    )
