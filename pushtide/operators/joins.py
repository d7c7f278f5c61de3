"""Join helpers that decide whether to broadcast based on measured size.

By default, Spark estimates sizes from input statistics, and at runtime it will not broadcast a
side with few non-empty shuffle partitions. A table with one row per language is such a side, and
a shuffle join on it would send all rows of a language to one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from pushtide.storage import checkpoint

BROADCAST_BYTES = 32 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the rows' JSON size plus hash table overhead is within the broadcast limit."""
    row_bytes = octet_length(to_json(struct("*"))) + 64
    return (rows.select(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and hint broadcast if it fits, otherwise sort-merge."""
    rows = checkpoint(rows)
    return rows.hint("broadcast" if fits_broadcast(rows) else "merge")


@contextmanager
def ready_to_join(
    rows: DataFrame, keys: Sequence[str], strategy: str
) -> Iterator[DataFrame]:
    """Yield the large side of a repeated join, shuffled and sorted once for a sort-merge join.

    Caching preserves partitioning and sort order, whereas a checkpoint does not. Lost partitions
    are recomputed from `rows`, so it should already be materialized.
    """
    if strategy == "broadcast":
        yield rows
        return
    cached_df = rows.repartition(*keys).sortWithinPartitions(*keys).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
