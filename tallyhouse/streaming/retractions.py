"""Track the version of a key that each batch replaces, using built-in aggregations and constant state per key.

A streaming aggregation in update mode emits a key's new value but not its previous one. To recover it, a second
aggregation numbers the updates, and a third keeps the last odd-numbered and the last even-numbered update: the latest
and its predecessor. All three group by the same key, so they share one shuffle, and map-side partial aggregation
reduces a hot key to one row per task before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, when

# Spark rejects chained aggregations in update mode because the downstream one treats every update as a new row and a
# watermark could drop some updates. The former is intended here, and there is no watermark.
CHAINED_STATEFUL_CONFIG = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def track_latest_and_replaced_versions(
    stream: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """For each key in a batch, return its highest version so far (``latest``) and its previous highest (``replaced``).

    ``replaced`` is null in a key's first batch, and equals ``latest`` if the batch contains no newer version. The
    query must run in update mode with ``CHAINED_STATEFUL_CONFIG``.
    """
    updates = stream.groupBy(key_col).agg(F.max(version_col).alias("latest"))
    numbered = updates.groupBy(key_col).agg(
        struct(count("*").alias("number"), F.max("latest").alias("latest"))
    )
    update = col("update")
    latest_by_parity = [
        F.max(when(update["number"] % 2 == parity, update)) for parity in (0, 1)
    ]
    even, odd = col("even"), col("odd")
    last_two = (
        numbered.toDF(key_col, "update")
        .groupBy(key_col)
        .agg(*latest_by_parity)
        .toDF(key_col, "even", "odd")
    )
    replaced = when(even.isNotNull(), least(even, odd))
    return last_two.select(
        key_col,
        greatest(even, odd)["latest"].alias("latest"),
        replaced["latest"].alias("replaced"),
    )
