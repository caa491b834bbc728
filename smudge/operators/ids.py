"""Dense row ids ``0..n-1`` in key order, without a global window.

The rows are range-partitioned on the order columns and sorted inside each partition; the partitioned table is
checkpointed so that partition contents are fixed; the driver reads one count per partition and turns them into
start offsets; each partition then numbers its rows from its offset. No task holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from smudge.session import cut_lineage


def dense_ids(df: DataFrame, order_cols: Sequence[str], out: str = "row_id", partitions: int | None = None) -> DataFrame:
    """Number rows ``0..n-1`` by ascending ``order_cols`` (which must identify a row)."""
    spark = df.sparkSession
    order_cols = list(order_cols)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    ranged = cut_lineage(ranged)
    counts = {r["_pid"]: r["count"] for r in ranged.groupBy("_pid").count().collect()}
    offsets, acc = {}, 0
    for pid in sorted(counts):
        offsets[pid] = acc
        acc += counts[pid]

    schema = StructType(ranged.schema.fields + [StructField(out, LongType(), False)])

    def number(batches):
        seen = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pid = batch.column("_pid")[0].as_py()
            start = offsets[pid] + seen
            seen += batch.num_rows
            ids = pa.array(range(start, start + batch.num_rows), type=pa.int64())
            yield batch.append_column(out, ids)

    return ranged.mapInArrow(number, schema).drop("_pid")
