"""Bring rows with equal keys together, in tasks whose size does not grow with the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_OF_A_TASK = 500_000
# Up to this many partitions (spark.shuffle.sort.bypassMergeThreshold), Spark writes each row of a shuffle straight to
# its partition. For more, a task first holds all the rows it read in memory, and spills what does not fit.
PARTITIONS_WITHOUT_SORT = 200


def bring_together(rows: DataFrame, *key: str, most: int = ROWS_OF_A_TASK) -> DataFrame:
    """Shuffle rows by `key`, about `most` to a task.

    Spark merges shuffle partitions by their compressed size. Readings compress so well
    that a task would get many millions of them, more than it can sort in memory. So for
    large tables the number of tasks comes from the number of rows. Where even one task
    for each core gets fewer than `most`, Spark decides.

    There are at most 200 tasks, or one for each core, so tasks of very large tables get
    more than `most` rows. More tasks would need far more memory on the writing side.
    """
    tasks = math.ceil(rows.count() / most)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if tasks > cores:
        return rows.repartition(min(tasks, max(PARTITIONS_WITHOUT_SORT, cores)), *key)
    return rows.repartition(*key)
