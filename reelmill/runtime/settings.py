"""Size thresholds used to select execution strategies.

They are read from the session config, so ``--conf`` and ``spark.conf.set`` both work. None of them
affects query results.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


def is_single_machine(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@dataclass(frozen=True)
class Setting:
    """An integer session setting and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that a lookup join will broadcast.
BROADCAST_BYTES = Setting("spark.reelmill.broadcastBytes", 32 * 1024**2)

# Join keys with at least this many rows are treated as skewed and bypass the shuffle.
HOT_KEY_ROWS = Setting("spark.reelmill.hotKeyRows", 250_000)

# Number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = Setting("spark.reelmill.tileRows", 1024)

# Number of rows, such as network memberships, that one task processes as arrays.
BLOCK_ROWS = Setting("spark.reelmill.blockRows", 1_000_000)

# The exact quantile search sorts the candidate rows once at most this many remain.
SINGLE_TASK_ROWS = Setting("spark.reelmill.singleTaskRows", 200_000)
