"""Detection of hot keys: skewed keys with too many rows for a single task.

The operators in this package use a plain join or window for non-hot keys and split only the hot ones. Which keys
are classified as hot affects the query plan, never the result.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, xxhash64

from shelfledger.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.shelfledger.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLES_PER_HOT_KEY = 200


class HotKeys:
    """The keys of `df` whose row count exceeds both half a shuffle partition and `spark.shelfledger.hotKeyRows`.

    There can be at most two such keys per shuffle partition, which bounds what is collected here and broadcast
    later. Counts are estimated lazily from a small sample of the key columns; sampling is skipped if `row_count` is
    known to be below the threshold. `weight` is the downstream fan-out of each row. Falsy if there are no hot keys.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        weight: int = 1,
    ):
        self._key_rows = df.select(*keys)
        self._row_count = row_count
        self._weight = weight

    def __bool__(self) -> bool:
        return bool(self._fingerprints)

    @property
    def matches(self) -> Column:
        """Predicate that is true for rows with a hot key. Works on any DataFrame with the key columns; never null."""
        return self._fingerprint().isin(self._fingerprints) if self else lit(False)

    def _fingerprint(self) -> Column:
        # Equal numbers of different types hash differently, so cast the keys to the original DataFrame's types.
        return xxhash64(
            *(
                col(field.name).try_cast(field.dataType)
                for field in self._key_rows.schema
            )
        )

    @cached_property
    def _fingerprints(self) -> list[int]:
        spark = self._key_rows.sparkSession
        min_rows = (
            int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
            / self._weight
        )
        if self._row_count is not None and self._row_count < min_rows:
            return []

        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        max_keys = 2 * get_shuffle_partitions(spark)
        sample = self._key_rows.sample(fraction=fraction, seed=0).select(
            self._fingerprint().alias("fingerprint")
        )
        # The grand total of the rollup has a null fingerprint and is always among the largest counts.
        counts = dict(
            sample.rollup("fingerprint")
            .count()
            .orderBy(desc("count"))
            .limit(max_keys + 1)
            .collect()
        )
        threshold = max(min_rows * fraction, counts.pop(None, 0) / max_keys)
        return sorted(
            fingerprint for fingerprint, count in counts.items() if count >= threshold
        )
