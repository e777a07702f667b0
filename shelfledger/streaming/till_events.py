"""Convert payment lines to timestamped events."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.functions.columns import all_not_null, with_columns_evaluated_once
from shelfledger.plans.tender_lines import parse_line_timestamp


def get_timestamped_lines(
    tenders: DataFrame, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Select the given columns and the event time `at`, dropping rows where `at` or any required column is null."""
    events = with_columns_evaluated_once(
        tenders.filter(all_not_null(*required)), at=parse_line_timestamp()
    )
    return events.filter(col("at").isNotNull()).select(*required, *optional, "at")


def drop_nearby_duplicates(events: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch.

    Streaming `distinct` and joins have no map-side combine, so every duplicate is shuffled to the same task. Running
    this first prevents skew from stalling the micro-batch when a POS terminal keeps resending the same line.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return events.mapInArrow(deduplicate_batches, events.schema)
