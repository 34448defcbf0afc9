"""Run a streaming query that writes to the lakehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake.operators.frames import create_empty_df
from marketlake.sources.lakehouse import Lakehouse


def maintain_live_table(
    lake: Lakehouse,
    name: str,
    stream: DataFrame,
    update_table: Callable[[Lakehouse, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Call ``update_table`` on each micro-batch to write ``live.<name>``, then return the table.

    The checkpoint is stored in the lakehouse, so a later run resumes where this one stopped.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_table(Lakehouse(batch_df.sparkSession, lake.root), batch_df)
        lake.serve("live", name)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not lake.table("live", name).exists:
        process_batch(create_empty_df(lake.spark, stream.schema), 0)
    return lake.table("live", name).read()
