"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcurve.session import scratch_scope


def run_stream(
    stream_df: DataFrame,
    checkpoint_location: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each micro-batch of ``stream_df``, tracking progress in ``checkpoint_location``.

    By default, returns once all available input is processed. If ``trigger_interval`` is set, such as
    '5 minutes', polls at that interval until the query is stopped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(process_batch)
    )
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
