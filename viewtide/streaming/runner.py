"""Shared helpers for starting streaming queries and publishing their output.

No stream sets a watermark, because late data must never be dropped. Keyed state is therefore
stored on disk in RocksDB, and each micro-batch writes only the rows that it changes.

``foreachBatch`` guarantees at-least-once delivery. Each micro-batch is published as exactly one
version, so replays are detected and a restart neither loses nor duplicates input.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewtide.session import STATE_STORE_CONFIG, discarding_work_tables
from viewtide.sources.editions import Draft, get_latest_version


def start(
    stream_df: DataFrame,
    name: str,
    root: str,
    handler: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``handler``.

    The query resumes from its checkpoint under ``root``. If ``every`` is a trigger interval such as
    ``"5 minutes"``, it keeps running. Otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{root}/_streams/{name}/checkpoint")
        .foreachBatch(discarding_work_tables()(handler))
        .trigger(**trigger)
    )
    # A query copies the session config on start. Values set by the caller take precedence.
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, STATE_STORE_CONFIG[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def make_batch_handler(
    root: str,
    write_batch: Callable[[Draft, DataFrame], None],
    tables: Mapping[str, DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent handler that applies ``write_batch`` to a draft and publishes it.

    ``root`` must not be shared with another stream. Its first version contains empty ``tables``
    with the schemas of the given DataFrames, so they can be read before any input arrives.
    """
    version = get_latest_version(next(iter(tables.values())).sparkSession, root)
    if not version.tables:
        initial_draft = version.draft()
        for name, df in tables.items():
            initial_draft.declare(name, df.schema)
        initial_draft.publish()
    elif version.tables.keys() != tables.keys():
        raise FileExistsError(
            f"{root} holds other tables. Give each stream a folder of its own."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_version = get_latest_version(batch_df.sparkSession, root)
        num_published_batches = current_version.number - 1
        if num_published_batches == batch_id:
            draft = current_version.draft()
            write_batch(draft, batch_df)
            draft.publish()
        elif num_published_batches == batch_id + 1:
            # Already published, but Spark updates its state store only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The tables in {root} do not go with the checkpoint beside them."
            )

    return process_batch
