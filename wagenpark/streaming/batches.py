"""Exactly-once writes from a stream to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wagenpark.storage.table import Notes, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark may replay it after a restart, so each table commits the batch ID along with the rows."""

    rows: DataFrame
    number: int
    target: str

    @property
    def notes(self) -> Notes:
        """The commit metadata that marks this batch as applied to a table."""
        return {"batch": self.number}

    def table(self, name: str) -> Table:
        """Return the named table under the stream's target directory."""
        return Table(self.rows.sparkSession, f"{self.target}/{name}")

    def is_new_to(self, table: Table) -> bool:
        """Check whether this batch has yet to be committed to the table."""
        last_batch_id = table.notes().get("batch", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of its stream, whose checkpoint must have been lost"
            )
        return last_batch_id < self.number


def start_foreach_batch(
    stream_df: DataFrame,
    target: str,
    handler: Callable[[MicroBatch], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, with its tables and checkpoint under `target`.

    If `every` is a trigger interval such as '5 minutes', the query runs until stopped. Otherwise it processes
    the available data and terminates, which suits scheduled runs.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: handler(MicroBatch(batch_df, batch_id, target))
    ).start()
