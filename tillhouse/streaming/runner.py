"""Run a streaming query until it has processed all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillhouse.functions.parsing import cast_columns_to_string
from tillhouse.sources.warehouse import Table

# A backlog is processed in micro-batches of about this many bytes of Parquet, oldest files first.
MICRO_BATCH_BYTES = 256 << 30


def catch_up(
    stream: DataFrame,
    checkpoint_location: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass all data that arrived since the last call to ``process_batch``, one micro-batch at a time.

    A batch is committed only after ``process_batch`` returns. An interrupted batch is replayed with the same
    ID and rows, so ``process_batch`` must be idempotent. Filter and select on ``stream``, not on the batch:
    Spark cannot push operations on a batch down into the scan.
    """
    errors: list[Exception] = []

    def process_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df, batch_id)
        except Exception as exc:
            errors.append(exc)
            raise

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_location
    )
    query = (
        writer.foreachBatch(process_and_capture_error)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()


class Flow:
    """A stream that incrementally updates ``target`` from one or more bronze tables.

    Spark's checkpoint tracks files, which compaction replaces. The target therefore also records the last batch ID
    consumed from each source, and the stream skips all rows up to that high-water mark.
    """

    def __init__(self, target: Table, *sources: Table) -> None:
        self._target = target
        self.newest = {source.origin: source.sealed_batch for source in sources}
        self._taken = target.properties.get("taken", dict.fromkeys(self.newest, -1))

    @property
    def is_stale(self) -> bool:
        """Whether a source has been rebuilt or had rows deleted since the target started consuming it."""
        return self._taken.keys() != self.newest.keys()

    def read(self, source: Table, in_landing_order: bool = False) -> DataFrame:
        """Read a source as a stream, casting its declared feed columns to strings.

        Files within a bronze batch are unordered, so ``in_landing_order`` reads the whole backlog in one micro-batch.
        """
        if self.is_stale:
            raise RuntimeError(
                f"{self._target.name} holds rows that bronze no longer has. Drop the tables of its job."
            )
        read_options = (
            {} if in_landing_order else {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
        )
        stream = source.read_stream(self._taken[source.origin], **read_options)
        return cast_columns_to_string(stream, source.properties.get("declared", ()))

    def catch_up(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Run the module-level ``catch_up`` on a stream built from ``read``, unless there are no new batches."""
        if self._taken != self.newest:
            self._target.set_properties(taken=self._taken, is_catching_up=True)
            catch_up(
                stream,
                self._target.progress_folder("+".join(self.newest)),
                process_batch,
                mode=mode,
            )
            self._target.set_properties(taken=self.newest, is_catching_up=False)


def find_interrupted_consumers(source: Table) -> list[str]:
    """Return the names of the tables whose flow was interrupted while consuming ``source``."""
    return [
        table.name
        for table in source.warehouse.attach_all()
        if table.properties.get("is_catching_up")
        and source.origin in table.properties["taken"]
    ]
