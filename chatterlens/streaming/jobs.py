"""Streaming jobs that apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatterlens.storage.layout import Table
from chatterlens.storage.store import Store, Update, updating


@dataclass(frozen=True)
class StreamJob:
    """An input stream, a function that applies each micro-batch to a store, and a result table."""

    rows: DataFrame
    apply_batch: Callable[[Update, DataFrame], object]
    result: Table
    output_mode: str = "append"
    bookkeeping: tuple[str, ...] = ()

    def start(self, store_path: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on the store at ``store_path``, which also holds its checkpoint.

        A micro-batch is triggered every ``interval``, such as ``"1 minute"``. Without an interval,
        the query processes all available data and stops. Each batch id is committed with the
        batch's changes, so a batch replayed after a restart is not applied twice. It is still
        written to the noop sink, because Spark's state store only advances when it is evaluated.
        """
        spark = self.rows.sparkSession
        Store(spark, store_path).require_job(self.result.name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = Store(spark, store_path).progress.get("batch", -1)
            if batch_id == last_batch_id:
                batch_df.write.format("noop").mode("append").save()
            elif batch_id == last_batch_id + 1:
                with updating(spark, store_path, self.result.name) as transaction:
                    self.apply_batch(transaction, batch_df)
                    transaction.progress["batch"] = batch_id
            else:
                raise RuntimeError(
                    f"batch {batch_id} cannot follow batch {last_batch_id} in {store_path}"
                )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{store_path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, store_path: str) -> DataFrame:
        """Process all available data and return the result without its ``bookkeeping`` columns."""
        query = self.start(store_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return (
            Store(self.rows.sparkSession, store_path)
            .read(self.result)
            .drop(*self.bookkeeping)
        )


def build_upsert_job(aggregate_df: DataFrame, table: Table) -> StreamJob:
    """Build a job that upserts a streaming aggregate's updated rows into ``table``.

    Updates are appended, so the table must resolve each key to its latest row.
    """
    return StreamJob(
        aggregate_df,
        lambda store, batch_df: store.append(table, batch_df),
        table,
        "update",
    )
