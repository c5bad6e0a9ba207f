"""Runner for Structured Streaming jobs that write to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.tables import get_stored_table, stream_table


@dataclass(frozen=True)
class MicroBatchConfig:
    """Maximum files per micro-batch and, for long-running jobs, the trigger interval."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job's name (also used for its checkpoint), output folder and micro-batch config."""

    name: str
    output: OutputFolder
    pacing: MicroBatchConfig

    def read(self, data_dir: str, table: str) -> DataFrame:
        """Stream an input table. Appends are supported, but the stream cannot resume after an overwrite."""
        edition, _ = get_stored_table(self.output.spark, data_dir, table).edition()
        source_metadata = self.output.last_report(f"{self.name}_source")
        if source_metadata is None:
            self.output.report(
                f"{self.name}_source", {"table": table, "edition": edition}
            )
        elif source_metadata["edition"] != edition:
            raise ValueError(
                f"{table} was replaced; follow it into a new output folder"
            )
        return stream_table(
            self.output.spark, data_dir, table, self.pacing.files_per_batch
        )

    def run(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Run the streaming query, calling ``process_batch`` with each micro-batch and its batch ID."""
        poll_seconds = self.pacing.poll_seconds
        trigger = (
            {"availableNow": True}
            if poll_seconds is None
            else {"processingTime": f"{poll_seconds} seconds"}
        )
        query = (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.output.path}/{self.name}_checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
