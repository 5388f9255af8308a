"""Run a streaming job over historical data to backfill its tables or test recovery from a checkpoint."""

import math
from collections.abc import Callable
from functools import partial
from itertools import count, islice
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from equity_engine.sources import files
from equity_engine.workspace import map_concurrently, new_scratch_path

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def run_available_now(
    stream_df: DataFrame, job: StreamingJob, checkpoint_dir: str
) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    job(stream_df).option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    history_df: DataFrame,
    job: StreamingJob,
    batches_per_start: tuple[int, ...] = (2, 1),
) -> None:
    """Stream every row of a stored table to a job over several micro-batches, unchanged but not in event-time order.

    The job is started once per entry of ``batches_per_start``, resuming from its checkpoint each time.
    Rows are bucketed by a hash of file name and row index, so duplicates can arrive in different batches.
    """
    spark = history_df.sparkSession
    replay_dir = new_scratch_path(history_df.sparkSession, "replay")
    bucket = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), sum(batches_per_start)
    )

    def write_bucket(input_dir: str, bucket_id: int) -> int:
        path = join(input_dir, str(bucket_id))
        history_df.filter(bucket == bucket_id).write.parquet(path)
        return len(files.list_data_entries(spark, path))

    bucket_ids = count()
    with files.own_folder(spark, join(replay_dir, "inbox")) as input_dir:
        for n_batches in batches_per_start:
            n_files = sum(
                map_concurrently(
                    spark,
                    partial(write_bucket, input_dir),
                    islice(bucket_ids, n_batches),
                ).values()
            )
            reader = spark.readStream.schema(history_df.schema).option(
                "maxFilesPerTrigger", math.ceil(n_files / n_batches)
            )
            run_available_now(
                reader.parquet(join(input_dir, "*")),
                job,
                join(replay_dir, "checkpoint"),
            )
