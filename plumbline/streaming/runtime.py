"""Shared streaming runtime: the file source, query start and recovery, and exactly-once batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumbline.operators.sizes import fixed_partitions


@dataclass(frozen=True)
class LandingZone:
    """A directory that continuously receives Parquet files with a declared schema."""

    spark: SparkSession
    path: str
    schema: str
    max_files_per_batch: int = 10_000

    def land(self, df: DataFrame) -> None:
        """Append a DataFrame as new Parquet files."""
        df.write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        return reader.parquet(self.path, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for streaming queries that store their checkpoint and tables together in ``job_dir``.

    Starting a job on a previously used directory resumes from where the last run stopped or failed.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer, fully configured except for its trigger and checkpoint location."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the results committed so far."""

    def start(self, **trigger_kwargs) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        settings = {
            "spark.sql.shuffle.partitions": str(fixed_partitions(self.spark)),
            # Compressing a briefly cached batch would cost more than the scans that caching saves.
            "spark.sql.inMemoryColumnarStorage.compressed": "false",
        }
        writer = self.writer().option("checkpointLocation", f"{self.folder}/progress")
        with _settings(self.spark, settings):
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()


def for_each_batch(
    stream_df: DataFrame, commit_fn: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Pass each micro-batch to ``commit_fn`` with a commit name that is stable across retries.

    Tables skip commit names they already contain, so writes are idempotent and take effect exactly once.
    """
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: commit_fn(f"batch-{batch_id}", batch_df)
    )


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings so that a query copies them at startup."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
