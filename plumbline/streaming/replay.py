"""Replay stored tables through a streaming job, to backfill it or to validate it against a batch run."""

import json
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.ordering import cut_points, build_predicates_from_cut_points
from plumbline.sources.files import create_marker, list_names, move_folder, path_exists
from plumbline.sources.tables import SCHEMAS, Tables
from plumbline.sources.workspace import output_path
from plumbline.streaming.runtime import LandingZone, StreamJob


class StreamReplay:
    """Writes tables to a job's landing zones in a few chunks.

    The job stops after each chunk and restarts from its checkpoint for the next.
    An interrupted replay resumes when it is rerun with the same directory and the same tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str,
        num_chunks: int = 3,
    ) -> None:
        self.tables = Tables(spark, data_dir)
        self.folder = output_path(spark, output_dir, name)
        self._instalments = num_chunks
        self._feeds: dict[LandingZone, list[DataFrame]] = {}

    def inbox(self, table_name: str, in_order_of: str) -> LandingZone:
        """Register a landing zone that will receive all rows of a table, in ascending ranges of a non-null column."""
        df = self.tables[table_name]
        landing_zone = LandingZone(
            self.tables.spark, f"{self.folder}/inbox/{table_name}", SCHEMAS[table_name]
        )
        range_predicates = build_predicates_from_cut_points(
            df, in_order_of, self._cut_points(table_name, in_order_of)
        )
        self._feeds[landing_zone] = [
            df.where(predicate) for predicate in range_predicates
        ]
        return landing_zone

    def run(self, job: StreamJob) -> DataFrame:
        """Write and process the remaining chunks, then return the job's final results."""
        spark, caught_up = self.tables.spark, False
        for i in range(self._instalments):
            chunks_by_path = {
                f"{zone.path}/{i}": chunks[i]
                for zone, chunks in self._feeds.items()
                if i < len(chunks)
            }
            missing_paths = [
                path for path in chunks_by_path if not path_exists(spark, path)
            ]
            for path in missing_paths:
                # Write to a staging directory first so that the chunk lands atomically.
                staging_dir = f"{self.folder}/prepared/{uuid.uuid4().hex}"
                chunks_by_path[path].write.parquet(staging_dir)
                move_folder(spark, staging_dir, path)
            if missing_paths:
                job.catch_up()
                caught_up = True
        if not caught_up:
            job.catch_up()
        return job.results()

    def _cut_points(self, table_name: str, column: str) -> list[str]:
        """Return the chunk boundaries. They are approximate, so a resumed replay reuses those of the first run."""
        spark = self.tables.spark
        marker_dir = f"{self.folder}/cut_points/{table_name}"
        if not list_names(spark, marker_dir):
            boundaries = (
                cut_points(self.tables[table_name], column, self._instalments) or []
            )
            create_marker(
                spark, f"{marker_dir}/{quote(json.dumps(boundaries), safe='')}"
            )
        return json.loads(unquote(list_names(spark, marker_dir)[0]))
