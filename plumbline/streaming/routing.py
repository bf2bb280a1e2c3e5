"""Route JSON messages as they arrive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from plumbline.jobs.distributors import DistributorRules, rule_numbers
from plumbline.jobs.intake.formats import decode_messages
from plumbline.operators.ids import SeenIds
from plumbline.sources.commits import AppendTable
from plumbline.sources.tables import FILE_COLUMNS, text_schema
from plumbline.sources.workspace import materialize
from plumbline.streaming.replay import StreamReplay
from plumbline.streaming.runtime import LandingZone, StreamJob, for_each_batch

ROUTES = ("accepted", "quarantined", "corrupt")

_SCHEMA = f"message_id bigint, {text_schema(*FILE_COLUMNS)}, broken_rules array<int>, body string, route string"


class MessageRouting(StreamJob):
    """Commits each message exactly once to ``messages/route=accepted``, ``=quarantined`` or ``=corrupt``.

    Messages that aren't accepted keep their raw ``body``. Of those that came before, one bit each is remembered.
    """

    def __init__(
        self, message_source: LandingZone, rules: DistributorRules, job_dir: str
    ) -> None:
        super().__init__(message_source.spark, job_dir)
        self.messages, self.rules = message_source, rules
        self.seen = SeenIds(self.spark, f"{job_dir}/seen_messages", "message_id")
        self.routes = {
            route: AppendTable(self.spark, f"{job_dir}/messages/route={route}", _SCHEMA)
            for route in ROUTES
        }

    def writer(self) -> DataStreamWriter:
        return for_each_batch(
            self.messages.stream().select("message_id", "body"), self._commit
        )

    def results(self) -> DataFrame:
        return reduce(DataFrame.union, [table.read() for table in self.routes.values()])

    def _commit(self, commit_name: str, batch_df: DataFrame) -> None:
        decoded_df = materialize(
            decode_messages(self.seen.drop_seen(commit_name, batch_df).distinct())
        )
        routed_df = self.rules.flag(decoded_df).select(
            "message_id",
            *FILE_COLUMNS,
            when(~col("corrupt"), rule_numbers()).alias("broken_rules"),
            expr("IF(corrupt OR broken != 0, body, NULL) AS body"),
            expr(
                "CASE WHEN corrupt THEN 'corrupt' WHEN broken != 0 THEN 'quarantined' ELSE 'accepted' END AS route"
            ),
        )
        routed_df = materialize(routed_df)
        for route, table in self.routes.items():
            table.append(commit_name, routed_df.where(col("route") == route))


def stream_message_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each JSON message exactly once to accepted, quarantined or corrupt as it arrives.

    Replays the message feed through :class:`MessageRouting`.
    """
    replay = StreamReplay(spark, data_dir, output_dir, "message_routing")
    message_source = replay.inbox("feed_messages", in_order_of="arrived_at")
    routed_df = replay.run(
        MessageRouting(
            message_source, DistributorRules.of(replay.tables), replay.folder
        )
    )
    return routed_df.select("message_id", "route", *FILE_COLUMNS, "broken_rules")
