"""Compare a streaming candidate rate release against the baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from plumbline.functions.numbers import rounded_numbers_of
from plumbline.functions.results import with_pushdown_barrier
from plumbline.operators.columns import trim_columns
from plumbline.operators.joins import Lookup, prefilter
from plumbline.operators.ordering import build_min_max_filter
from plumbline.operators.sizes import choose_join_strategy
from plumbline.sources.commits import AppendTable
from plumbline.sources.tables import RATE_KEY, RATE_MEASURES, SCHEMAS
from plumbline.sources.workspace import materialize
from plumbline.streaming.replay import StreamReplay
from plumbline.streaming.runtime import LandingZone, StreamJob, for_each_batch


class RateComparison(StreamJob):
    """Counts new, unchanged and changed candidate rows per book, and logs the differences.

    A row is unchanged if any baseline row matches its rate key and all of its rounded measures, and
    new if none matches its key. Each batch reads and parses only the baseline books it references.
    """

    def __init__(
        self, candidate_source: LandingZone, baseline_df: DataFrame, job_dir: str
    ) -> None:
        super().__init__(candidate_source.spark, job_dir)
        self.candidate = candidate_source
        self.baseline = baseline_df
        diff_schema = f"{SCHEMAS['rate_candidate']}, status string"
        self.differences = AppendTable(
            self.spark, f"{job_dir}/differences", diff_schema
        )
        self.arrivals = AppendTable(
            self.spark, f"{job_dir}/arrivals", "book_id bigint, count bigint"
        )

    def writer(self) -> DataStreamWriter:
        return for_each_batch(self.candidate.stream(), self._commit)

    def results(self) -> DataFrame:
        # Differences are committed last, so include a batch only once they are stored.
        completed_commits = self.differences.commit_names()
        diff_df = self.differences.read_commit(*completed_commits)
        arrivals_df = self.arrivals.read_commit(*completed_commits)
        return (
            arrivals_df.unionByName(
                diff_df.select("book_id", "status"), allowMissingColumns=True
            )
            .groupBy("book_id")
            .agg(
                expr("count_if(status = 'new') AS n_new"),
                expr("sum(count) - count(status) AS n_same"),
                expr("count_if(status = 'changed') AS n_changed"),
            )
        )

    def _commit(self, commit_name: str, batch_df: DataFrame) -> None:
        self.arrivals.append(commit_name, batch_df.groupBy("book_id").count())
        book_ids_df = self.arrivals.read_commit(commit_name).select("book_id")
        pruned_baseline_df = prefilter(
            self.baseline.where(build_min_max_filter(book_ids_df, "book_id")),
            book_ids_df,
        )
        baseline_df = materialize(
            _normalize_rates(pruned_baseline_df).select(*RATE_KEY, "values").distinct()
        )

        join_strategy = choose_join_strategy(baseline_df)
        row_lookup = Lookup(
            baseline_df, baseline_df.columns, null_safe=True, method=join_strategy
        )
        baseline_keys_df = baseline_df.selectExpr(*RATE_KEY, "true AS known").distinct()
        key_lookup = Lookup(
            baseline_keys_df, RATE_KEY, null_safe=True, method=join_strategy
        )
        candidate_df = _normalize_rates(batch_df)
        diff_df = key_lookup.join(
            row_lookup.join(candidate_df, "left_anti"), like=candidate_df
        )
        self.differences.append(
            commit_name,
            diff_df.withColumn("status", expr("IF(known, 'changed', 'new')")),
        )


def stream_rate_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each book's new, unchanged and changed rows as the candidate release arrives.

    Replays the candidate rates through :class:`RateComparison`.
    """
    replay = StreamReplay(spark, data_dir, output_dir, "rate_comparison")
    candidate_source = replay.inbox("rate_candidate", in_order_of="book_id")
    return replay.run(
        RateComparison(candidate_source, replay.tables["rate_baseline"], replay.folder)
    )


def _normalize_rates(rates_df: DataFrame) -> DataFrame:
    return trim_columns(rates_df, RATE_KEY).withColumn(
        "values", with_pushdown_barrier(rounded_numbers_of(rates_df, RATE_MEASURES))
    )
