"""Streaming consumers for search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorcast.operators.demand import count_requests_by_window
from tremorcast.operators.requests import SearchRules, valid_requests
from tremorcast.operators.search import answer_status_only
from tremorcast.schema import KEY, SEARCH_REQUESTS, SERVING
from tremorcast.sources.batched import BatchedTable, KeyedTable
from tremorcast.sources.catalog import read_current_table
from tremorcast.sources.landing import Landing


class SearchAnswers:
    """Answers each search request exactly once, using the release active when it arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, serving_table: str, rules: SearchRules
    ):
        self._serving_table = serving_table
        self._rules = rules
        self._answers = BatchedTable(
            spark, folder, f"request_id bigint, status string, {SERVING}"
        )

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start streaming requests from the landing zone."""
        return landing.start(
            landing.read(SEARCH_REQUESTS).select("request_id", *KEY), self._store
        )

    def read(self) -> DataFrame:
        """Return all answers written so far."""
        return self._answers.read()

    def _store(self, requests_df: DataFrame, batch: int) -> None:
        serving_df = read_current_table(requests_df.sparkSession, self._serving_table)
        self._answers.write(
            answer_status_only(requests_df, serving_df, self._rules), batch
        )


class SearchDemand:
    """Counts valid search requests per state in sliding windows.

    Each micro-batch is aggregated independently and the stored table sums the partial counts. The
    query is therefore stateless and needs no watermark, and requests are counted in their
    event-time windows no matter how late they arrive.
    """

    _WINDOWS = "window_start timestamp_ntz, state string, requests bigint, future_requests bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: SearchRules,
        length: str = "60 minutes",
        slide: str = "30 minutes",
    ):
        self._rules = rules
        self._window = (length, slide)
        self._counts = KeyedTable(spark, folder, self._WINDOWS, self._added_up)

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start streaming requests from the landing zone."""
        return landing.start(
            valid_requests(landing.read(SEARCH_REQUESTS), self._rules), self._store
        )

    def read(self) -> DataFrame:
        """Return the accumulated request counts per window and state."""
        return self._counts.read()

    def _store(self, valid_df: DataFrame, batch: int) -> None:
        self._counts.write(count_requests_by_window(valid_df, *self._window), batch)

    @staticmethod
    def _added_up(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("requests", "future_requests")
        )
        return counts_df.groupBy("window_start", "state").agg(*sum_exprs)
