"""Retraining and republishing whenever the live feed closes a month."""

import logging
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorcast.functions.months import in_period, month_number, to_month_number
from tremorcast.models.risk import RiskModel
from tremorcast.models.selection import held_out_auc
from tremorcast.operators.history import build_month_grid_between
from tremorcast.operators.reports import QUAKE_ATTRIBUTES
from tremorcast.operators.rows import latest_per_key
from tremorcast.operators.serving import compute_key_stats
from tremorcast.plans.publishing import replace_serving_table
from tremorcast.plans.training import TrainingSettings, train, write_scored
from tremorcast.schema import HORIZON, KEY, MEASURES, QUAKE_REPORTS, SERVING
from tremorcast.sources.batched import BatchedTable
from tremorcast.sources.catalog import Workspace, replace_table
from tremorcast.sources.landing import Landing
from tremorcast.sources.local import create_local_dataframe
from tremorcast.sources.scratch import checkpoint_with_aggregates
from tremorcast.streaming.quakes import LivePanel

log = logging.getLogger(__name__)

_DECISION_SCHEMA = (
    "batch bigint, live_from bigint, closed_through bigint, train_rows bigint, test_rows bigint, "
    "candidate_auc double, incumbent_auc double, published boolean, release bigint"
)


class ReleaseDecision(NamedTuple):
    """A retraining outcome. Months are month numbers; `release` is the active model's batch ID."""

    batch: int
    live_from: int
    closed_through: int
    train_rows: int
    test_rows: int
    candidate_auc: float | None
    incumbent_auc: float | None
    published: bool
    release: int


@dataclass(frozen=True)
class ContinuousRelease:
    """Keeps a workspace's `history`, `scored` and `serving` tables in sync with the live feed.

    A month closes when a report is received in a later one. The closed months are then merged with
    `archive`, the panel that predates the feed, and a candidate model is trained. The candidate and
    incumbent are evaluated on the same held-out months, which the hash split excludes from both
    training sets. The candidate is published unless its AUC is lower by more than `tolerance`.

    To stop a bad timestamp from closing years at once, a report that arrives more than
    `longest_silence` months after its quake or after all other reports is logged and closes no
    month. Its quake is still counted. Raise the limit after a real outage of that length.
    """

    workspace: Workspace
    archive: DataFrame
    horizon: int = HORIZON
    tolerance: float = 0.0
    longest_silence: int = 6
    settings: TrainingSettings = TrainingSettings()

    def __post_init__(self):
        if self.settings.split_method != "hash":
            raise ValueError(
                "only the hash split holds the same months out of every training"
            )

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start streaming reports from the landing zone."""
        reports_df = landing.read(QUAKE_REPORTS).select(
            "event_id", "report_id", *QUAKE_ATTRIBUTES, "received_at"
        )
        return landing.start(reports_df, self.apply)

    def apply(self, reports_df: DataFrame, batch: int) -> None:
        """Process a micro-batch. The decision is written last, so a failed batch reruns in full."""
        panel = LivePanel(self.workspace.spark, self.workspace.path("live_panel"))
        panel.apply(reports_df, batch)

        latest_row = self.decisions().orderBy(F.desc("batch")).first()
        previous = ReleaseDecision(*latest_row) if latest_row else None
        active_months = self._months_running(
            reports_df, previous.closed_through + 1 if previous else None
        )
        if not active_months or (
            previous and active_months[-1] - 1 <= previous.closed_through
        ):
            return
        live_from = previous.live_from if previous else active_months[0]
        decision = self._retrain(
            panel.read(), batch, live_from, active_months[-1] - 1, previous
        )
        log.info("%s", decision)
        self._log().write(
            create_local_dataframe(self.workspace.spark, [decision], _DECISION_SCHEMA),
            batch,
        )

    def read(self) -> DataFrame:
        """Return the active release's serving table, which is empty before the first report."""
        spark = self.workspace.spark
        serving_table = self.workspace.table("serving")
        if not spark.catalog.tableExists(serving_table):
            return create_local_dataframe(spark, [], SERVING)
        return spark.table(serving_table)

    def decisions(self) -> DataFrame:
        """Return one `ReleaseDecision` row per completed retraining run."""
        return self._log().read()

    @cached_property
    def _archive_may_repeat(self) -> bool:
        return compute_key_stats(self.archive).may_repeat

    def _log(self) -> BatchedTable:
        return BatchedTable(
            self.workspace.spark, self.workspace.path("decisions"), _DECISION_SCHEMA
        )

    def _months_running(
        self, reports_df: DataFrame, open_month: int | None
    ) -> list[int]:
        """Sessionize the arrival months and return the session containing `open_month`.

        If no month is open yet, return the session with the most reports.
        """
        received_month = to_month_number("received_at")
        is_timely = (
            received_month - to_month_number("event_time") <= self.longest_silence
        )
        counts_by_month = dict(
            reports_df.groupBy(F.when(is_timely, received_month)).count().collect()
        )
        ignored_count = counts_by_month.pop(None, 0)
        sessions = []
        for month in sorted({*counts_by_month, open_month} - {None}):
            if not sessions or month - sessions[-1][-1] > self.longest_silence:
                sessions.append([])
            sessions[-1].append(month)

        def count_reports(session: list[int]) -> int:
            return sum(counts_by_month.get(month, 0) for month in session)

        active_months = max(
            sessions, key=lambda s: (open_month in s, count_reports(s)), default=[]
        )
        if (
            ignored_count := ignored_count
            + sum(counts_by_month.values())
            - count_reports(active_months)
        ):
            log.warning(
                "%d reports have no credible time and close no month", ignored_count
            )
        return active_months

    def _retrain(
        self,
        live_df: DataFrame,
        batch: int,
        live_from: int,
        closed_through: int,
        previous: ReleaseDecision | None,
    ) -> ReleaseDecision:
        """Train a candidate on the history and publish it unless AUC drops beyond `tolerance`."""
        history_df = self._merge_history(live_df, live_from, closed_through)
        candidate = train(history_df, self.settings)
        incumbent_auc = None
        if previous:
            incumbent = RiskModel.load(
                self.workspace.spark, self._model_folder(previous.release)
            )
            incumbent_auc = held_out_auc(incumbent, candidate.test_tallies)
        should_publish = (
            incumbent_auc is None
            or (candidate.test_auc or 0) >= incumbent_auc - self.tolerance
        )
        if should_publish:
            self._publish(candidate.model, history_df, batch, live_from)
        return ReleaseDecision(
            batch=batch,
            live_from=live_from,
            closed_through=closed_through,
            train_rows=candidate.model.rows,
            test_rows=candidate.test_rows,
            candidate_auc=candidate.test_auc,
            incumbent_auc=incumbent_auc,
            published=should_publish,
            release=batch if should_publish else previous.release,
        )

    def _merge_history(
        self, live_df: DataFrame, live_from: int, closed_through: int
    ) -> DataFrame:
        # The feed takes precedence from `live_from` onward, where a missing row means no quakes.
        # For earlier months it has only late-arriving reports, used where the archive has no row.
        closed_df = live_df.filter(in_period() & (month_number() <= closed_through))
        closed_df, reported_months = checkpoint_with_aggregates(
            closed_df, F.collect_set(month_number())
        )
        ranked_live_df = closed_df.withColumn(
            "rank", F.when(month_number() >= live_from, 3).otherwise(1)
        )
        areas_df = (
            closed_df.select("area").union(self.archive.select("area")).distinct()
        )
        placeholders_df = build_month_grid_between(
            areas_df, live_from, closed_through
        ).filter(in_period())
        # Only archive rows whose keys may conflict need to be shuffled for deduplication.
        may_conflict = (month_number() >= live_from) | month_number().isin(
            sorted(reported_months)
        )
        may_conflict = may_conflict.eqNullSafe(True) | F.lit(self._archive_may_repeat)
        combined_df = ranked_live_df.unionByName(
            self.archive.filter(may_conflict).withColumn("rank", F.lit(2))
        )
        combined_df = combined_df.unionByName(
            placeholders_df.withColumn("rank", F.lit(0))
        )
        deduplicated_df = latest_per_key(combined_df, KEY, "rank").drop("rank")
        table = self.workspace.table("history")
        replace_table(
            deduplicated_df.unionByName(self.archive.filter(~may_conflict)), table
        )
        return self.workspace.spark.table(table)

    def _publish(
        self, model: RiskModel, history_df: DataFrame, batch: int, live_from: int
    ) -> None:
        """Score and publish the history, with placeholders for missing months after the archive."""
        model.save(self._model_folder(batch))
        pre_feed_df = self.archive.filter(month_number() < live_from)
        start_month = pre_feed_df.agg(F.max(month_number()) + 1).first()[0] or live_from
        calendar_df = build_month_grid_between(
            history_df.select("area").distinct(), start_month, self.horizon * 12 + 11
        )
        recent_df = history_df.filter(
            month_number().between(start_month, self.horizon * 12 + 11)
        )
        month_has_data = month_number().isin(
            sorted(recent_df.agg(F.collect_set(month_number())).first()[0])
        )
        gaps_df = calendar_df.filter(month_has_data).join(
            recent_df, list(KEY), "left_anti"
        )
        predictions_df = model.score(
            history_df.unionByName(gaps_df).unionByName(
                calendar_df.filter(~month_has_data)
            )
        )
        table = self.workspace.table
        scored_df = write_scored(
            predictions_df.select(*KEY, *MEASURES), table("scored")
        )
        replace_serving_table(scored_df, table("serving"), table("refused_months"))

    def _model_folder(self, release: int) -> str:
        return self.workspace.path(f"models/release-{release}")
