"""End-to-end pipeline: build the history, train, score, publish and answer search requests."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.models.coding import Grain
from tremorcast.operators.panel import build_quake_panel, zero_fill
from tremorcast.operators.reports import get_current_quakes
from tremorcast.operators.requests import SearchRules
from tremorcast.operators.search import answer_status_only
from tremorcast.plans.experiments import forecast_next_year
from tremorcast.plans.ingestion import build_state_history, ingest_lines
from tremorcast.plans.publishing import replace_serving_table
from tremorcast.plans.training import RunReport, TrainingSettings, run_batch
from tremorcast.schema import FIRST_YEAR, HORIZON
from tremorcast.sources.catalog import Workspace, get_current_version, replace_table
from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.local import create_local_dataframe

log = logging.getLogger(__name__)

_REPORT = (
    "history_schema string, first_year int, last_year int, history_rows bigint, "
    "future_rows bigint, total_rows bigint, train_rows bigint, test_rows bigint, "
    "unscored_rows bigint, test_auc double"
)


@dataclass(frozen=True)
class Refresh:
    """A resumable pipeline run in a workspace.

    Each stage is committed under `run_id` when it completes. Rerunning with the same ID, in this
    session or a new one, resumes after the last completed stage; a new ID starts from scratch. A
    stage reads the exact table version that this run wrote, even if another run has since
    replaced it.
    """

    workspace: Workspace
    run_id: str
    horizon: int = HORIZON
    settings: TrainingSettings = TrainingSettings()

    def from_history(self, history_table: str) -> DataFrame:
        """Train, score and publish, then return the serving table."""
        spark = self.workspace.spark
        table = self.workspace.table

        def train_and_score(stage_dir: str) -> None:
            model_folder = self.workspace.path("model")
            _, report = run_batch(
                spark,
                history_table,
                table("scored"),
                model_folder,
                self.horizon,
                self.settings,
            )
            create_local_dataframe(spark, [astuple(report)], _REPORT).write.parquet(
                stage_dir
            )

        scored = self._once_into("scored", "score", train_and_score)
        serving_table = table("serving")
        quarantine_table = table("refused_months")
        self._once(
            "publish",
            lambda _: replace_serving_table(scored, serving_table, quarantine_table),
        )
        return spark.table(serving_table)

    def from_downloads(self, lines: DataFrame, states: DataFrame) -> DataFrame:
        """Build the state history from catalog lines, then run `from_history` on it."""
        table = self.workspace.table

        def ingest(_: str) -> None:
            ingest_lines(lines, table("quakes"), table("bad_lines"))

        def build_history(_: str) -> None:
            build_state_history(
                quakes, states, table("history"), table("unplaced_quakes")
            )

        quakes = self._once_into("quakes", "ingest", ingest)
        view_name = f"history_{uuid.uuid4().hex}"
        self._once_into("history", "roll_up", build_history).createTempView(view_name)
        try:
            return self.from_history(view_name)
        finally:
            self.workspace.spark.catalog.dropTempView(view_name)

    def answer(self, requests: DataFrame, rules: SearchRules) -> DataFrame:
        """Answer search requests using only the serving table, and return the stored answers."""
        spark = self.workspace.spark
        table = self.workspace.table

        def write_answers(_: str) -> None:
            serving = spark.table(table("serving"))
            replace_table(
                answer_status_only(requests, serving, rules), table("answers")
            )

        self._once("answer", write_answers)
        return spark.table(table("answers"))

    def report(self) -> RunReport:
        """Return this run's training and scoring metrics. The `score` stage must be complete."""
        stage_dir = self._stages().parts()["score"]
        return RunReport(
            *self.workspace.spark.read.schema(_REPORT).parquet(stage_dir).first()
        )

    def _stages(self) -> CommitFolder:
        return CommitFolder(
            self.workspace.spark, self.workspace.path(f"runs/{self.run_id}")
        )

    def _once(self, stage: str, stage_fn: Callable[[str], None]) -> None:
        """Run a stage unless already committed, passing `stage_fn` a directory for its metadata."""
        self._stages().commit(stage, stage_fn)
        log.info("run %s has finished the stage %s", self.run_id, stage)

    def _once_into(
        self, name: str, stage: str, stage_fn: Callable[[str], None]
    ) -> DataFrame:
        """Run a stage that replaces a table via `_once`, and return the table version it wrote."""
        spark = self.workspace.spark
        stages = self._stages()

        def run_and_record_version(stage_dir: str) -> None:
            stage_fn(stage_dir)
            table = self.workspace.table(name)
            schema_ddl = spark.table(table).schema.toDDL()
            stages.write_note(
                stage_dir,
                {"version": get_current_version(spark, table), "columns": schema_ddl},
            )

        self._once(stage, run_and_record_version)
        metadata = stages.read_note(stages.parts()[stage])
        return spark.read.schema(metadata["columns"]).parquet(metadata["version"])


def run_service(
    refresh: Refresh, history_table: str, requests: DataFrame, rules: SearchRules
) -> DataFrame:
    """Run all three stages in order: train and score, publish, then answer search requests."""
    refresh.from_history(history_table)
    return refresh.answer(requests, rules)


def forecast_from_reports(
    reports: DataFrame, history_table: str, scored_table: str, model_folder: str
) -> None:
    """Build a zero-filled history from the live feed, fit on all of it and score the next year."""
    quakes = get_current_quakes(reports).filter(
        F.year("event_time").between(FIRST_YEAR, HORIZON)
    )
    replace_table(zero_fill(build_quake_panel(quakes)), history_table)
    history = reports.sparkSession.table(history_table)
    replace_table(forecast_next_year(history, model_folder, Grain.STATE), scored_table)
