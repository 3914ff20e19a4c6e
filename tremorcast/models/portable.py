"""Export the risk model as a standard MLlib pipeline, for use without this library."""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tremorcast.models.coding import build_encoding_stages
from tremorcast.models.risk import RiskModel
from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.local import create_local_dataframe


def to_pipeline_model(model: RiskModel) -> PipelineModel:
    """Build a pipeline that scores raw `area`, `year` and `month`, skipping unseen levels.

    MLlib stores the categories in one list and the weights in one vector, so this collects every
    level and its effect to the driver. The library's own fitting and scoring avoid that.
    """
    if not model.saw_both_classes:
        raise ValueError(
            "a model that saw one class only has no finite weights to export"
        )
    levels = (
        model.effects.orderBy(F.desc("row_count"), "level")
        .select("level", "effect")
        .toArrow()
    )
    weights = Vectors.dense([*levels["effect"].to_pylist()[:-1], *model.weights])
    # PySpark cannot construct a model from existing weights, so call the JVM constructor.
    regression = LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            f"risk_{uuid.uuid4().hex}",
            weights,
            model.intercept,
        )
    )
    regression._resetUid(regression._java_obj.uid())
    stages = [
        *build_encoding_stages(levels["level"].to_pylist(), model.grain),
        regression,
    ]
    empty_df = create_local_dataframe(
        model.effects.sparkSession, [], "area string, year int, month int"
    )
    return Pipeline(stages=stages).fit(empty_df)


def export(model: RiskModel, folder: str) -> str:
    """Replace the exported pipeline in `folder` and return the path for `PipelineModel.load`."""
    return CommitFolder(model.effects.sparkSession, folder).replace(
        to_pipeline_model(model).save
    )
