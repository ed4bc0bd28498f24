"""How likely a person was to be killed, given the recorded circumstances: a saved, calibrated model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.predicates import key_not_null
from roadlens.functions.text import parse_age
from roadlens.session import stored
from roadlens.sources.schemas import UNIT_KEY

#: What is known of the person and of the unit, all of it coded values; none of them tells the outcome.
PERSON_CIRCUMSTANCES = ("PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_EJCT_ID", "PRSN_GNDR_ID")
UNIT_CIRCUMSTANCES = ("UNIT_DESC_ID", "VEH_DMAG_SCL_1_ID")
CIRCUMSTANCES = (*PERSON_CIRCUMSTANCES, "age_group", *UNIT_CIRCUMSTANCES)
NOT_RECORDED = "(not recorded)"


def was_killed() -> Column:
    """The outcome as the person's own record tells it."""
    return F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False))


def _with_circumstances(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Adds the circumstances as text without NULLs; of several rows for a unit one is taken, whatever their order."""
    one = F.max(F.struct(*UNIT_CIRCUMSTANCES)).alias("_unit")
    known = units.where(key_not_null(*UNIT_KEY)).groupBy(*UNIT_KEY).agg(one)
    joined = persons.join(known, UNIT_KEY, "left")
    found = {c: F.col(c) for c in PERSON_CIRCUMSTANCES} | {c: F.col(f"_unit.{c}") for c in UNIT_CIRCUMSTANCES}
    found["age_group"] = F.floor(parse_age("PRSN_AGE") / 10).cast("string")
    return joined.withColumns({f"_{c}": F.coalesce(found[c], F.lit(NOT_RECORDED)) for c in CIRCUMSTANCES}).drop("_unit")


def train_fatality_risk(persons: DataFrame, units: DataFrame, path: str, killed: Column | None = None) -> None:
    """Learn the risk and save the model, and how strongly each circumstance raises it, beneath ``path``.

    ``killed`` is a boolean over the person columns, by default :func:`was_killed`.  People in equal circumstances
    are counted first, so training reads one row for each combination and outcome.  The regression is not
    penalised, so over the people it learned from, the mean risk equals the share killed.
    """
    outcome = (was_killed() if killed is None else killed).cast("double").alias("killed")
    people = _with_circumstances(persons.withColumn("_killed", outcome), units)
    counted = people.groupBy(*[f"_{c}" for c in CIRCUMSTANCES], "_killed").agg(F.count(F.lit(1)).cast("double").alias("people"))
    counted = stored(counted, "people-by-circumstance")
    text, number, flags = ([f"{p}{c}" for c in CIRCUMSTANCES] for p in ("_", "n_", "f_"))
    indexer = StringIndexer(inputCols=text, outputCols=number, handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=number, outputCols=flags, handleInvalid="keep")
    indexed = Pipeline(stages=[indexer, encoder]).fit(counted)
    assembler = VectorAssembler(inputCols=flags, outputCol="features")
    regression = LogisticRegression(labelCol="_killed", weightCol="people", maxIter=200, tol=1e-8, probabilityCol="chances")
    fitted = regression.fit(assembler.transform(indexed.transform(counted)))
    PipelineModel([*indexed.stages, assembler, fitted]).write().overwrite().save(f"{path}/model")
    strengths, at = [], 0
    for circumstance, labels in zip(CIRCUMSTANCES, indexed.stages[0].labelsArray, strict=True):
        strengths += [(circumstance, v, float(fitted.coefficients[at + i])) for i, v in enumerate(labels)]
        at += len(labels) + 1
    spark = persons.sparkSession
    spark.createDataFrame(strengths, "circumstance string, value string, log_odds double").write.mode("overwrite").parquet(f"{path}/strengths")


def read_strengths(spark: SparkSession, path: str) -> DataFrame:
    """How much each recorded value adds to the logarithm of the odds of being killed."""
    return spark.read.parquet(f"{path}/strengths")


def score_fatality_risk(persons: DataFrame, units: DataFrame, path: str) -> DataFrame:
    """The ``risk`` of every person row by the saved model; values it never saw neither raise nor lower it."""
    scored = PipelineModel.load(f"{path}/model").transform(_with_circumstances(persons, units))
    return scored.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", vector_to_array("chances")[1].alias("risk"))
