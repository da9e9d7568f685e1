"""Models trained with Spark ML: expected salary, attrition risk and employee segments.

Feature tables are built with the analyses of this package (one row per
employee), so training and scoring are distributed like any other job;
fitted pipelines are returned alongside the scores so they can be saved
with ``PipelineModel.write()`` and reused.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import as_of_column, iso_date
from talentflow.functions.pay import total_comp
from talentflow.functions.ratings import rating_points
from talentflow.operators.history import assignment_periods, job_switches, leave_dates, overlap_groups
from talentflow.operators.performance import bonus_summary, training_summary
from talentflow.sources.workspace import checkpoint_root


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a feature table: every fitting pass then reads it instead of recomputing joins."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _tenure_years(as_of):
    return F.months_between(as_of_column(as_of), iso_date("hire_date"), True) / 12.0


def _categorical(column: str):
    idx = StringIndexer(inputCol=f"_{column}_s", outputCol=f"_{column}_i", handleInvalid="keep")
    enc = OneHotEncoder(inputCol=f"_{column}_i", outputCol=f"_{column}_v", handleInvalid="keep")
    return [idx, enc], F.col(column).cast("string").alias(f"_{column}_s")


def salary_features(employees: DataFrame, as_of=None) -> DataFrame:
    """Job, department and tenure per employee (missing tenure as 0 plus a flag)."""
    tenure = _tenure_years(as_of)
    return employees.select(
        "employee_id", "salary", "job_id", "department_id",
        F.coalesce(tenure, F.lit(0.0)).alias("tenure_years"),
        tenure.isNull().cast("double").alias("tenure_missing"))


def salary_model(employees: DataFrame, as_of=None, reg_param: float = 0.001):
    """Fit expected salary from job, department and tenure; score every employee.

    Returns ``(scores, model)`` where ``scores`` has one row per employee
    with ``predicted_salary``.  Unknown or NULL jobs and departments fall
    into their own category, so every employee gets a prediction.
    """
    job_stages, job_col = _categorical("job_id")
    dept_stages, dept_col = _categorical("department_id")
    feats = _materialise(salary_features(employees, as_of).select("*", job_col, dept_col))
    assembler = VectorAssembler(inputCols=["_job_id_v", "_department_id_v", "tenure_years",
                                           "tenure_missing"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="salary", regParam=reg_param,
                          elasticNetParam=0.0, predictionCol="predicted_salary")
    pipeline = Pipeline(stages=[*job_stages, *dept_stages, assembler, lr])
    model = pipeline.fit(feats.where(F.col("salary").isNotNull()))
    scores = model.transform(feats).select("employee_id", "predicted_salary")
    return scores, model


def employee_features(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                      history: DataFrame, as_of=None) -> DataFrame:
    """One row per employee with pay, performance, training, tenure and history features.

    Missing values are filled with neutral constants and flagged, so every
    employee can be scored.
    """
    perf = bonus_summary(bonuses).select("employee_id", "performance_score", "total_bonus")
    train = training_summary(training)
    switches = job_switches(history).select("employee_id", "job_switches")
    overlaps = (overlap_groups(history, as_of=as_of).groupBy("employee_id")
                .agg(F.sum("total_overlaps").alias("total_overlaps")))
    pay = total_comp("salary", "commission_pct")
    return (employees.select("employee_id", "department_id", "salary", "commission_pct",
                             "hire_date", pay.alias("total_comp"))
            .join(perf, "employee_id", "left").join(train, "employee_id", "left")
            .join(switches, "employee_id", "left").join(overlaps, "employee_id", "left")
            .select("employee_id", "department_id",
                    F.coalesce("total_comp", F.lit(0.0)).alias("total_comp"),
                    F.col("total_comp").isNull().cast("double").alias("pay_missing"),
                    F.coalesce("performance_score", F.lit(0.0)).alias("performance_score"),
                    F.col("performance_score").isNull().cast("double").alias("no_bonus"),
                    F.coalesce("total_bonus", F.lit(0.0)).alias("total_bonus"),
                    F.coalesce("avg_training_score", F.lit(0.0)).alias("avg_training_score"),
                    F.col("avg_training_score").isNull().cast("double").alias("no_training"),
                    F.coalesce(_tenure_years(as_of), F.lit(0.0)).alias("tenure_years"),
                    F.coalesce("job_switches", F.lit(0)).cast("double").alias("job_switches"),
                    F.coalesce("total_overlaps", F.lit(0)).cast("double").alias("total_overlaps")))


ATTRITION_FEATURES = ["total_comp", "pay_missing", "performance_score", "no_bonus", "total_bonus",
                      "avg_training_score", "no_training", "tenure_years", "job_switches",
                      "total_overlaps", "months_in_job", "months_since_bonus", "recent_rating",
                      "months_since_training"]


def _known_on(day, bonuses: DataFrame, training: DataFrame, history: DataFrame):
    """The feeds and the assignment history as they stood on a day; later ends count as open."""
    ends_later = iso_date("end_date") > day
    return (bonuses.where(F.col("bonus_date") <= day), training.where(iso_date("training_date") <= day),
            history.where(iso_date("start_date") <= day)
            .withColumn("end_date", F.when(ends_later, F.lit(None)).otherwise(F.col("end_date"))))


def attrition_features(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                       history: DataFrame, day) -> DataFrame:
    """Features of everyone employed on ``day``, from feed and history rows dated up to then.

    Pay comes from the employee master, which keeps no earlier values.
    """
    day = as_of_column(day)
    bonuses, training, history = _known_on(day, bonuses, training, history)
    employed = (assignment_periods(history).groupBy("employee_id")
                .agg(F.max("start_day").alias("_job_start"), F.count_if(F.col("end_day").isNull()).alias("_open"))
                .where("_open > 0"))
    year_ago = F.add_months(day, -12)
    awards = bonuses.groupBy("employee_id").agg(
        F.max("bonus_date").alias("_last_bonus"),
        F.avg(F.when(F.col("bonus_date") > year_ago, rating_points("performance_rating"))).alias("_recent"))
    courses = training.groupBy("employee_id").agg(F.max(iso_date("training_date")).alias("_last_course"))

    def months_since(c: str) -> Column:
        return F.coalesce(F.months_between(day, c), F.lit(120.0))

    return (employee_features(employees, bonuses, training, history, day)
            .join(employed, "employee_id").join(awards, "employee_id", "left").join(courses, "employee_id", "left")
            .withColumns({"months_in_job": months_since("_job_start"), "months_since_bonus": months_since("_last_bonus"),
                          "recent_rating": F.coalesce("_recent", "performance_score"),
                          "months_since_training": months_since("_last_course")})
            .select("employee_id", *ATTRITION_FEATURES))


def attrition_model(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                    history: DataFrame, as_of=None, months: int = 12, holdout_share: float = 0.2,
                    seed: int = 7):
    """Predict who will leave in the next ``months``; returns ``(scores, model, holdout_auc)``.

    The model learns from everyone employed ``months`` before ``as_of``: what
    was known then, and whether they had left by ``as_of``.  It is applied to
    everyone employed on ``as_of``; ``scores`` has their employee_id,
    leave_probability and risk_decile (1: most likely to leave).
    ``holdout_auc`` is the area under the ROC curve on employees held out from
    training by a hash of their id, which is stable across runs and retries.
    """
    today = as_of_column(as_of)
    past = F.add_months(today, -months)
    held_out = F.pmod(F.xxhash64("employee_id", F.lit(seed)), F.lit(1000)) < int(holdout_share * 1000)
    data = _materialise(attrition_features(employees, bonuses, training, history, past)
                        .join(leave_dates(history), "employee_id")
                        .withColumn("left", F.coalesce(F.col("left_on") <= today, F.lit(False)).cast("double"))
                        .withColumn("held_out", held_out))
    assembler = VectorAssembler(inputCols=ATTRITION_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="left", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(data.where(~F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="left", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC") \
        .evaluate(model.transform(data.where(F.col("held_out"))))
    now = _materialise(model.transform(attrition_features(employees, bonuses, training, history, today))
                       .select("employee_id", vector_to_array("probability")[1].alias("leave_probability")))
    cuts = now.agg(F.percentile_approx("leave_probability", [i / 10 for i in range(9, 0, -1)])).first()[0] or []
    decile = F.lit(1)
    for cut in cuts:
        decile = decile + (F.col("leave_probability") < cut).cast("int")
    return now.withColumn("risk_decile", decile), model, auc


SEGMENT_FEATURES = ["performance_score", "avg_training_score", "tenure_years", "job_switches"]


def employee_segments(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                      history: DataFrame, as_of=None, k: int = 4, seed: int = 11):
    """K-means segments over standardised performance, training, tenure and job switches.

    Returns ``(segments, model)``; ``segments`` has one row per employee with
    the segment number and the raw features.
    """
    feats = _materialise(employee_features(employees, bonuses, training, history, as_of)
                         .select("employee_id", *SEGMENT_FEATURES))
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    segments = model.transform(feats).select("employee_id", F.col("segment").cast("int"),
                                             *SEGMENT_FEATURES)
    return segments, model
