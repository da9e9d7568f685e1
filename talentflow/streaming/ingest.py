"""Streaming ingestion jobs for the bonus and training feeds.

* :func:`ingest_bonus_stream` appends every distinct bonus row once to a
  Parquet table.  Each micro-batch is compared with the rows loaded in the
  same period and writes its own folder with overwrite, so a replayed batch
  replaces its earlier attempt instead of adding to it.
* :func:`ingest_training_stream` does the same for the training feed,
  classifies rows exactly as the batch quarantine does and appends accepted
  and quarantined rows to two tables.
* :func:`maintain_bonus_monthly_totals` keeps running per-employee monthly
  totals in Spark's state store and merges them into a table partitioned by
  month after every micro-batch.
* :func:`maintain_top_performers` keeps per-employee bonus and training
  aggregates in the state store and re-scores only the employees touched
  by each micro-batch, merging them into the target by ``employee_id``.
* :func:`maintain_training_bursts` keeps each learner's training days in the
  state store and replaces the bursts of the learners a micro-batch touches.
* :func:`match_awards_after_training` matches the new rows of each feed with
  the stored rows of the other and appends every award that followed soon
  after a completed course.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.functions.dates import iso_date
from talentflow.functions.ratings import rating_points
from talentflow.functions.text import is_completed_exact
from talentflow.operators.performance import TOP_PERFORMER_COLUMNS, composite_score
from talentflow.operators.quality import BONUS_COLUMNS, TRAINING_COLUMNS, training_quarantine
from talentflow.sources.schemas import BONUSES, TRAINING_SCORES
from talentflow.sources.workspace import checkpoint_root
from talentflow.streaming.partitions import employee_bucket, merge_rows


def open_feed(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None):
    """Stream of the Parquet files dropped into ``landing``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _exists(read, path: str) -> bool:
    try:
        read(path)
    except AnalysisException:
        return False
    return True


def refuse_lost_progress(spark: SparkSession, checkpoint: str, *targets: str) -> None:
    """Raise if a target holds rows but the checkpoint knows nothing of them.

    Batches would be numbered from 0 again and be taken for ones already applied.
    """
    if not _exists(spark.read.text, f"{checkpoint}/metadata"):
        for target in targets:
            if _exists(spark.read.parquet, target):
                raise ValueError(f"{target} was filled with another checkpoint than {checkpoint}")


def run_query(writer, available_now: bool):
    """Start the stream; with ``available_now``, return once everything that has arrived is processed."""
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _deduplicated(stream: DataFrame, columns, watermark_delay: str | None) -> DataFrame:
    if watermark_delay:
        stream = stream.withWatermark("ingested_at", watermark_delay)
    return stream.dropDuplicates(list(columns))


@contextmanager
def kept_on_disk(rows: DataFrame):
    """Compute ``rows`` only once for all that reads them inside the block, without holding them in memory.

    For rows as read: Spark plans joins and groups less well here than for a checkpoint.
    """
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _append_new_rows(batch: DataFrame, batch_id: int, columns: list[str], targets: tuple[str, ...], split) -> None:
    """Append the rows of ``batch`` that no target holds yet; ``split`` gives each target its part of them.

    Copies of a row share their load time, so only what was loaded in the same
    period is read again.  The batch writes a folder of its own, named by its
    number: a replay replaces it and leaves all other files alone.
    """
    spark, loaded = batch.sparkSession, F.col("ingested_at")
    # Spark's default format for times has no statistics, without which no file of another period is skipped.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")  # in the stream's own session
    first, last = batch.agg(F.min(F.unix_micros(loaded)), F.max(F.unix_micros(loaded))).first()
    same_period = loaded.isNull() | loaded.between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last)])
    rows = batch.select(*columns, F.lit(False).alias("stored"))
    for target in targets:
        if _exists(spark.read.parquet, target):
            earlier = spark.read.parquet(target).where(F.col("batch_id") < batch_id)
            rows = rows.union(earlier.where(same_period).select(*columns, F.lit(True)))
    rows = rows.groupBy(*columns).agg(F.bool_or("stored").alias("stored")).where("not stored").drop("stored")
    for target, part in zip(targets, split(rows)):
        part.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def ingest_bonus_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append each distinct bonus row once to the table at ``target``, in whatever order rows arrive.

    No row is kept in stream state.  :func:`read_batches` reads the table.
    """
    refuse_lost_progress(spark, checkpoint, target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with kept_on_disk(batch) as batch:
            _append_new_rows(batch, batch_id, BONUS_COLUMNS, (target,), lambda rows: [rows])

    writer = (open_feed(spark, landing, BONUSES, max_files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return run_query(writer, available_now)


def ingest_training_stream(spark: SparkSession, landing: str, employees: DataFrame,
                           accepted: str, quarantine: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Deduplicate the training feed and append accepted and quarantined rows to two tables.

    As in :func:`ingest_bonus_stream`, rows may arrive in any order and none is kept in stream state.
    """
    refuse_lost_progress(spark, checkpoint, accepted, quarantine)

    def split(rows: DataFrame) -> list[DataFrame]:
        checkpoint_root(spark)
        checked = training_quarantine(rows, employees).checkpoint()
        return [checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with kept_on_disk(batch) as batch:
            _append_new_rows(batch, batch_id, TRAINING_COLUMNS, (accepted, quarantine), split)

    writer = (open_feed(spark, landing, TRAINING_SCORES, max_files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return run_query(writer, available_now)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a table to which a job of this module appends a folder for each micro-batch."""
    return spark.read.parquet(root).drop("batch_id")


def maintain_bonus_monthly_totals(spark: SparkSession, landing: str, target: str, checkpoint: str,
                                  watermark_delay: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True):
    """Per-employee monthly award counts and totals, updated after every micro-batch.

    Copies of a row count once: every row stays in the state store, or with
    ``watermark_delay`` those not older, and rows that arrive later than that
    are dropped.  Rows without an employee or award date are skipped.  A late row, however late, updates
    its month: the totals live in the state store keyed by (employee,
    month), and the changed keys are merged into the table, partitioned by
    ``award_month``.
    """
    refuse_lost_progress(spark, checkpoint, target)
    rows = _deduplicated(open_feed(spark, landing, BONUSES, max_files_per_trigger),
                         BONUS_COLUMNS, watermark_delay)
    totals = (rows.where(F.col("employee_id").isNotNull() & F.col("bonus_date").isNotNull())
              .groupBy("employee_id", F.trunc("bonus_date", "month").alias("award_month"))
              .agg(F.count(F.lit(1)).alias("awards"), F.sum("bonus_amount").alias("total_bonus")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch, target, ["employee_id", "award_month"], "award_month")

    writer = (totals.writeStream.foreachBatch(merge).outputMode("update")
              .option("checkpointLocation", checkpoint))
    return run_query(writer, available_now)


def maintain_top_performers(spark: SparkSession, bonus_landing: str, training_landing: str,
                            employees: DataFrame, target: str, checkpoint: str,
                            weights=(0.4, 0.6), max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Keep the top-performers table current as feed rows arrive.

    Both feeds are unioned into one stream of per-employee contributions;
    the state store holds each employee's running sums.  After each
    micro-batch only the employees whose sums changed are re-scored and
    merged into ``target`` by ``employee_id``.
    """
    refuse_lost_progress(spark, checkpoint, target)
    bonus = (open_feed(spark, bonus_landing, BONUSES, max_files_per_trigger)
             .where(F.col("employee_id").isNotNull())
             .select("employee_id", F.lit(1).alias("b_rows"),
                     F.col("bonus_amount").alias("b_sum"),
                     F.col("bonus_amount").isNotNull().cast("int").alias("b_nonnull"),
                     rating_points("performance_rating").alias("p_sum"),
                     F.lit(0).alias("t_rows"), F.lit(None).cast("double").alias("t_sum"),
                     F.lit(0).alias("t_n")))
    done = is_completed_exact("completion_status")
    training = (open_feed(spark, training_landing, TRAINING_SCORES, max_files_per_trigger)
                .where(F.col("employee_id").isNotNull() & done)
                .select("employee_id", F.lit(0).alias("b_rows"),
                        F.lit(None).cast("double").alias("b_sum"), F.lit(0).alias("b_nonnull"),
                        F.lit(0.0).alias("p_sum"), F.lit(1).alias("t_rows"),
                        F.col("training_score").alias("t_sum"),
                        F.col("training_score").isNotNull().cast("int").alias("t_n")))
    sums = (bonus.unionByName(training).groupBy("employee_id")
            .agg(*[F.sum(c).alias(c) for c in
                   ("b_rows", "b_sum", "b_nonnull", "p_sum", "t_rows", "t_sum", "t_n")]))
    people = employees.select("employee_id", "first_name", "last_name", "department_id", "job_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        scored = (batch.where((F.col("b_rows") > 0) & (F.col("t_rows") > 0))
                  .join(people, "employee_id")
                  .select("employee_id", "first_name", "last_name", "department_id", "job_id",
                          F.when(F.col("b_nonnull") > 0, F.col("b_sum")).alias("total_bonus"),
                          F.try_divide(F.col("t_sum"), F.col("t_n")).alias("avg_training_score"),
                          (F.col("p_sum") / F.col("b_rows")).alias("performance_score"))
                  .withColumn("composite_score", composite_score(weights=weights))
                  .select(*TOP_PERFORMER_COLUMNS, employee_bucket()))
        merge_rows(scored, target, ["employee_id"], "employee_bucket")

    writer = (sums.writeStream.foreachBatch(merge).outputMode("update")
              .option("checkpointLocation", checkpoint))
    return run_query(writer, available_now)


def bursts_of_days(days: Column, gap_days: int) -> Column:
    """Split a sorted list of dates wherever neighbours lie more than ``gap_days`` apart.

    Gives a list of (burst_start, burst_end, training_days).
    """
    starts = F.filter(F.sequence(F.lit(0), F.size(days) - 1), lambda i: (i == 0) | (
        F.datediff(F.get(days, i), F.get(days, i - 1)) > gap_days))
    after = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(days)))
    return F.transform(F.arrays_zip(starts.alias("first"), after.alias("after")), lambda b: F.struct(
        F.get(days, b["first"]).alias("burst_start"), F.get(days, b["after"] - 1).alias("burst_end"),
        (b["after"] - b["first"]).cast("long").alias("training_days")))


def maintain_training_bursts(spark: SparkSession, landing: str, target: str, checkpoint: str, gap_days: int = 30,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Each learner's bursts of training, updated after every micro-batch.

    A burst holds training days at most ``gap_days`` apart, whatever the
    status.  The state store keeps the distinct days of each learner, so a
    row counts however late it comes: it may lengthen a burst or join two.
    """
    refuse_lost_progress(spark, checkpoint, target)
    days = (open_feed(spark, landing, TRAINING_SCORES, max_files_per_trigger)
            .select("employee_id", iso_date("training_date").alias("day")).dropna()
            .groupBy("employee_id").agg(F.collect_set("day").alias("days")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        learners = batch.select("employee_id", F.array_sort("days").alias("days"))
        bursts = learners.select("employee_id", F.inline(bursts_of_days(F.col("days"), gap_days)), employee_bucket())
        merge_rows(bursts, target, ["employee_id"], "employee_bucket")

    writer = (days.writeStream.foreachBatch(merge).outputMode("update")
              .option("checkpointLocation", checkpoint))
    return run_query(writer, available_now)


def _awards_after(completions: DataFrame, awards: DataFrame, max_days: int) -> DataFrame:
    """Pairs of a completion and an award of the same employee 1 to ``max_days`` days later.

    Rows meet in periods of ``max_days`` days, so an account with very many rows is spread over tasks.
    The join always shuffles: packed files make large tables look small enough to broadcast.
    """
    def period(day: Column) -> Column:
        return F.floor(F.unix_date(day) / max_days)

    day, days_after = F.col("training_day"), F.datediff("bonus_date", "training_day")
    periods = F.array_distinct(F.array(period(F.date_add(day, 1)), period(F.date_add(day, max_days))))
    return (completions.withColumn("period", F.explode(periods)).hint("merge")
            .join(awards.withColumn("period", period(F.col("bonus_date"))), ["employee_id", "period"])
            .where(days_after.between(1, max_days))
            .select("employee_id", "course_name", "training_day", "bonus_date", "bonus_amount",
                    days_after.alias("days_after")))


def match_awards_after_training(spark: SparkSession, bonus_landing: str, training_landing: str, target: str,
                                checkpoint: str, max_days: int = 90, max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    """Append every award made 1 to ``max_days`` days after the employee completed a course.

    Either row may come first and however late.  Exact copies of a row count
    once.  No row is kept in stream state: awards and completions are stored
    as tables below ``checkpoint``, and each micro-batch matches its new rows
    with those of the other feed.  :func:`read_batches` reads the table.
    """
    refuse_lost_progress(spark, checkpoint, target)
    awards = (open_feed(spark, bonus_landing, BONUSES, max_files_per_trigger)
              .where("employee_id is not null and bonus_date is not null")
              .select(F.struct(*BONUS_COLUMNS).alias("award")))
    completions = (open_feed(spark, training_landing, TRAINING_SCORES, max_files_per_trigger)
                   .where(F.col("employee_id").isNotNull() & is_completed_exact("completion_status")
                          & iso_date("training_date").isNotNull())
                   .select(F.struct(*TRAINING_COLUMNS).alias("completion")))
    known_awards, known_completions = f"{checkpoint}/awards", f"{checkpoint}/completions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with kept_on_disk(batch) as batch:
            _append_new_rows(batch.where("award is not null").select("award.*"), batch_id, BONUS_COLUMNS,
                             (known_awards,), lambda rows: [rows])
            _append_new_rows(batch.where("completion is not null").select("completion.*"), batch_id, TRAINING_COLUMNS,
                             (known_completions,), lambda rows: [rows.withColumn("training_day", iso_date("training_date"))])
            trained, awarded_on = iso_date("completion.training_date"), F.col("award.bonus_date")
            days = batch.agg(*[F.unix_date(f(day)) for day in (trained, awarded_on) for f in (F.min, F.max)]).first()
        awarded, completed = (spark.read.parquet(path).where(F.col("batch_id") <= batch_id)
                              for path in (known_awards, known_completions))
        is_new = F.col("batch_id") == batch_id
        # Of the earlier rows, only those near the days of the new ones can match.
        first_trained, last_trained, first_award, last_award = (
            F.date_from_unix_date(F.lit(day).cast("int")) for day in days)
        awards_near = F.col("bonus_date").between(first_trained, F.date_add(last_trained, max_days))
        completions_near = F.col("training_day").between(F.date_sub(first_award, max_days), last_award)
        pairs = _awards_after(completed.where(is_new), awarded.where(awards_near), max_days).union(
            _awards_after(completed.where(~is_new & completions_near), awarded.where(is_new), max_days))
        pairs.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = (awards.unionByName(completions, allowMissingColumns=True).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return run_query(writer, available_now)
