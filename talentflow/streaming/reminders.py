"""Reminders for a yearly course, issued from the streamed training feed.

The state store holds one small record per employee: the latest completion
and the day it runs out.  A timer on that day issues the reminder, so it also
comes for employees of whom nothing is heard any more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from talentflow.functions.dates import iso_date
from talentflow.functions.sqltext import iso_date_sql
from talentflow.functions.text import cleaned
from talentflow.sources.schemas import TRAINING_SCORES
from talentflow.streaming.ingest import open_feed, refuse_lost_progress, run_query

COURSE = "Annual Code of Conduct Refresher"
VALID_DAYS = 365
DAY_MS = 86_400_000
EPOCH = dt.date(1970, 1, 1)

# Check SQL: completions that nothing newer had replaced on the day they ran out.
COMPLIANCE_REMINDERS_SQL = rf"""
WITH c AS (SELECT employee_id, {iso_date_sql('training_date')} AS day,
                  MIN(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS known
           FROM training_scores
           WHERE lower(regexp_replace(course_name, '^\s+|\s+$', '', 'g')) = lower('{COURSE}')
             AND lower(regexp_replace(completion_status, '^\s+|\s+$', '', 'g')) = 'completed'
             AND employee_id IS NOT NULL AND {iso_date_sql('training_date')} IS NOT NULL
             AND ingested_at IS NOT NULL
           GROUP BY ALL)
SELECT employee_id, day + {VALID_DAYS} AS deadline, day AS last_completed FROM c
WHERE known <= day + {VALID_DAYS}
  AND day + {VALID_DAYS} < (SELECT CAST(MAX(ingested_at) AT TIME ZONE 'UTC' AS DATE) FROM training_scores)
  AND NOT EXISTS (SELECT 1 FROM c n WHERE n.employee_id = c.employee_id AND n.day > c.day
                                      AND n.known <= c.day + {VALID_DAYS})
"""


def missed_deadlines(latest: int | None, due: int | None, completed: dict[int, int],
                     valid_days: int = VALID_DAYS) -> tuple[int | None, int | None, list[int]]:
    """Go through newly ``completed`` courses in the order in which they became known.

    ``completed`` maps the day on which completions became known to the latest
    of their dates; ``latest`` is the latest date before, and ``due`` the day it
    runs out, null if that day is past.  All days are numbers.  Returns both
    as they are afterwards, and the completion dates that ran out meanwhile.
    """
    missed = []
    for known in sorted(completed):
        if due is not None and due < known:
            missed.append(latest)
            due = None
        if latest is None or completed[known] > latest:
            latest = completed[known]
            due = latest + valid_days if latest + valid_days >= known else None
    return latest, due, missed


def issue_compliance_reminders(spark: SparkSession, landing: str, target: str, checkpoint: str, course: str = COURSE,
                               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append (employee_id, deadline, last_completed) for everyone who lets a year pass without ``course``.

    A completion counts from the (UTC) day on which its row was loaded.  A
    reminder is issued once the feed has reached a later day than the deadline:
    until then a row may still arrive that makes it needless.  Rows must
    arrive in load order; rows of one load day may be split over batches.  The
    file sink commits each batch once, so a restart repeats no reminder.
    """
    refuse_lost_progress(spark, checkpoint, target)
    load_day = F.floor(F.unix_micros("ingested_at") / F.lit(DAY_MS * 1000)).cast("int")
    wanted = ((cleaned("course_name") == course.strip().lower()) & (cleaned("completion_status") == "completed")
              & F.col("employee_id").isNotNull() & F.col("day").isNotNull())
    # The feed's progress shows in all rows, so none may be filtered out before the watermark.  Spark moves
    # every condition below it that doesn't read the load time; comparing with it keeps this one in place.
    completions = (open_feed(spark, landing, TRAINING_SCORES, max_files_per_trigger)
                   .withColumn("known", load_day).withColumn("day", F.unix_date(iso_date("training_date")))
                   .withColumn("loaded_on", F.timestamp_seconds(F.col("known") * F.lit(DAY_MS // 1000)))
                   .withWatermark("loaded_on", "1 day")
                   .where(F.when(wanted, F.col("loaded_on")) == F.col("loaded_on"))
                   .select("employee_id", "day", "known", "loaded_on"))

    def remind(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        latest, due = state.get if state.exists else (None, None)
        if state.hasTimedOut:
            due, missed = None, [latest]
        else:
            completed: dict[int, int] = {}
            for batch in rows:
                for known, day in batch.groupby("known")["day"].max().items():
                    completed[int(known)] = max(int(day), completed.get(int(known), int(day)))
            latest, due, missed = missed_deadlines(latest, due, completed)
        state.update((latest, due))
        if due is not None:
            state.setTimeoutTimestamp(due * DAY_MS - 1)  # passed once all rows of the day itself are in
        if missed:
            yield pd.DataFrame({"employee_id": key[0],
                                "deadline": [EPOCH + dt.timedelta(day + VALID_DAYS) for day in missed],
                                "last_completed": [EPOCH + dt.timedelta(day) for day in missed]})

    reminders = completions.groupBy("employee_id").applyInPandasWithState(
        remind, "employee_id long, deadline date, last_completed date", "latest int, due int", "append",
        GroupStateTimeout.EventTimeTimeout)
    writer = (reminders.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_query(writer, available_now)
