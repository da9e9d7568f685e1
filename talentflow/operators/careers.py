"""How long people stay, which careers they follow and which courses they combine."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.dates import as_of_column
from talentflow.functions.text import cleaned, is_completed_exact
from talentflow.operators.history import ASSIGNMENTS_SQL, assignment_periods
from talentflow.operators.joins import bounded_broadcast
from talentflow.sources.workspace import checkpoint_root

ROLE = r"^[^_]+_([^_]+)_[^_]+$"

# Check SQL: survival after each number of days at which someone left (as_of = run date).
TENURE_SURVIVAL_BY_JOB_SQL = f"""
WITH a AS ({ASSIGNMENTS_SQL}),
p AS (SELECT employee_id, MIN(start_day) AS started, COUNT(*) = COUNT(end_day) AND MAX(end_day) <= current_date AS has_left,
             MAX(end_day) AS last_end, arg_min({{'job': job_id}}, (start_day, assignment_id))
                 FILTER (WHERE start_day IS NOT NULL).job AS job_id
      FROM a GROUP BY employee_id HAVING MIN(start_day) IS NOT NULL),
d AS (SELECT job_id, CAST(datediff('day', started, CASE WHEN has_left THEN last_end ELSE current_date END) AS INTEGER) AS days,
             has_left FROM p),
n AS (SELECT job_id, days, COUNT(*) AS people, COUNT(*) FILTER (WHERE has_left) AS leavers
      FROM d WHERE days >= 0 GROUP BY job_id, days),
r AS (SELECT job_id, days, CAST(SUM(people) OVER (PARTITION BY job_id ORDER BY days DESC) AS BIGINT) AS at_risk, leavers FROM n)
SELECT job_id, days, at_risk, leavers,
       PRODUCT(1 - leavers / at_risk) OVER (PARTITION BY job_id ORDER BY days) AS survival
FROM r WHERE leavers > 0
"""


def tenure_survival_by_job(history: DataFrame, as_of=None) -> DataFrame:
    """Kaplan-Meier curves of the time people stay, by the job of their first assignment.

    People still employed on ``as_of`` count as present for as long as they
    have been seen, instead of as leavers.  One row per job and number of
    days after which someone left: those who stayed at least that long, those
    who left then, and the estimated share that stays longer.
    """
    as_of = as_of_column(as_of)
    first = F.min(F.when(F.col("start_day").isNotNull(), F.struct("start_day", "assignment_id", "job_id")))
    people = assignment_periods(history).groupBy("employee_id").agg(
        first.alias("first"), F.max("end_day").alias("last_end"), F.count_if(F.col("end_day").isNull()).alias("open"))
    left = F.coalesce((F.col("open") == 0) & (F.col("last_end") <= as_of), F.lit(False))
    stays = people.where("first is not null").select(
        "first.job_id", left.alias("left"),
        F.datediff(F.when(left, F.col("last_end")).otherwise(as_of), "first.start_day").alias("days"))
    # From here on there is one row per job and length of stay, however many people there are.
    days = stays.where("days >= 0").groupBy("job_id", "days").agg(
        F.count("*").alias("people"), F.count_if("left").alias("leavers"))
    longest_first = Window.partitionBy("job_id").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("job_id").orderBy("days")
    return (days.withColumn("at_risk", F.sum("people").over(longest_first)).where("leavers > 0")
            .select("job_id", "days", "at_risk", "leavers",
                    F.product(1 - F.col("leavers") / F.col("at_risk")).over(shortest_first).alias("survival")))


def career_paths(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Sequences of two or more roles that at least ``min_share`` of all careers contain in this order.

    The role is the middle part of a job id (``FAMILY_ROLE_LEVEL``).  A
    career lists a person's roles by start date; a role held again without
    another in between counts once.
    """
    held = assignment_periods(history).select("employee_id", "start_day", "assignment_id",
                                              F.regexp_extract("job_id", ROLE, 1).alias("role"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("start_day", "assignment_id", "role"))),
                           lambda row: row["role"])
    careers = (held.where("start_day is not null and role <> ''").groupBy("employee_id").agg(in_order.alias("roles"))
               .select(F.filter("roles", lambda role, i: (i == 0) | (role != F.get("roles", i - 1))).alias("roles")))
    checkpoint_root(history.sparkSession)
    careers = careers.select(F.transform("roles", lambda role: F.array(role)).alias("sequence")).checkpoint()
    number, longest = careers.agg(F.count("*"), F.max(F.size("sequence"))).first()
    # The share is checked again below, on whole numbers.
    spans = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=max(longest or 1, 1))
    return (spans.findFrequentSequentialPatterns(careers)
            .where((F.size("sequence") > 1) & (F.col("freq") >= F.lit(min_share * number * (1 - 1e-12))))
            .select(F.array_join(F.flatten("sequence"), ">").alias("path"), F.col("freq").alias("employees"),
                    (F.col("freq") / F.lit(number)).alias("share")))


def _common_sets(learners: DataFrame, least: float) -> DataFrame:
    """(courses, learners) of every set of courses that at least ``least`` learners have completed, single ones included.

    Pairs are counted directly.  A larger set can only be common if all its
    pairs are, so the search for those leaves out what a learner has not
    completed together with two others in common pairs.
    """
    courses = (learners.select(F.explode("items").alias("a")).groupBy("a").agg(F.count("*").alias("learners"))
               .where(F.col("learners") >= least).checkpoint())
    # Few are: at most the courses per learner, divided by the share asked for.  The same holds for pairs.
    known = bounded_broadcast(courses.select("a"))
    together = (learners.select("employee_id", "items", F.explode("items").alias("a")).join(known, "a")
                .select("employee_id", "a", F.explode("items").alias("b")).where("a < b")
                .join(known.withColumnRenamed("a", "b"), "b"))
    pairs = (together.groupBy("a", "b").agg(F.count("*").alias("learners"))
             .where(F.col("learners") >= least).checkpoint())
    found = (courses.select(F.array("a").alias("courses"), "learners")
             .union(pairs.select(F.array("a", "b"), "learners")))
    linked = (together.join(bounded_broadcast(pairs.select("a", "b")), ["a", "b"])
              .select("employee_id", F.explode(F.array("a", "b")).alias("course"))
              .groupBy("employee_id", "course").count().where("count > 1"))
    rest = (linked.groupBy("employee_id").agg(F.collect_list("course").alias("items"))
            .where(F.size("items") > 2).select("items").checkpoint())
    number = rest.count()
    if number == 0 or number < least:
        return found
    model = FPGrowth(minSupport=least / number * (1 - 1e-9)).fit(rest)
    return found.union(model.freqItemsets.where((F.size("items") > 2) & (F.col("freq") >= least))
                       .select(F.sort_array("items"), "freq")).checkpoint()


def course_bundles(training: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Rules from courses to a further one, for all sets that ``min_share`` of the learners have completed.

    ``confidence`` is the share of those with the given courses who have also
    completed the next one, ``lift`` that share relative to all learners.
    """
    done = training.where(is_completed_exact("completion_status") & F.col("employee_id").isNotNull()
                          & F.col("course_name").isNotNull())
    checkpoint_root(training.sparkSession)
    learners = done.groupBy("employee_id").agg(F.collect_set(cleaned("course_name")).alias("items")).checkpoint()
    number = learners.count()
    sets = _common_sets(learners, min_share * number * (1 - 1e-12))
    bundles = (sets.where(F.size("courses") > 1).withColumn("next_course", F.explode("courses"))
               .withColumn("given", F.array_remove("courses", F.col("next_course"))))
    given = sets.select(F.col("courses").alias("given"), F.col("learners").alias("had_given"))
    single = sets.where(F.size("courses") == 1).select(F.col("courses")[0].alias("next_course"),
                                                       F.col("learners").alias("had_next"))
    confidence = F.col("learners") / F.col("had_given")
    return (bundles.join(given, "given").join(single, "next_course")
            .select(F.array_join("given", " + ").alias("given_courses"), "next_course", "learners",
                    confidence.alias("confidence"), (confidence / (F.col("had_next") / F.lit(number))).alias("lift")))
