"""Each analysis bound to the warehouse tables under a root folder.

Every function takes ``(spark, root)`` plus optional parameters and returns
a lazy DataFrame over the whole tables.  ``as_of`` defaults to the run date.
Functions that must persist a table (quarantine splits, deduplicated
feeds) write under a fresh folder in the shared checkpoint location unless
given explicit paths (which must not hold a table yet), and return the
written tables read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentflow.operators import bonuses as bon
from talentflow.operators import careers
from talentflow.operators import compensation as comp
from talentflow.operators import hierarchy as org
from talentflow.operators import history as hist
from talentflow.operators import loading
from talentflow.operators import performance as perf
from talentflow.operators import privacy
from talentflow.operators import quality as qc
from talentflow.operators import reports as rep
from talentflow.operators import restatement
from talentflow.operators import retention as ret
from talentflow.operators import sketches, timeline
from talentflow.operators import training as trn
from talentflow.sources.catalog import replace_table
from talentflow.sources.tables import Warehouse
from talentflow.sources.workspace import scratch_path


# --- the five core analyses -------------------------------------------------

def compensation_analysis(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return comp.compensation_analysis(w.employees, w.departments, w.jobs, w.locations,
                                      w.countries, w.regions)


def top_performers(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return perf.top_performers(w.employees, w.bonuses, w.training_scores)


def job_switches(spark: SparkSession, root: str, skew_safe: bool = False) -> DataFrame:
    return hist.job_switches(Warehouse(spark, root).job_history, skew_safe=skew_safe)


def retention_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = Warehouse(spark, root)
    return ret.retention_metrics(w.employees, w.bonuses, w.training_scores,
                                 history=w.job_history, as_of=as_of)


def overlapping_jobs(spark: SparkSession, root: str, as_of=None,
                     skew_safe: bool = False) -> DataFrame:
    return hist.overlapping_jobs(Warehouse(spark, root).job_history, as_of=as_of,
                                 skew_safe=skew_safe)


# --- data quality -----------------------------------------------------------

def reference_validation(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return qc.reference_validation(w.bonuses, w.training_scores, w.employees, w.departments, w.jobs)


def bonus_quarantine(spark: SparkSession, root: str, accepted_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    w = Warehouse(spark, root)
    accepted_path = accepted_path or scratch_path(spark, "bonuses_accepted")
    quarantine_path = quarantine_path or scratch_path(spark, "bonuses_quarantine")
    qc.write_split(qc.bonus_quarantine(w.bonuses, w.employees), accepted_path, quarantine_path)
    return qc.read_split(spark, accepted_path, quarantine_path, qc.BONUS_COLUMNS + ["reason"])


def training_quarantine(spark: SparkSession, root: str, accepted_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    w = Warehouse(spark, root)
    accepted_path = accepted_path or scratch_path(spark, "training_accepted")
    quarantine_path = quarantine_path or scratch_path(spark, "training_quarantine")
    qc.write_split(qc.training_quarantine(w.training_scores, w.employees), accepted_path,
                   quarantine_path)
    return qc.read_split(spark, accepted_path, quarantine_path,
                         qc.TRAINING_COLUMNS + ["training_day", "reason"])


def employee_record_checks(spark: SparkSession, root: str) -> DataFrame:
    return qc.employee_record_checks(Warehouse(spark, root).employees)


def job_history_checks(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return qc.job_history_checks(w.job_history, w.jobs)


def date_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return qc.date_parse_audit(w.employees, w.training_scores, w.job_history)


def dedup_bonuses(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "bonuses_dedup")
    qc.dedup_bonuses(Warehouse(spark, root).bonuses).write.parquet(path)
    return spark.read.parquet(path)


def dedup_training(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "training_dedup")
    qc.dedup_training(Warehouse(spark, root).training_scores).write.parquet(path)
    return spark.read.parquet(path)


# --- compensation -----------------------------------------------------------

def top_earners_per_department(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return comp.top_earners_per_department(Warehouse(spark, root).employees, k=k)


def department_pay_stats(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return comp.department_pay_stats(w.employees, w.departments)


def salary_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return comp.salary_quantiles_approx(Warehouse(spark, root).employees)


def compa_ratio(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return comp.compa_ratio(w.employees, w.jobs)


def salary_outliers(spark: SparkSession, root: str) -> DataFrame:
    return comp.salary_outliers(Warehouse(spark, root).employees)


def commission_by_region(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return comp.commission_by_region(w.employees, w.departments, w.locations, w.countries, w.regions)


def pay_rollup_by_geography(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return comp.pay_rollup_by_geography(w.employees, w.departments, w.locations, w.countries,
                                        w.regions)


# --- bonuses ----------------------------------------------------------------

def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return bon.rating_distribution(Warehouse(spark, root).bonuses)


def bonus_by_year(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return bon.bonus_by_year(w.bonuses, w.employees)


def bonus_running_total(spark: SparkSession, root: str) -> DataFrame:
    return bon.bonus_running_total(Warehouse(spark, root).bonuses)


def rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return bon.rating_trend(Warehouse(spark, root).bonuses)


def bonus_to_salary(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return bon.bonus_to_salary(w.bonuses, w.employees)


def late_bonus_rows(spark: SparkSession, root: str) -> DataFrame:
    return bon.late_bonus_rows(Warehouse(spark, root).bonuses)


def bonus_audit_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return bon.bonus_audit_sample(Warehouse(spark, root).bonuses, seed=seed)


def suspected_double_payments(spark: SparkSession, root: str, max_days: int = 30) -> DataFrame:
    return bon.suspected_double_payments(Warehouse(spark, root).bonuses, max_days)


def bonus_by_job_held(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return bon.bonus_by_job_held(w.bonuses, w.job_history)


def pay_equity_by_job(spark: SparkSession, root: str) -> DataFrame:
    return comp.pay_equity_by_job(Warehouse(spark, root).employees)


# --- training ---------------------------------------------------------------

def course_stats(spark: SparkSession, root: str) -> DataFrame:
    return trn.course_stats(Warehouse(spark, root).training_scores)


def rating_around_training(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return trn.rating_around_training(w.training_scores, w.bonuses)


def course_recommendations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    w = Warehouse(spark, root)
    return trn.course_recommendations(w.employees, w.training_scores, k)


def department_training(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return trn.department_training(w.training_scores, w.employees)


def latest_attempt(spark: SparkSession, root: str) -> DataFrame:
    return trn.latest_attempt(Warehouse(spark, root).training_scores)


def training_gap(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = Warehouse(spark, root)
    return trn.training_gap(w.training_scores, w.employees, as_of=as_of)


def distinct_learners_approx(spark: SparkSession, root: str) -> DataFrame:
    return trn.distinct_learners_approx(Warehouse(spark, root).training_scores)


def monthly_training_activity(spark: SparkSession, root: str) -> DataFrame:
    return trn.monthly_training_activity(Warehouse(spark, root).training_scores)


def top_courses_approx(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return trn.top_courses(Warehouse(spark, root).training_scores, k=k)


def conduct_course_compliance(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return trn.conduct_course_compliance(w.training_scores, w.employees)


# --- assignment history -----------------------------------------------------

def assignment_durations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.assignment_durations(Warehouse(spark, root).job_history, as_of=as_of)


def transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return hist.transition_matrix(Warehouse(spark, root).job_history)


def overlaps_any_earlier(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.overlaps_any_earlier(Warehouse(spark, root).job_history, as_of=as_of)


def headcount_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.headcount_by_month(Warehouse(spark, root).job_history, as_of=as_of)


def assignment_gaps(spark: SparkSession, root: str) -> DataFrame:
    return hist.assignment_gaps(Warehouse(spark, root).job_history)


def job_spells(spark: SparkSession, root: str, skew_safe: bool = False) -> DataFrame:
    return hist.job_spells(Warehouse(spark, root).job_history, skew_safe=skew_safe)


def leavers_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.leavers_by_month(Warehouse(spark, root).job_history, as_of=as_of)


def current_assignment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.current_assignment(Warehouse(spark, root).job_history, as_of=as_of)


# --- organisation -----------------------------------------------------------

def hires_by_year(spark: SparkSession, root: str) -> DataFrame:
    return org.hires_by_year(Warehouse(spark, root).employees)


def manager_span(spark: SparkSession, root: str) -> DataFrame:
    return org.manager_span(Warehouse(spark, root).employees)


def manager_pay_inversion(spark: SparkSession, root: str) -> DataFrame:
    return org.manager_pay_inversion(Warehouse(spark, root).employees)


def reporting_levels(spark: SparkSession, root: str) -> DataFrame:
    return org.reporting_levels(Warehouse(spark, root).employees)


def subtree_headcount(spark: SparkSession, root: str) -> DataFrame:
    return org.subtree_headcount(Warehouse(spark, root).employees)


def reporting_cycles(spark: SparkSession, root: str) -> DataFrame:
    return org.reporting_cycles(Warehouse(spark, root).employees)


# --- combined reports -------------------------------------------------------

def top_performers_per_department(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return rep.top_performers_per_department(top_performers(spark, root), k=k)


def composite_deciles(spark: SparkSession, root: str) -> DataFrame:
    return rep.composite_deciles(top_performers(spark, root))


def pay_performance_correlation(spark: SparkSession, root: str) -> DataFrame:
    return rep.pay_performance_correlation(Warehouse(spark, root).employees, top_performers(spark, root))


def flight_risk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = Warehouse(spark, root)
    performers, switches = rep.shared_parts(w.employees, w.bonuses, w.training_scores,
                                             w.job_history)
    retention = ret.retention_metrics(w.employees, w.bonuses, w.training_scores, switches=switches,
                                      as_of=as_of, performers=performers)
    return rep.flight_risk(retention, performers)


def department_scorecard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = Warehouse(spark, root)
    return rep.department_scorecard(w.employees, w.bonuses, w.training_scores, w.job_history,
                                    as_of=as_of)


def employee_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = Warehouse(spark, root)
    return rep.employee_profile(w.employees, w.departments, w.jobs, w.locations, w.countries,
                                w.regions, w.bonuses, w.training_scores, w.job_history, as_of=as_of)


# --- models -----------------------------------------------------------------

def salary_model(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    from talentflow.operators import models
    scores, _ = models.salary_model(Warehouse(spark, root).employees, as_of=as_of)
    return scores


def attrition_model(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    from talentflow.operators import models
    w = Warehouse(spark, root)
    scores, _, _ = models.attrition_model(w.employees, w.bonuses, w.training_scores,
                                          w.job_history, as_of=as_of)
    return scores


def employee_segments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    from talentflow.operators import models
    w = Warehouse(spark, root)
    segments, _ = models.employee_segments(w.employees, w.bonuses, w.training_scores,
                                           w.job_history, as_of=as_of)
    return segments


def personal_data_erasure(spark: SparkSession, root: str, employees_path: str | None = None,
                          history_path: str | None = None, as_of=None,
                          keep_days: int = privacy.KEEP_DAYS) -> DataFrame:
    """Write both tables without the details of people who left long ago; returns the new master."""
    w = Warehouse(spark, root)
    employees, history = privacy.erase_personal_data(w.employees, w.job_history, as_of, keep_days)
    employees_path = employees_path or scratch_path(spark, "employees_erased")
    employees.write.parquet(employees_path)
    history.write.parquet(history_path or scratch_path(spark, "job_history_erased"))
    return spark.read.parquet(employees_path)


def team_scores_by_manager(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = Warehouse(spark, root)
    return rep.team_scores_by_manager(w.employees, w.bonuses, w.training_scores, w.job_history,
                                      as_of=as_of)


def hire_cohort_survival(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = Warehouse(spark, root)
    return hist.hire_cohort_survival(w.employees, w.job_history, as_of=as_of)


def level_progression(spark: SparkSession, root: str) -> DataFrame:
    return hist.level_progression(Warehouse(spark, root).job_history)


def internal_mobility_by_department(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = Warehouse(spark, root)
    return hist.internal_mobility_by_department(w.employees, w.job_history, as_of=as_of)


def warehouse_load(spark: SparkSession, root: str, **target) -> DataFrame:
    """Load the employee master, both feeds and the history into checked catalog tables."""
    w = Warehouse(spark, root)
    return loading.load_warehouse(w.employees, w.departments, w.jobs, w.bonuses, w.training_scores, w.job_history,
                                  **target)


def tenure_survival_by_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return careers.tenure_survival_by_job(Warehouse(spark, root).job_history, as_of=as_of)


def career_paths(spark: SparkSession, root: str, min_share: float = 0.005) -> DataFrame:
    return careers.career_paths(Warehouse(spark, root).job_history, min_share)


def course_bundles(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    return careers.course_bundles(Warehouse(spark, root).training_scores, min_share)


def learners_in_any_period(spark: SparkSession, root: str, months: int = 12,
                           summaries_path: str | None = None) -> DataFrame:
    """Write the monthly summaries once and estimate distinct learners from them alone."""
    path = summaries_path or scratch_path(spark, "learner_summaries")
    sketches.monthly_learner_sketches(Warehouse(spark, root).training_scores).write.parquet(path)
    return sketches.rolling_learners(spark.read.parquet(path), months)


def assignment_timeline(spark: SparkSession, root: str, table: str = "assignment_timeline",
                        path: str | None = None) -> DataFrame:
    """Replace the contents of the catalog table ``table`` with the timeline and return it."""
    rows = timeline.assignment_timeline(Warehouse(spark, root).job_history)
    replace_table(rows, table, path or scratch_path(spark, "assignment_timeline"))
    return spark.table(table)


def anonymous_pay_extract(spark: SparkSession, root: str, k: int = privacy.MIN_GROUP,
                          table: str = "anonymous_pay_extract", path: str | None = None) -> DataFrame:
    """Replace the contents of the catalog table ``table`` with the extract and return it."""
    w = Warehouse(spark, root)
    rows = privacy.anonymous_pay(w.employees, w.departments, w.locations, w.countries, w.regions, k)
    replace_table(rows, table, path or scratch_path(spark, "anonymous_pay"))
    return spark.table(table)


def top_performers_restatement(spark: SparkSession, root: str, period_end: str = restatement.PERIOD_END,
                               published_on: str = restatement.PUBLISHED_ON) -> DataFrame:
    w = Warehouse(spark, root)
    return restatement.restated_top_performers(w.employees, w.bonuses, w.training_scores, period_end, published_on)
