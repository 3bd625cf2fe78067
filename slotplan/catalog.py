"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding ``offer_days.parquet``,
``offer_day_updates.parquet`` and ``incumbent_plan.parquet`` and returns a DataFrame. They are
thin compositions of the operators.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.operators import changes as ch
from slotplan.operators import checks as ck
from slotplan.operators import compare as cmp
from slotplan.operators import eligibility as el
from slotplan.operators import history as hi
from slotplan.operators import incumbent as inc
from slotplan.operators import levelling as lv
from slotplan.operators import metrics as mt
from slotplan.operators import optimal as opt
from slotplan.operators import profile as pf
from slotplan.operators import replan as rp
from slotplan.operators import visits as vi
from slotplan.operators.assign import random_day as _random_day
from slotplan.operators.assign import uniform_day as _uniform_day
from slotplan.operators.calendar import calendar_entries as _calendar_entries
from slotplan.operators.calendar import weekly_calendar as _weekly_calendar
from slotplan.operators.violations import schedule_violations as _schedule_violations
from slotplan.plans import jobs
from slotplan.plans import schedule as sc
from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK, split_report
from slotplan.sources.sinks import fresh_dir, stored
from slotplan.sources.tables import read_incumbent_plan, read_offer_days, read_updates, table_path

# Default moment for the as-of replay: midway through the change feed's span.
DEFAULT_AS_OF = "2026-11-16 00:00:00"
# The Monday whose first moment the drop describes.
FIRST_WEEK = date(2026, 11, 2)


def raw_offer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw eligibility lines, every column as text."""
    return read_offer_days(spark, table_path(tables_dir, "offer_days"))


def _elig(spark: SparkSession, tables_dir: str) -> DataFrame:
    return el.eligibility(raw_offer_days(spark, tables_dir))


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_updates(spark, table_path(tables_dir, "offer_day_updates"))


def _plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_incumbent_plan(spark, table_path(tables_dir, "incumbent_plan"))


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.merge_eligibility(_elig(spark, tables_dir), _updates(spark, tables_dir))


# --- validation ---------------------------------------------------------------------------------

def eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed eligibility rows of the drop."""
    return _elig(spark, tables_dir)


def valid_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible row's valid day ids and their count."""
    return el.valid_days(_elig(spark, tables_dir))


def offer_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines the schedule cannot use, with the first failing reason."""
    return el.quarantine(raw_offer_days(spark, tables_dir))


def offer_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts by validation outcome and kind of dirt."""
    return el.quality_summary(raw_offer_days(spark, tables_dir))


def duplicate_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer products listed more than once, and whether copies disagree."""
    return el.duplicate_offers(_elig(spark, tables_dir))


def unscheduled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose every line was rejected."""
    return el.unscheduled_customers(raw_offer_days(spark, tables_dir))


def pick_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines by the rule that will place them."""
    return el.pick_path_counts(raw_offer_days(spark, tables_dir))


# --- profile and picks --------------------------------------------------------------------------

def day_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, rows valid on each day and their total."""
    return pf.day_supply(_elig(spark, tables_dir))


def day_scarcity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, each day's one-minus-share of supply."""
    return pf.day_scarcity(pf.supply(_elig(spark, tables_dir)))


def day_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, normalised day weights."""
    return pf.day_weights(pf.supply(_elig(spark, tables_dir)))


def cumulative_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and open day, the roulette bounds."""
    return pf.cumulative_weights(pf.supply(_elig(spark, tables_dir)))


def random_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-weighted random day of every eligible row."""
    return _random_day(_elig(spark, tables_dir))


def uniform_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-chance day of every eligible row."""
    return _uniform_day(_elig(spark, tables_dir))


def roulette_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roulette day of rows valid on all their customer's open days."""
    return sc.roulette_days(_elig(spark, tables_dir))


def assign_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default day of every eligible row."""
    return sc.assign_days(_elig(spark, tables_dir))


def day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned rows per customer and day."""
    return mt.day_load(sc.assigned_lines(_elig(spark, tables_dir)))


def customer_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest-day load per customer."""
    return sc.fitness_of(_elig(spark, tables_dir))


# --- schedules and scores -----------------------------------------------------------------------

def offer_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule: every eligible row on one valid day, with its customer's fitness."""
    return sc.build_schedule(_elig(spark, tables_dir))


def overall_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fitness over customers of the schedule."""
    return mt.score(sc.fitness_of(_elig(spark, tables_dir)))


def uniform_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule by the equal-chance pick only."""
    return sc.build_schedule(_elig(spark, tables_dir), method="uniform")


def random_pick_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule by the end-weighted random pick only."""
    return sc.build_schedule(_elig(spark, tables_dir), method="random")


def optimal_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest reachable busiest-day load per customer."""
    return opt.optimal_fitness(_elig(spark, tables_dir))


def optimal_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A schedule reaching every customer's optimal fitness."""
    return opt.optimal_schedule(_elig(spark, tables_dir))


def optimal_schedule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, whether the optimal schedule is complete, valid and as light as possible."""
    e = _elig(spark, tables_dir)
    return ck.schedule_check(e, opt.optimal_schedule(e), opt.optimal_fitness(e))


def staff_levelled_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The optimal schedule that spreads the company's offers most evenly over the weekdays."""
    return lv.staff_levelled_schedule(_elig(spark, tables_dir))


def hot_customer_report(spark: SparkSession, tables_dir: str, max_lines: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Per customer, its lines and into how many parts joins split them."""
    return split_report(_elig(spark, tables_dir), max_lines)


def schedule_job_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the schedule job into a new folder and compare its tables with what they should hold."""
    path = table_path(tables_dir, "offer_days")
    return jobs.check_outputs(spark, path, jobs.run_schedule(spark, path, fresh_dir(spark, "schedule-job")))


def fewest_visits_schedule(spark: SparkSession, tables_dir: str, max_load: int = 3) -> DataFrame:
    """The schedule that visits every customer on as few weekdays as possible."""
    return vi.fewest_visits_schedule(_elig(spark, tables_dir), max_load)


def fitness_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, heuristic fitness above the optimum."""
    e = _elig(spark, tables_dir)
    return cmp.fitness_gap(sc.fitness_of(e), opt.optimal_fitness(e))


def fitness_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per fitness value."""
    return mt.fitness_distribution(sc.fitness_of(_elig(spark, tables_dir)))


def approx_fitness_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fitness."""
    return mt.approx_fitness_percentiles(sc.fitness_of(_elig(spark, tables_dir)))


def fitness_by_offer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean heuristic and optimal fitness by customer product count."""
    e = _elig(spark, tables_dir)
    offers = pf.supply(e).select("customer_id", F.col("n_lines").alias("n_offers"))
    return cmp.fitness_by_offer_count(offers, sc.fitness_of(e), opt.optimal_fitness(e))


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule's rows without fitness, for reports that only use days."""
    return sc.schedule_days(_elig(spark, tables_dir))


def weekday_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and customer visits per weekday."""
    return mt.weekday_workload(_days(spark, tables_dir))


def approx_weekday_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate customer visits per weekday."""
    return mt.approx_weekday_visits(_days(spark, tables_dir))


def product_day_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and customers per product and weekday."""
    return mt.product_day_mix(_days(spark, tables_dir))


def top_fitness_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the heaviest busiest day."""
    return mt.top_fitness_customers(mt.assigned_fitness(sc.assigned_lines(_elig(spark, tables_dir))))


def weekly_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with each weekday's products."""
    # Fitness is the largest day count, computed in the calendar's own aggregation.
    return _weekly_calendar(_days(spark, tables_dir))


def calendar_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly calendar as one row per entry, for accounts of any size."""
    return _calendar_entries(offer_schedule(spark, tables_dir))


def schedule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the built schedule."""
    e = _elig(spark, tables_dir)
    return _schedule_violations(e, sc.schedule_days(e))


def method_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, total fitness and score of each assignment method."""
    e = _elig(spark, tables_dir)
    return cmp.method_comparison(e, opt.optimal_fitness(e))


def seed_sweep(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Overall score of the default assignment under ``n`` seed pairs."""
    return cmp.seed_sweep(_elig(spark, tables_dir), n)


# --- incumbent plan -----------------------------------------------------------------------------

def incumbent_plan_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing plan rows with a recognised day, day names made canonical."""
    return inc.clean_plan(_plan(spark, tables_dir))


def incumbent_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest-day load per customer of the existing plan."""
    return inc.incumbent_fitness(_plan(spark, tables_dir))


def incumbent_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean busiest-day load of the existing plan."""
    return inc.incumbent_score(_plan(spark, tables_dir))


def incumbent_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the existing plan against current eligibility."""
    return inc.incumbent_violations(_plan(spark, tables_dir), _elig(spark, tables_dir))


def incumbent_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer of the existing plan with each weekday's products."""
    return inc.incumbent_calendar(_plan(spark, tables_dir))


def plan_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing plan brought up to date, moving only offers whose planned day is no longer valid."""
    return rp.repair_plan(_merged(spark, tables_dir), inc.clean_plan(_plan(spark, tables_dir)))


def least_change_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule with the lightest busiest days that keeps most offers on their planned day."""
    return rp.least_change_schedule(_merged(spark, tables_dir), inc.clean_plan(_plan(spark, tables_dir)))


def score_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule's score against the existing plan's, with a grade band."""
    return mt.score_band(sc.fitness_of(_elig(spark, tables_dir)), inc.incumbent_fitness(_plan(spark, tables_dir)))


def customer_fitness_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the schedule's fitness beside the existing plan's."""
    return cmp.fitness_comparison(
        sc.fitness_of(_elig(spark, tables_dir)), inc.incumbent_fitness(_plan(spark, tables_dir))
    )


def plan_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer products whose days differ between the schedule and the existing plan."""
    return cmp.plan_diff(_days(spark, tables_dir), _plan(spark, tables_dir))


# --- change feed --------------------------------------------------------------------------------

def latest_change_per_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last change of every customer product."""
    return ch.latest_changes(_updates(spark, tables_dir))


def out_of_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that arrived after a newer change of the same customer product."""
    return ch.out_of_order_updates(_updates(spark, tables_dir))


def eligibility_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligibility after applying the whole change feed."""
    return _merged(spark, tables_dir)


def eligibility_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Eligibility as it stood at ``as_of`` (UTC)."""
    return ch.merge_eligibility(_elig(spark, tables_dir), _updates(spark, tables_dir), as_of=as_of)


def eligibility_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligibility rows with the period in which they held."""
    return hi.eligibility_history(_elig(spark, tables_dir), _updates(spark, tables_dir))


def daily_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule's overall score at the end of each date with changes."""
    return hi.daily_score(_elig(spark, tables_dir), _updates(spark, tables_dir))


def one_offer_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The optimal schedule of current eligibility with each customer's product once, however it is spelt."""
    return vi.one_offer_schedule(_elig(spark, tables_dir), _updates(spark, tables_dir))


def weekly_visit_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every week's dated visit plan, from what was known on its Monday morning."""
    out = fresh_dir(spark, "week-plans")
    return jobs.run_week_plans(spark, _elig(spark, tables_dir), _updates(spark, tables_dir), out, FIRST_WEEK)


def spoiled_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned offers that were no longer allowed on the day of the visit."""
    return vi.spoiled_visits(weekly_visit_plans(spark, tables_dir), _updates(spark, tables_dir))


def changed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose eligibility the feed altered."""
    return ch.changed_customers(_elig(spark, tables_dir), _updates(spark, tables_dir))


def eligibility_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer products that gained, lost or changed valid days."""
    return ch.eligibility_diff(_elig(spark, tables_dir), _updates(spark, tables_dir))


def schedule_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule after the feed: everyone is scheduled from the drop, then changed customers again."""
    out = fresh_dir(spark, "schedule-after-updates")
    paths = jobs.run_updates(spark, table_path(tables_dir, "offer_days"), _updates(spark, tables_dir), out)
    return jobs.read_schedule(spark, paths["schedule"])


def fitness_change_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per changed customer, fitness before and after the feed."""
    u = _updates(spark, tables_dir)
    e = stored(ch.with_feed_marked(_elig(spark, tables_dir), u), "marked-lines")
    changed = ch.changed_customers(e, u).select("customer_id").distinct()  # spares the row counts
    before = sc.fitness_of(e).select("customer_id", F.col("fitness").alias("fitness_before"))
    after = sc.fitness_of(ch.merge_eligibility(e, u)).select("customer_id", F.col("fitness").alias("fitness_after"))
    j = changed.join(before, "customer_id", "left").join(after, "customer_id", "left")
    return j.select(
        "customer_id",
        "fitness_before",
        "fitness_after",
        (F.col("fitness_after") - F.col("fitness_before")).cast("int").alias("change"),
    )
