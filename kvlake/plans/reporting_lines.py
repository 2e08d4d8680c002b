"""How many people report to each manager, directly and through all levels.

Everyone has at most one manager, so nobody's list of reports has to be built.
Totals over the reports up to 2, 4, 8 and so on levels below each person are
added up, each from the one before: a hierarchy of any depth takes about the
logarithm of its depth in joins, and tables never get longer than the staff.
People who manage each other in a circle are found on the way and their totals
taken from the whole circle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.operators.prefix import prefix_before
from kvlake.plans import keyed_jobs as kj
from kvlake.plans.copies import stored
from kvlake.plans.landing import STAFF
from kvlake.plans.staff_master import MASTER_CTES, cleaned, typed
from kvlake.session import new_work_dir

TOTALS = ["people", "paid", "total"]
CIRCLE_BLOCK = 100_000


def _kept(df: DataFrame) -> DataFrame:
    return stored(df, new_work_dir(df.sparkSession, "reporting_lines"))


def _added(rows: DataFrame, below: DataFrame) -> list:
    """Totals and levels of ``rows`` together with those of ``below``, a left join's other side."""
    sums = [(rows[c] + F.coalesce(below[c], F.lit(0))).cast(rows.schema[c].dataType).alias(c) for c in TOTALS]
    return [*sums, F.greatest(rows["levels"], below["levels"]).alias("levels")]


def _below(rows: DataFrame, above: str, steps: int) -> DataFrame:
    """Totals of ``rows`` for the person that each names in ``above``, who is ``steps`` levels up."""
    rows = rows.where(F.col(above).isNotNull())
    sums = [F.sum(c).alias(c) for c in TOTALS]
    return rows.groupBy(F.col(above).alias("person")).agg(*sums, (F.max("levels") + steps).alias("levels"))


def _places(ring: DataFrame) -> DataFrame:
    """For everyone in a circle, its smallest member as ``first`` and the ``steps`` up to them."""
    start = F.struct(F.col("person").alias("first"), F.lit(0).cast("long").alias("steps"))
    found, reach = ring.select("person", F.col("manager").alias("above"), start.alias("low")), 1
    while True:
        ahead = found.select(F.col("person").alias("above"), F.col("above").alias("next"), F.col("low").alias("far"))
        far = F.struct(F.col("far.first").alias("first"), (F.col("far.steps") + reach).alias("steps"))
        found = found.join(ahead, "above").select("person", F.col("next").alias("above"), F.col("low").alias("old"), F.least("low", far).alias("low"))
        found, reach = _kept(found), 2 * reach
        if found.where("old != low").isEmpty():
            return found.select("person", "low.*")


def _circles(tree: DataFrame, ring: DataFrame) -> DataFrame:
    """Totals and levels of the people in circles, to whom everyone in and below their circle reports."""
    hanging = _below(tree, "manager", 1)
    alone = ring.select("person", *TOTALS, F.lit(0).cast("long").alias("levels"))
    members = alone.join(hanging, alone["person"] == hanging["person"], "left").select(alone["person"], *_added(alone, hanging))
    members = members.join(_places(ring), "person").withColumns({"far": F.col("levels") + F.col("steps"), "back": -F.col("steps")})
    members = _kept(members)
    # the longest way up to a member starts before it, or behind it and then passes the circle's first member
    block = F.floor(F.col("back") / CIRCLE_BLOCK)
    members = prefix_before(members, ["first"], ["back"], "far", block, out="before")
    members = prefix_before(members, ["first"], ["steps"], "far", F.floor(F.col("steps") / CIRCLE_BLOCK), out="behind")
    whole = members.groupBy("first").agg(F.count("*").alias("length"), *[F.sum(c).alias(c) for c in TOTALS])
    longest = F.greatest("levels", F.col("before") - F.col("steps"), F.col("behind") + F.col("length") - F.col("steps"))
    return members.drop(*TOTALS).join(whole, "first").select("person", *TOTALS, longest.alias("levels"))


def reporting_lines(staff: DataFrame) -> DataFrame:
    """Everyone with a report: ``n_direct``, ``n_reports``, ``n_levels`` and the reports' ``total_salary``.

    ``staff`` has ``emp_id``, which is unique, ``name``, ``manager_id`` and
    ``salary``, a decimal.  A manager who isn't in ``staff``, or is the employee,
    counts as none.  In a circle everyone reports to everyone else.  The
    salary is NULL if no report has one.
    """
    amount = F.coalesce("salary", F.lit(0)).cast("decimal(38,2)")
    paid = F.col("salary").isNotNull().cast("long")
    rows = _kept(staff.select(F.col("emp_id").alias("person"), "name", "manager_id", paid.alias("paid"), amount.alias("total")))
    known = rows.select(F.col("person").alias("manager"))
    rows = rows.join(known, (F.col("manager_id") == F.col("manager")) & (F.col("manager_id") != F.col("person")), "left")
    base = _kept(rows.select("person", "name", "manager", F.lit(1).cast("long").alias("people"), "paid", "total"))

    reach, tops, state = 1, None, base.select("person", "manager", F.col("manager").alias("above"), *TOTALS, F.lit(0).cast("long").alias("levels"))
    while (found := state.agg(F.count_distinct("above")).first()[0]) not in (0, tops):
        below = _below(state, "above", reach)
        jump = state.select(F.col("person").alias("_above"), F.col("above").alias("next"))
        wider = state.join(below, state["person"] == below["person"], "left").join(jump, state["above"] == F.col("_above"), "left")
        state = _kept(wider.select(state["person"], state["manager"], F.col("next").alias("above"), *_added(state, below)))
        reach, tops = 2 * reach, found

    # whoever still is above others, however far up one goes, is in a circle
    circle = _kept(state.where("above IS NOT NULL").select(F.col("above").alias("person")).distinct())
    tree = state.join(circle, "person", "left_anti")
    ring = base.join(circle, "person", "left_semi")
    found = tree.select("person", *TOTALS, "levels").unionByName(_circles(tree, ring))
    found = found.select("person", *[F.col(c).alias(f"all_{c}") for c in TOTALS], "levels")
    direct = base.where("manager IS NOT NULL").groupBy(F.col("manager").alias("person")).agg(F.count("*").alias("n_direct"))
    total = F.when(F.col("all_paid") > F.col("paid"), F.col("all_total") - F.col("total")).cast("decimal(22,2)")
    return base.join(direct, "person").join(found, "person").select(
        F.col("person").alias("emp_id"),
        "name",
        "n_direct",
        (F.col("all_people") - 1).alias("n_reports"),
        F.col("levels").cast("int").alias("n_levels"),
        total.alias("total_salary"),
    )


def staff_reporting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every manager of the staff master list with the number and the pay of the people who report to them."""
    return reporting_lines(typed(cleaned(kj.stored_history(spark, folder, STAFF))))


STAFF_REPORTING_LINES_SQL = (
    MASTER_CTES
    + """,
p AS MATERIALIZED (SELECT emp_id, name, manager_id, amount FROM parsed),
climb(start, boss, passed, steps) AS (
  SELECT emp_id, emp_id, [emp_id], 0 FROM p
  UNION ALL
  SELECT w.start, m.emp_id, list_append(w.passed, m.emp_id), w.steps + 1
  FROM climb w JOIN p e ON e.emp_id = w.boss JOIN p m ON m.emp_id = e.manager_id
  WHERE NOT list_contains(w.passed, m.emp_id)
)
SELECT b.emp_id, b.name, count(*) FILTER (WHERE w.steps = 1) AS n_direct, count(*) AS n_reports,
       max(w.steps) AS n_levels, sum(s.amount) AS total_salary
FROM climb w JOIN p b ON b.emp_id = w.boss JOIN p s ON s.emp_id = w.start
WHERE w.steps > 0 GROUP BY b.emp_id, b.name"""
)
