"""Erasing what the tables still hold about employees who were deleted.

A delete hides an employee's rows but keeps them in the history.  Erasure
writes the staff and audit tables anew without these rows and references,
searches what it wrote for the erased ids, and only then sends readers there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.functions.columns import IS_DELETED, folded_key
from kvlake.plans.audit import STAFF_REFERENCE
from kvlake.plans.copies import stored
from kvlake.plans.landing import AUDIT, STAFF, Landing, replay
from kvlake.plans.landing_sql import AUDIT_VALIDATION_BODY, WS
from kvlake.plans.staff_master import MASTER_CTES, counting_rows
from kvlake.plans.table import KeyedTable
from kvlake.session import new_work_dir
from kvlake.sources.published import PublishedFolder

TRACES = ["n_versions", "n_manager_refs", "n_audit_refs"]


def referenced_person(object_ref: Column) -> Column:
    """The employee that an audit event is about, NULL if it is about something else."""
    person = folded_key(F.substr(object_ref, F.lit(len(STAFF_REFERENCE) + 1)))
    return F.when(object_ref.startswith(STAFF_REFERENCE), person)


def unnamed(rows: DataFrame, column: str, person: Column, people: DataFrame) -> DataFrame:
    """``rows`` with NULL in ``column`` wherever ``person`` is one of ``people``."""
    marks = people.select(F.col("emp_id").alias("_named"))
    kept = F.when(F.col("_named").isNull(), F.col(column))
    return rows.join(marks, person == F.col("_named"), "left").withColumn(column, kept).drop("_named")


def traces(staff: DataFrame, audit: DataFrame, people: DataFrame) -> DataFrame:
    """How often stored rows name each of ``people``; those that nothing names are left out."""
    own = staff.select(folded_key(F.col("emp_id")).alias("emp_id"), folded_key(F.col("manager_id")).alias("manager"))
    others = own.join(people, "emp_id", "left_anti").select(F.col("manager").alias("emp_id"))
    events = audit.select(referenced_person(F.col("object_ref")).alias("emp_id"))
    found = [df.select("emp_id", F.lit(kind).alias("kind")) for df, kind in zip((own, others, events), TRACES, strict=True)]
    named = found[0].unionByName(found[1]).unionByName(found[2]).where("emp_id IS NOT NULL")
    counts = named.groupBy("emp_id").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in TRACES])
    return counts.join(people, "emp_id", "left_semi")


def erase_deleted_people(tables: PublishedFolder) -> DataFrame:
    """Replace the tables ``staff`` and ``audit`` of the published folder by ones without deleted employees.

    Gone are all history rows of everyone whose row that counts is a tombstone,
    and their ids as managers and in audit references.  Other rows and values,
    versions and ingest dates stay.  Both tables are replaced in one step, or
    neither if what was written still names an erased person.  The result has
    one row per person with what was erased; it lies beside the new tables.
    The folder that was current before is left for the caller to delete, once
    nobody reads it any more.
    """
    spark, old, new = tables.spark, tables.current(), tables.new()
    staff = KeyedTable(spark, f"{old}/{STAFF.name}", STAFF.keys)
    audit = KeyedTable(spark, f"{old}/{AUDIT.name}")
    history, events = staff.stored(), audit.stored()
    people = counting_rows(history.select("emp_id", "row_version", IS_DELETED)).where(IS_DELETED).select("emp_id")
    report = stored(traces(history, events, people), f"{new}/erased")
    people = report.select("emp_id")  # everyone erased has a tombstone, and so a row here

    others = history.join(people.withColumnRenamed("emp_id", "_gone"), folded_key(F.col("emp_id")) == F.col("_gone"), "left_anti")
    clean_staff = staff.copied(f"{new}/{STAFF.name}", unnamed(others, "manager_id", folded_key(F.col("manager_id")), people), "erase")
    nameless = unnamed(events, "object_ref", referenced_person(F.col("object_ref")), people)
    clean_audit = audit.copied(f"{new}/{AUDIT.name}", nameless, "erase", cluster=False)
    if not traces(clean_staff.stored(), clean_audit.stored(), people).isEmpty():
        raise RuntimeError("the tables as written still name erased people, so the old ones stay in place")
    tables.switch(new)
    return report


def staff_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """What was erased about each deleted employee, after loading the staff and audit tables."""
    landing, tables = Landing(spark, folder), PublishedFolder(spark, new_work_dir(spark, "people"))
    loaded = tables.new()
    for target in (STAFF, AUDIT):
        replay(landing, target, f"{loaded}/{target.name}")
    tables.switch(loaded)
    return erase_deleted_people(tables)


STAFF_ERASURE_SQL = (
    MASTER_CTES
    + ","
    + AUDIT_VALIDATION_BODY
    + f""",
gone AS (SELECT id AS emp_id FROM top WHERE is_deleted),
own AS (SELECT upper(trim(emp_id, {WS})) AS emp_id, upper(trim(manager_id, {WS})) AS manager FROM hist),
named AS (
  SELECT emp_id, 1 AS kind FROM own
  UNION ALL SELECT manager, 2 FROM own WHERE emp_id NOT IN (SELECT emp_id FROM gone)
  UNION ALL SELECT upper(trim(r.object_ref[7:], {WS})), 3 FROM audit_rows r JOIN au_v a USING (batch_id)
  WHERE a.reason IS NULL AND r.object_ref[1:6] = 'staff/'
)
SELECT emp_id, count(*) FILTER (WHERE kind = 1) AS n_versions, count(*) FILTER (WHERE kind = 2) AS n_manager_refs,
       count(*) FILTER (WHERE kind = 3) AS n_audit_refs
FROM gone JOIN named USING (emp_id) GROUP BY emp_id"""
)
