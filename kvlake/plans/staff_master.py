"""The staff master list: one clean, typed row per employee, published as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.functions.columns import IS_DELETED, ROW_VERSION, folded_key, strip
from kvlake.operators.versions import newest_per_key
from kvlake.plans import keyed_jobs as kj
from kvlake.plans.landing import STAFF
from kvlake.plans.landing_sql import STAFF_HISTORY_CTES, WS
from kvlake.session import new_work_dir
from kvlake.sources.published import PublishedDataset

SALARY = r"[0-9]{1,10}(\.[0-9]{1,2})?"
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_FIRST = "([0-9]{2})/([0-9]{2})/([0-9]{4})"
TEXTS = ["name", "dept", "title", "salary", "manager_id", "hire_date", "location", "email"]


def _whole(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def read_salary(text: Column) -> Column:
    """The amount, or NULL for any text that isn't a plain number."""
    return F.when(text.rlike(_whole(SALARY)), text).try_cast("decimal(12,2)")


def read_date(text: Column) -> Column:
    """The date written as ``yyyy-MM-dd`` or ``dd/MM/yyyy``; NULL for other texts and dates that don't exist."""
    iso = F.regexp_replace(text, _whole(DAY_FIRST), "$3-$2-$1")
    return F.when(iso.rlike(_whole(ISO_DATE)), iso).try_cast("date")


def counting_rows(history: DataFrame) -> DataFrame:
    """The stored row that counts for each employee, which may be a tombstone.

    Ids that differ only in case or surrounding white space are one employee;
    of rows with equal versions that with the smallest id as landed counts.
    """
    rows = history.withColumns({"_raw": F.col("emp_id"), "emp_id": folded_key(F.col("emp_id"))})
    return newest_per_key(rows, ["emp_id"], [F.col(ROW_VERSION).desc(), F.col("_raw")]).drop("_raw")


def cleaned(history: DataFrame) -> DataFrame:
    """One row per live employee, its texts without surrounding white space, still as text."""
    upper = {c: folded_key(F.col(c)) for c in ("dept", "manager_id")}
    live = counting_rows(history).where(~F.col(IS_DELETED))
    return live.select("emp_id", *[upper.get(c, strip(F.col(c))).alias(c) for c in TEXTS])


def typed(clean: DataFrame) -> DataFrame:
    """The same rows with salaries as decimals and hire dates as dates."""
    return clean.withColumns({"salary": read_salary(F.col("salary")), "hire_date": read_date(F.col("hire_date"))})


def unreadable(clean: DataFrame) -> DataFrame:
    """Each salary and hire date text that could not be read, with its employee."""
    found = F.array(
        F.when(read_salary(F.col("salary")).isNull(), F.struct(F.lit("salary").alias("field"), F.col("salary").alias("text"))),
        F.when(read_date(F.col("hire_date")).isNull(), F.struct(F.lit("hire_date").alias("field"), F.col("hire_date").alias("text"))),
    )
    return clean.select("emp_id", F.inline(F.array_compact(found))).where("text IS NOT NULL")


def publish_master(history: DataFrame, dataset: PublishedDataset) -> None:
    """Publish the employees of a staff history in place of the list published before."""
    dataset.publish(typed(cleaned(history)), ["emp_id"])


def staff_master_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the master list of all landed staff batches, and return it as published."""
    dataset = PublishedDataset(spark, new_work_dir(spark, "staff_master"))
    publish_master(kj.stored_history(spark, folder, STAFF), dataset)
    return dataset.read()


MASTER_CTES = (
    STAFF_HISTORY_CTES
    + f""",
top AS (
  SELECT *, upper(trim(emp_id, {WS})) AS id FROM hist
  QUALIFY row_number() OVER (PARTITION BY upper(trim(emp_id, {WS})) ORDER BY row_version DESC, emp_id) = 1
),
clean AS (
  SELECT id AS emp_id, trim(name, {WS}) AS name, upper(trim(dept, {WS})) AS dept, trim(title, {WS}) AS title,
         trim(salary, {WS}) AS salary, upper(trim(manager_id, {WS})) AS manager_id, trim(hire_date, {WS}) AS hire_date,
         trim(location, {WS}) AS location, trim(email, {WS}) AS email
  FROM top WHERE NOT is_deleted
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(salary, '[0-9]{{1,10}}(\\.[0-9]{{1,2}})?') THEN CAST(salary AS DECIMAL(12,2)) END AS amount,
         CASE WHEN regexp_full_match(hire_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(hire_date AS DATE)
              WHEN regexp_full_match(hire_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN TRY_CAST(hire_date[7:10] || '-' || hire_date[4:5] || '-' || hire_date[1:2] AS DATE) END AS hired
  FROM clean
)"""
)
STAFF_MASTER_PUBLISH_SQL = (
    MASTER_CTES + "\nSELECT emp_id, name, dept, title, amount AS salary, manager_id, hired AS hire_date, location, email FROM parsed"
)


def staff_unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Salary and hire date texts that the master list had to leave empty, for the loaders to correct."""
    return unreadable(cleaned(kj.stored_history(spark, folder, STAFF)))


STAFF_UNREADABLE_VALUES_SQL = (
    MASTER_CTES
    + """
SELECT emp_id, 'salary' AS field, salary AS text FROM parsed WHERE salary IS NOT NULL AND amount IS NULL
UNION ALL
SELECT emp_id, 'hire_date', hire_date FROM parsed WHERE hire_date IS NOT NULL AND hired IS NULL"""
)
