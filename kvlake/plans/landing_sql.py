"""DuckDB SQL that states what the landing jobs return, used to test them.

The SQL walks batches one by one with a recursive query, carrying the
highest accepted version, which is the literal reading of the acceptance
rule.  The Spark jobs decide the same thing with a window; agreement of the
two is what the tests check.  Tables are DuckDB views named like the
landing tables.
"""

from __future__ import annotations

from collections.abc import Iterable

WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# epoch milliseconds of a naive timestamp read as UTC, floored
MILLIS = "((epoch_us({c}) - (((epoch_us({c}) % 1000) + 1000) % 1000)) // 1000)"


def keyed_validation_body(target: str, rows: str, keys: list[str], p: str = "") -> str:
    """CTE definitions (no WITH) ending in ``{p}v``: each batch of a keyed target with its decision."""
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    no_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
{p}b AS (
  SELECT batch_id, lower(trim(op, {WS})) AS op, arrived_at,
         {MILLIS.format(c="arrived_at")} AS row_version,
         CAST(arrived_at AS DATE) AS ingest_date
  FROM load_batches WHERE target = '{target}'
),
{p}s AS (
  SELECT batch_id, count(*) AS n_rows, bool_or({any_null}) AS has_null
  FROM {rows} GROUP BY batch_id
),
{p}rep AS (
  SELECT DISTINCT batch_id FROM (
    SELECT batch_id FROM {rows} WHERE {no_null}
    GROUP BY batch_id, {key_list} HAVING count(*) > 1)
),
{p}c AS (
  SELECT b.*, coalesce(s.n_rows, 0) AS n_rows,
    CASE WHEN b.op IS NULL OR b.op NOT IN ('upsert', 'delete') THEN 'bad_op'
         WHEN coalesce(s.n_rows, 0) = 0 THEN 'empty' END AS pre_reason,
    CASE WHEN b.op = 'upsert' AND s.has_null THEN 'null_key'
         WHEN b.op = 'upsert' AND b.batch_id IN (SELECT batch_id FROM {p}rep) THEN 'repeated_key'
    END AS key_reason,
    row_number() OVER (ORDER BY b.arrived_at, b.batch_id) AS rn
  FROM {p}b b LEFT JOIN {p}s s USING (batch_id)
),
{p}walk(rn, hwm) AS (
  SELECT 0, CAST(NULL AS BIGINT)
  UNION ALL
  SELECT c.rn,
         CASE WHEN c.pre_reason IS NULL AND c.key_reason IS NULL
                   AND (w.hwm IS NULL OR c.row_version > w.hwm)
              THEN c.row_version ELSE w.hwm END
  FROM {p}walk w JOIN {p}c c ON c.rn = w.rn + 1
),
{p}v AS (
  SELECT c.batch_id, c.op, c.arrived_at, c.row_version, c.ingest_date, c.n_rows,
         coalesce(c.pre_reason,
                  CASE WHEN w.hwm IS NOT NULL AND c.row_version <= w.hwm THEN 'stale_version' END,
                  c.key_reason) AS reason
  FROM {p}c c JOIN {p}walk w ON w.rn = c.rn - 1
)"""


def keyed_validation_ctes(target: str, rows: str, keys: list[str]) -> str:
    """A WITH clause ending in ``v``: one row per batch of a keyed target with its decision."""
    return "WITH RECURSIVE" + keyed_validation_body(target, rows, keys)


def keyed_history_ctes(target: str, rows: str, keys: list[str], payload: dict[str, str]) -> str:
    """Validation CTEs plus ``hist``: the full replayed history of a keyed target."""
    key_list = ", ".join(f"r.{k}" for k in keys)
    no_null = " AND ".join(f"r.{k} IS NOT NULL" for k in keys)
    pay = ", ".join(f"r.{p}" for p in payload)
    nulls = ", ".join(f"CAST(NULL AS {t}) AS {p}" for p, t in payload.items())
    return (
        keyed_validation_ctes(target, rows, keys)
        + f""",
acc AS (SELECT batch_id, op, arrived_at, row_version, ingest_date FROM v WHERE reason IS NULL),
hist AS (
  SELECT {key_list}, {pay}, r.batch_id, a.row_version, false AS is_deleted, a.ingest_date, a.arrived_at
  FROM {rows} r JOIN acc a USING (batch_id) WHERE a.op = 'upsert'
  UNION ALL
  SELECT DISTINCT {key_list}, {nulls}, r.batch_id, a.row_version, true AS is_deleted, a.ingest_date,
         a.arrived_at
  FROM {rows} r JOIN acc a USING (batch_id) WHERE a.op = 'delete' AND {no_null}
)"""
    )


def snapshot_cte(name: str, source: str, keys: list[str], where: str = "TRUE") -> str:
    """A CTE ``name``: current rows (all columns) of ``source`` restricted by ``where``."""
    key_list = ", ".join(keys)
    on = " AND ".join(f"h.{k} = t.{k}" for k in keys)
    return f""",
{name}_top AS (SELECT {key_list}, max(row_version) AS row_version FROM {source} WHERE {where} GROUP BY {key_list}),
{name} AS (
  SELECT h.* FROM {source} h JOIN {name}_top t ON {on} AND h.row_version = t.row_version
  WHERE NOT h.is_deleted
)"""


def change_feed_ctes(keys: list[str], payload: Iterable[str]) -> str:
    """CTEs ending in ``feed``: the rows of ``hist`` that changed their key's live row."""
    before = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in payload)
    differs = " OR ".join(f"{c} IS DISTINCT FROM old_{c}" for c in payload)
    return f""",
seq AS (
  SELECT *, coalesce(lag(NOT is_deleted) OVER w, false) AS was_live, lag(row_version) OVER w AS last_version, {before}
  FROM hist WINDOW w AS (PARTITION BY {", ".join(keys)} ORDER BY row_version)
),
feed AS (
  SELECT *, CASE WHEN is_deleted THEN 'delete' WHEN was_live THEN 'update' ELSE 'insert' END AS change,
         CASE WHEN was_live THEN last_version END AS prev_version
  FROM seq WHERE CASE WHEN is_deleted THEN was_live ELSE NOT was_live OR {differs} END
)"""


STAFF_KEYS = ["emp_id"]
STAFF_PAYLOAD = {
    c: "VARCHAR"
    for c in ["name", "dept", "title", "salary", "manager_id", "hire_date", "location", "email", "notes"]
}
HOLDING_KEYS = ["acct_id", "instr_id"]
HOLDING_PAYLOAD = {
    "qty": "DECIMAL(20,4)",
    "price": "DOUBLE",
    "as_of": "TIMESTAMP",
    "tags": "VARCHAR[]",
    "attrs": "STRUCT(desk VARCHAR, book VARCHAR, strategy VARCHAR)",
    "comment": "VARCHAR",
}

STAFF_HISTORY_CTES = keyed_history_ctes("staff", "staff_rows", STAFF_KEYS, STAFF_PAYLOAD)
HOLDING_HISTORY_CTES = keyed_history_ctes("holding", "holding_rows", HOLDING_KEYS, HOLDING_PAYLOAD)

AUDIT_VALIDATION_BODY = f"""
au_b AS (
  SELECT batch_id, lower(trim(op, {WS})) AS op, CAST(arrived_at AS DATE) AS ingest_date
  FROM load_batches WHERE target = 'audit'
),
au_s AS (SELECT batch_id, count(*) AS n_rows FROM audit_rows GROUP BY batch_id),
au_v AS (
  SELECT b.batch_id, b.op, b.ingest_date, coalesce(s.n_rows, 0) AS n_rows,
         CASE WHEN b.op IS NULL OR b.op <> 'append' THEN 'bad_op'
              WHEN coalesce(s.n_rows, 0) = 0 THEN 'empty' END AS reason
  FROM au_b b LEFT JOIN au_s s USING (batch_id)
)"""

AUDIT_VALIDATION_CTES = (
    "WITH"
    + AUDIT_VALIDATION_BODY
    + """,
v AS (SELECT * FROM au_v),
appended AS (
  SELECT r.*, v.ingest_date FROM audit_rows r JOIN v USING (batch_id) WHERE v.reason IS NULL
)"""
)

# Decisions of all three targets: CTEs st_v, ho_v and au_v.
ALL_VALIDATION_CTES = (
    "WITH RECURSIVE"
    + keyed_validation_body("staff", "staff_rows", ["emp_id"], "st_")
    + ","
    + keyed_validation_body("holding", "holding_rows", ["acct_id", "instr_id"], "ho_")
    + ","
    + AUDIT_VALIDATION_BODY
)
