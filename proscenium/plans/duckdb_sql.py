"""DuckDB statements of what the ingest, validation and refresh jobs return,
over the raw tables registered as views under their own names.

Each ingest statement applies the stages in order, every stage seeing only
the survivors of the one before, as the Spark jobs do.
"""

from __future__ import annotations

from proscenium.operators.duckdb_sql import (
    FIRST_UNSOLD_DATE_SQL,
    FULL_LEDGER_CTE,
    running_balance_cte,
)
from proscenium.schema import FOREIGN_KEYS, KEYS, MAX_TEXT, TABLES, not_null_columns, string_columns

_CODES = """CAST(CASE {rule} WHEN 'unknown_show' THEN -20002 WHEN 'unknown_hall' THEN -20003
     WHEN 'hall_double_booking' THEN -20001 WHEN 'show_double_booking' THEN -20002
     WHEN 'unknown_customer' THEN -20000 WHEN 'tariff' THEN -20007 END AS INTEGER)"""

PERFORMANCE_STAGES_CTE = """
s1 AS (
  SELECT p.*, CASE
      WHEN p.perf_date IS NULL OR p.show_id IS NULL OR p.company_id IS NULL OR p.hall_id IS NULL OR p.capacity IS NULL
        THEN 'not_null'
      WHEN NOT EXISTS (SELECT 1 FROM shows s WHERE s.show_id = p.show_id AND s.company_id = p.company_id) THEN 'unknown_show'
      WHEN NOT EXISTS (SELECT 1 FROM halls h WHERE h.hall_id = p.hall_id) THEN 'unknown_hall'
    END AS rule
  FROM performances p
),
s2 AS (
  SELECT s1.* REPLACE (CASE WHEN s1.rule IS NULL AND EXISTS (
      SELECT 1 FROM s1 q WHERE q.rule IS NULL AND q.hall_id = s1.hall_id AND q.perf_date = s1.perf_date
                         AND q.arrival_seq < s1.arrival_seq) THEN 'hall_double_booking' ELSE s1.rule END AS rule)
  FROM s1
),
perf_checked AS (
  SELECT s2.* REPLACE (CASE WHEN s2.rule IS NULL AND EXISTS (
      SELECT 1 FROM s2 q WHERE q.rule IS NULL AND q.show_id = s2.show_id AND q.company_id = s2.company_id
                         AND q.perf_date = s2.perf_date AND q.arrival_seq < s2.arrival_seq)
      THEN 'show_double_booking' ELSE s2.rule END AS rule)
  FROM s2
)"""

INGEST_PERFORMANCES_SQL = f"""
WITH {PERFORMANCE_STAGES_CTE}
SELECT arrival_seq, rule IS NULL AS accepted, rule, {_CODES.format(rule="rule")} AS error_code FROM perf_checked
"""

TICKET_STAGES_CTE = """
t0 AS (SELECT DISTINCT * FROM tickets),
t1 AS (
  SELECT t.*, CASE
      WHEN t.ticket_id IS NULL OR t.price IS NULL OR t.show_id IS NULL OR t.company_id IS NULL OR t.customer_id IS NULL
        THEN 'not_null'
      WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id) THEN 'unknown_customer'
      WHEN NOT EXISTS (SELECT 1 FROM shows s WHERE s.show_id = t.show_id AND s.company_id = t.company_id) THEN 'unknown_show'
      WHEN t.status IS NOT NULL AND (
             CASE lower(t.status) WHEN 'normal' THEN 25 WHEN 'elderly' THEN 20 WHEN 'student' THEN 15
                  WHEN 'unemployed' THEN 15 WHEN 'child' THEN 10 END IS NULL
          OR t.price <> CASE lower(t.status) WHEN 'normal' THEN 25 WHEN 'elderly' THEN 20 WHEN 'student' THEN 15
                  WHEN 'unemployed' THEN 15 WHEN 'child' THEN 10 END) THEN 'tariff'
    END AS rule
  FROM t0 t
),
ticket_checked AS (
  SELECT t1.* REPLACE (CASE WHEN t1.rule IS NULL AND (
      SELECT count(*) FROM t1 q WHERE q.rule IS NULL AND q.ticket_id = t1.ticket_id AND q.price = t1.price
             AND q.show_id = t1.show_id AND q.company_id = t1.company_id) > 1 THEN 'repeated_key' ELSE t1.rule END AS rule)
  FROM t1
)"""

INGEST_TICKETS_SQL = f"""
WITH {TICKET_STAGES_CTE}
SELECT ticket_id, tariff, price, show_id, company_id, customer_id, status, rule IS NULL AS accepted, rule,
       CASE WHEN rule = 'unknown_show' THEN NULL ELSE {_CODES.format(rule="rule")} END AS error_code
FROM ticket_checked
"""

ADMISSION_STAGES_CTE = """
a1 AS (
  SELECT a.*, CASE
      WHEN a.perf_date IS NULL OR a.ticket_id IS NULL OR a.price IS NULL OR a.show_id IS NULL OR a.company_id IS NULL
        OR a.hall_id IS NULL OR a.capacity IS NULL OR a.recorded_at IS NULL THEN 'not_null'
      WHEN NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_id = a.ticket_id AND t.price = a.price
                       AND t.show_id = a.show_id AND t.company_id = a.company_id) THEN 'unknown_ticket'
      WHEN NOT EXISTS (SELECT 1 FROM halls h WHERE h.hall_id = a.hall_id AND h.capacity = a.capacity) THEN 'unknown_hall'
    END AS rule
  FROM admissions a
),
adm_checked AS (
  SELECT a1.* REPLACE (CASE WHEN a1.rule IS NULL AND EXISTS (
      SELECT 1 FROM a1 q WHERE q.rule IS NULL AND q.perf_date = a1.perf_date AND q.ticket_id = a1.ticket_id
             AND q.price = a1.price AND q.show_id = a1.show_id AND q.company_id = a1.company_id
             AND q.hall_id = a1.hall_id AND q.capacity = a1.capacity AND q.recorded_at < a1.recorded_at)
      THEN 'repeated_key' ELSE a1.rule END AS rule)
  FROM a1
)"""

INGEST_ADMISSIONS_SQL = f"""
WITH {ADMISSION_STAGES_CTE},
acc AS (SELECT * FROM adm_checked WHERE rule IS NULL),
paid AS (SELECT ticket_id, min(paid_date) AS paid FROM payments GROUP BY ticket_id),
r AS (SELECT acc.*, datediff('day', paid.paid, acc.perf_date) AS lead,
             rank() OVER (PARTITION BY acc.perf_date, acc.show_id, acc.company_id, acc.hall_id
                          ORDER BY paid.paid ASC NULLS LAST, acc.ticket_id ASC) - 1 AS sold_before
      FROM acc LEFT JOIN paid ON paid.ticket_id = acc.ticket_id),
priced AS (SELECT ticket_id, recorded_at, CAST(round(price * CASE
                    WHEN lead = 0 AND sold_before < 0.03 * capacity THEN 0.50
                    WHEN lead = 0 AND sold_before < 0.50 * capacity THEN 0.70
                    WHEN lead BETWEEN 0 AND 15 THEN 0.80 ELSE 1.00 END, 2) AS DECIMAL(15,2)) AS final_price
           FROM r)
SELECT c.ticket_id, c.recorded_at, c.rule IS NULL AS accepted, c.rule, p.final_price
FROM adm_checked c LEFT JOIN priced p ON c.rule IS NULL AND p.ticket_id = c.ticket_id AND p.recorded_at = c.recorded_at
"""

DONATION_STAGES_CTE = """
d1 AS (
  SELECT d.*, CASE
      WHEN d.donor_id IS NULL OR d.company_id IS NULL OR d.amount IS NULL THEN 'not_null'
      WHEN NOT EXISTS (SELECT 1 FROM donors o WHERE o.donor_id = d.donor_id) THEN 'unknown_donor'
      WHEN NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_id = d.company_id) THEN 'unknown_company'
    END AS rule,
    coalesce(d.start_date, (SELECT min(c.budget_date) FROM companies c WHERE c.company_id = d.company_id)) AS eff,
    row_number() OVER () AS marker
  FROM donations d
),
don_checked AS (
  SELECT d1.* EXCLUDE (marker) REPLACE (CASE WHEN d1.rule IS NULL AND EXISTS (
      SELECT 1 FROM d1 q WHERE q.rule IS NULL AND q.donor_id = d1.donor_id AND q.company_id = d1.company_id
             AND q.marker <> d1.marker AND (d1.eff IS NULL OR (q.eff IS NOT NULL AND q.eff <= d1.eff)))
      THEN 'repeated_key' ELSE d1.rule END AS rule)
  FROM d1
)"""

INGEST_DONATIONS_SQL = f"""
WITH {DONATION_STAGES_CTE}
SELECT donor_id, company_id, amount, duration, start_date, rule IS NULL AS accepted, rule FROM don_checked
"""

REJECT_SUMMARY_SQL = f"""
WITH {PERFORMANCE_STAGES_CTE},
{TICKET_STAGES_CTE},
{ADMISSION_STAGES_CTE},
{DONATION_STAGES_CTE}
SELECT table_name, coalesce(rule, 'accepted') AS rule, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'performances' AS table_name, rule FROM perf_checked
  UNION ALL SELECT 'tickets', rule FROM ticket_checked
  UNION ALL SELECT 'admissions', rule FROM adm_checked
  UNION ALL SELECT 'donations', rule FROM don_checked
) GROUP BY ALL
"""

FULL_REFRESH_SQL = f"""
WITH {PERFORMANCE_STAGES_CTE},
{TICKET_STAGES_CTE},
{ADMISSION_STAGES_CTE},
{DONATION_STAGES_CTE},
decided AS (
  SELECT 'performances' AS table_name, rule FROM perf_checked
  UNION ALL SELECT 'tickets', rule FROM ticket_checked
  UNION ALL SELECT 'admissions', rule FROM adm_checked
  UNION ALL SELECT 'donations', rule FROM don_checked
),
counted AS (
  SELECT table_name, count(*) AS n, count(*) FILTER (WHERE rule IS NULL) AS a FROM decided GROUP BY table_name
  UNION ALL
  {" UNION ALL ".join(f"SELECT '{t}', count(*), count(*) FROM {t}" for t in TABLES
                        if t not in ("performances", "tickets", "admissions", "donations"))}
)
SELECT table_name, CAST(n AS BIGINT) AS rows_in, CAST(a AS BIGINT) AS rows_accepted, CAST(n - a AS BIGINT) AS rows_rejected
FROM counted
"""

LOAD_THEATRE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_written FROM {t}"
    for t in TABLES
)

APPEND_THEATRE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_added, "
    f"CAST(2 * count(*) AS BIGINT) AS rows_after FROM {t}"
    for t in TABLES
)


def _nn(cols) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS columns, CAST(count(*) AS BIGINT) AS groups, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) AS rows FROM (SELECT count(*) AS n FROM {t} WHERE {_nn(cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1)"
    for t, cols in KEYS
)

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{','.join(cc)}' AS columns, '{parent}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS bad_rows FROM {child} c WHERE {' AND '.join(f'c.{x} IS NOT NULL' for x in cc)} "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {' AND '.join(f'p.{y} = c.{x}' for x, y in zip(cc, pc))})"
    for child, cc, parent, pc in FOREIGN_KEYS
)

_COLUMN_CHECKS = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
     f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS bad_rows FROM {t}"
     for t in TABLES for c in not_null_columns(t)]
    + [f"SELECT '{t}', '{c}', 'too_long', CAST(count(*) FILTER (WHERE length({c}) > {MAX_TEXT}) AS BIGINT) FROM {t}"
       for t in TABLES for c in string_columns(t)]
)

COLUMN_VIOLATIONS_SQL = f"SELECT * FROM ({_COLUMN_CHECKS}) WHERE bad_rows > 0"

VALIDATE_CATALOG_SQL = f"""
SELECT table_name, 'key' AS kind, columns, CAST(NULL AS VARCHAR) AS parent, rows AS bad_rows FROM ({KEY_VIOLATIONS_SQL})
UNION ALL
SELECT child_table, 'foreign_key', columns, parent_table, bad_rows FROM ({FOREIGN_KEY_VIOLATIONS_SQL})
UNION ALL
SELECT table_name, rule, column_name, CAST(NULL AS VARCHAR), bad_rows FROM ({COLUMN_VIOLATIONS_SQL})
"""

THEATRE_RED_REPORT_SQL = f"""
WITH {FULL_LEDGER_CTE},
no_ticket AS (SELECT * FROM ledger WHERE kind <> 'box_office'),
{running_balance_cte("no_ticket", "balances")},
moved AS (SELECT theatre_id AS company_id, sum(amount) AS moved FROM ledger
          WHERE posting_date <= DATE '2022-01-01' GROUP BY ALL),
red AS (SELECT company_id, min(balance_date) AS first_red_date FROM balances WHERE balance < 0 GROUP BY ALL),
perm AS (SELECT b.company_id, min(b.balance_date) AS first_permanent_red_date FROM balances b
         WHERE b.balance + 2000 < 0 AND NOT EXISTS (SELECT 1 FROM balances l WHERE l.company_id = b.company_id
               AND l.balance_date > b.balance_date AND l.balance + 2000 >= 0) GROUP BY ALL),
unsold AS ({FIRST_UNSOLD_DATE_SQL}),
short AS (SELECT company_id, min(balance) AS lowest FROM balances GROUP BY company_id HAVING min(balance) < 0),
days AS (
  SELECT company_id, d, sum(net) AS net, sum(sales) AS sales FROM (
    SELECT theatre_id AS company_id, posting_date AS d, amount AS net, 0 AS sales FROM no_ticket
    UNION ALL SELECT hall_id, perf_date, 0, capacity * 25 FROM performances
  ) WHERE company_id IN (SELECT company_id FROM short) GROUP BY ALL
),
sold_out AS (
  SELECT d.company_id, c.budget + sum(d.net + d.sales) OVER (PARTITION BY d.company_id ORDER BY d.d
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM days d JOIN companies c ON c.company_id = d.company_id
),
cover AS (SELECT s.company_id, CAST(-s.lowest AS DECIMAL(18,2)) AS shortfall,
                 CAST(ceil(-s.lowest / 25) AS BIGINT) AS tickets_needed,
                 coalesce((SELECT min(b) >= 0 FROM sold_out o WHERE o.company_id = s.company_id), false) AS enough
          FROM short s)
SELECT c.company_id, CAST(c.budget + coalesce(m.moved, 0) AS DECIMAL(18,2)) AS budget, r.first_red_date,
       p.first_permanent_red_date, u.first_unsold_date, v.shortfall, v.tickets_needed, v.enough
FROM companies c
LEFT JOIN moved m ON m.company_id = c.company_id
LEFT JOIN red r ON r.company_id = c.company_id
LEFT JOIN perm p ON p.company_id = c.company_id
LEFT JOIN unsold u ON u.hall_id = c.company_id
LEFT JOIN cover v ON v.company_id = c.company_id
"""

