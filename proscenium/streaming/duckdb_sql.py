"""DuckDB statements of what the streams produce once fully read: each
equals its batch twin over the same rows."""

from __future__ import annotations

from proscenium.operators.duckdb_sql import BOX_OFFICE_POSTINGS_SQL, NO_TICKET_LEDGER_CTE

STREAM_BUDGETS_SQL = f"""
WITH {NO_TICKET_LEDGER_CTE},
moved AS (SELECT theatre_id AS company_id, sum(amount) AS moved FROM ledger
          WHERE posting_date <= DATE '2022-01-01' GROUP BY ALL)
SELECT c.company_id, CAST(c.budget + coalesce(m.moved, 0) AS DECIMAL(18,2)) AS budget
FROM companies c LEFT JOIN moved m ON m.company_id = c.company_id
"""

STREAM_BOX_OFFICE_SQL = BOX_OFFICE_POSTINGS_SQL
