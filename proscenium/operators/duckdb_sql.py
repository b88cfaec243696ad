"""DuckDB statements of what the operator queries return, over the same tables
registered as views under their own names.

They are written independently of the Spark code, mostly as the plain
(often brute-force) relational statement of each result, and serve as its
test. Output columns are cast to the types the Spark jobs return.
"""

from __future__ import annotations

# Distinct seats: admissions equal in every column but recorded_at count once.
DISTINCT_SEATS = """da AS (
  SELECT DISTINCT perf_date, ticket_id, price, show_id, company_id, hall_id, capacity FROM admissions
)"""

# Ledger postings of performances, donations and box office, as CTEs.
PERFORMANCE_POSTINGS_CTE = """
pp AS (
  SELECT min(arrival_seq) AS arrival_seq, perf_date, show_id, company_id, hall_id, capacity,
         travel, fees, global_price, production
  FROM performances
  GROUP BY perf_date, show_id, company_id, hall_id, capacity, travel, fees, global_price, production
),
np AS (
  SELECT arrival_seq, perf_date, company_id, hall_id, hall_id = company_id AS home,
         coalesce(CASE WHEN hall_id = company_id THEN 0 ELSE -abs(travel) END, 0) AS travel,
         coalesce(-abs(fees), 0) AS fees,
         coalesce(CASE WHEN hall_id = company_id THEN 0 ELSE abs(global_price) END, 0) AS global_price,
         coalesce(-abs(production), 0) AS production
  FROM pp
),
perf_postings AS (
  SELECT arrival_seq, 'producer' AS role, company_id AS theatre_id, perf_date AS posting_date,
         CAST(CASE WHEN home THEN fees + production ELSE travel + fees + global_price + production END AS DECIMAL(18,2)) AS amount
  FROM np
  UNION ALL
  SELECT arrival_seq, 'host', hall_id, perf_date, CAST(-global_price AS DECIMAL(18,2)) FROM np WHERE NOT home
)"""

DONATION_POSTINGS_CTE = """
dstart AS (
  SELECT d.company_id, d.amount, d.duration, coalesce(d.start_date, c.budget_date) AS start
  FROM donations d LEFT JOIN companies c ON c.company_id = d.company_id
),
dmonths AS (
  SELECT company_id, amount, start, unnest(range(duration)) AS i
  FROM dstart WHERE amount IS NOT NULL AND duration > 0 AND start IS NOT NULL
),
don_postings AS (
  SELECT company_id, CAST(start + to_months(CAST(i AS INTEGER)) AS DATE) AS posting_date,
         CAST(sum(amount) AS DECIMAL(18,2)) AS amount
  FROM dmonths GROUP BY ALL
)"""

BOX_OFFICE_CTE = f"""
{DISTINCT_SEATS},
box AS (
  SELECT hall_id, CAST(date_trunc('month', perf_date) AS DATE) AS month,
         CAST(date_trunc('month', perf_date) + INTERVAL 1 MONTH AS DATE) AS posting_date,
         CAST(sum(price) AS DECIMAL(18,2)) AS revenue
  FROM da GROUP BY ALL
)"""

NO_TICKET_LEDGER_CTE = f"""{PERFORMANCE_POSTINGS_CTE},
{DONATION_POSTINGS_CTE},
ledger AS (
  SELECT theatre_id, posting_date, kind, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM (
    SELECT theatre_id, posting_date, role AS kind, amount FROM perf_postings
    UNION ALL SELECT company_id, posting_date, 'donation', amount FROM don_postings
  ) GROUP BY ALL
)"""

FULL_LEDGER_CTE = f"""{PERFORMANCE_POSTINGS_CTE},
{DONATION_POSTINGS_CTE},
{BOX_OFFICE_CTE},
ledger AS (
  SELECT theatre_id, posting_date, kind, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM (
    SELECT theatre_id, posting_date, role AS kind, amount FROM perf_postings
    UNION ALL SELECT company_id, posting_date, 'donation', amount FROM don_postings
    UNION ALL SELECT hall_id, posting_date, 'box_office', revenue FROM box
  ) GROUP BY ALL
)"""

def running_balance_cte(ledger: str = "ledger", name: str = "balances") -> str:
    """Closing balance per company and posting day over the ledger CTE ``ledger``."""
    return f"""
{name} AS (
  SELECT d.company_id, d.balance_date, d.net,
         CAST(c.budget + sum(d.net) OVER (PARTITION BY d.company_id ORDER BY d.balance_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
  FROM (SELECT theatre_id AS company_id, posting_date AS balance_date, CAST(sum(amount) AS DECIMAL(18,2)) AS net
        FROM {ledger} GROUP BY ALL) d
  JOIN companies c ON c.company_id = d.company_id
)"""


RUNNING_BALANCE_CTE = running_balance_cte()

# -- scheduling and ticketing --------------------------------------------------

TOUR_CITIES_SQL = """
SELECT DISTINCT c.company_name, h.city, p.perf_date, s.show_name
FROM performances p
JOIN halls h ON h.hall_id = p.hall_id
JOIN shows s ON s.show_id = p.show_id AND s.company_id = p.company_id
JOIN companies c ON c.company_id = p.company_id
WHERE p.perf_date BETWEEN DATE '2012-02-29' AND DATE '2021-04-17'
"""

TICKET_PRICES_ON_SQL = f"""
WITH {DISTINCT_SEATS}
SELECT price FROM da WHERE perf_date = DATE '2021-08-30' ORDER BY price DESC
"""

PRICE_DISTRIBUTION_SQL = f"""
WITH {DISTINCT_SEATS}
SELECT s.show_name, c.company_name, a.perf_date, a.price, CAST(count(*) AS BIGINT) AS tickets
FROM da a
JOIN shows s ON s.show_id = a.show_id AND s.company_id = a.company_id
JOIN companies c ON c.company_id = a.company_id
GROUP BY ALL
ORDER BY s.show_name DESC NULLS FIRST, a.price DESC NULLS FIRST
"""

TARIFF_DISTRIBUTION_SQL = f"""
WITH {DISTINCT_SEATS},
labels AS (SELECT DISTINCT ticket_id, price, show_id, company_id, tariff FROM tickets)
SELECT s.show_name, c.company_name, a.perf_date, t.tariff, CAST(count(*) AS BIGINT) AS tickets
FROM da a
JOIN labels t ON t.ticket_id = a.ticket_id AND t.price = a.price AND t.show_id = a.show_id AND t.company_id = a.company_id
JOIN shows s ON s.show_id = a.show_id AND s.company_id = a.company_id
JOIN companies c ON c.company_id = a.company_id
GROUP BY ALL
ORDER BY s.show_name DESC NULLS FIRST, t.tariff DESC NULLS FIRST
"""

# Seats are summed for each capacity, divided to 22 digits and rounded to 18, so
# that a mean exactly between two results is rounded up.
_HALL_MEAN = """
c AS (SELECT hall_id, capacity, sum(sold)::HUGEINT AS s, count(*) AS k FROM g WHERE capacity <> 0 GROUP BY ALL),
q AS (SELECT hall_id, sum((s * 20000000000000000000000::HUGEINT + capacity) // (2 * capacity)::HUGEINT)::HUGEINT AS fine, sum(k)::HUGEINT AS n FROM c GROUP BY 1),
m AS (SELECT hall_id, (fine + 5000) // 10000 AS total, coalesce(n, 0) AS n FROM (SELECT DISTINCT hall_id FROM g) LEFT JOIN q USING (hall_id))
SELECT m.hall_id, h.hall_name,
       CASE WHEN n > 0 THEN CAST(CAST((total * 200 + n * CAST(1000000000000000000 AS HUGEINT))
                                      // (n * CAST(2000000000000000000 AS HUGEINT)) AS DECIMAL(12,2)) * 0.01
                                 AS DECIMAL(10,2)) END AS average_load_factor
FROM m JOIN (SELECT DISTINCT hall_id, hall_name FROM halls) h ON h.hall_id = m.hall_id
ORDER BY average_load_factor DESC NULLS LAST, m.hall_id, h.hall_name
"""

AVERAGE_LOAD_FACTOR_SQL = f"""
WITH {DISTINCT_SEATS},
g AS (SELECT hall_id, capacity, count(*) AS sold FROM da GROUP BY show_id, company_id, perf_date, capacity, hall_id),
{_HALL_MEAN}
"""

AVERAGE_LOAD_FACTOR_WITH_UNSOLD_SQL = f"""
WITH {DISTINCT_SEATS},
p AS (SELECT DISTINCT perf_date, show_id, company_id, hall_id, capacity FROM performances),
s AS (SELECT perf_date, show_id, company_id, hall_id, capacity, count(*) AS sold FROM da GROUP BY ALL),
g AS (SELECT p.hall_id, p.capacity, coalesce(s.sold, 0) AS sold
      FROM p LEFT JOIN s ON s.perf_date = p.perf_date AND s.show_id = p.show_id AND s.company_id = p.company_id
                         AND s.hall_id = p.hall_id AND s.capacity = p.capacity),
{_HALL_MEAN}
"""

HALL_YEARLY_UTILIZATION_SQL = f"""
WITH {DISTINCT_SEATS},
p AS (SELECT DISTINCT perf_date, show_id, company_id, hall_id, capacity FROM performances),
s AS (SELECT perf_date, show_id, company_id, hall_id, capacity, count(*) AS sold FROM da GROUP BY ALL),
j AS (SELECT p.*, coalesce(s.sold, 0) AS sold
      FROM p LEFT JOIN s ON s.perf_date = p.perf_date AND s.show_id = p.show_id AND s.company_id = p.company_id
                         AND s.hall_id = p.hall_id AND s.capacity = p.capacity)
SELECT hall_id, CAST(year(perf_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS performances,
       CAST(count(DISTINCT perf_date) AS BIGINT) AS booked_days, CAST(sum(capacity) AS BIGINT) AS seats_offered,
       CAST(sum(sold) AS BIGINT) AS seats_sold,
       CASE WHEN sum(capacity) <> 0 THEN CAST(sum(sold) AS DOUBLE) / CAST(sum(capacity) AS DOUBLE) END AS fill
FROM j GROUP BY hall_id, year(perf_date)
"""

FIRST_UNSOLD_DATE_SQL = """
SELECT hall_id, min(perf_date) AS first_unsold_date
FROM performances p
WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.perf_date = p.perf_date AND a.show_id = p.show_id
                  AND a.company_id = p.company_id AND a.hall_id = p.hall_id)
GROUP BY hall_id
"""

TICKETS_SOLD_IF_FUNDED_SQL = f"""
WITH {DISTINCT_SEATS}
SELECT hall_id, perf_date, CAST(count(*) AS BIGINT) AS tickets_sold
FROM da WHERE hall_id IN (SELECT company_id FROM companies WHERE budget >= 2000)
GROUP BY ALL
"""

# -- network and popularity ------------------------------------------------------

NEVER_AT_HOME_SQL = """
SELECT c.company_id, c.company_name FROM companies c
WHERE EXISTS (SELECT 1 FROM performances p WHERE p.company_id = c.company_id AND p.hall_id <> p.company_id)
  AND NOT EXISTS (SELECT 1 FROM performances p WHERE p.company_id = c.company_id AND p.hall_id = p.company_id)
"""

_DEBUT = """
WITH f AS (SELECT company_id, min(perf_date) AS first_date FROM performances GROUP BY company_id)
SELECT f.company_id, f.first_date FROM f
WHERE f.company_id IN (SELECT company_id FROM companies)
  AND EXISTS (SELECT 1 FROM performances p WHERE p.company_id = f.company_id AND p.perf_date = f.first_date
              AND p.hall_id {op} p.company_id)
"""

DEBUT_AT_HOME_SQL = _DEBUT.format(op="=")
DEBUT_AWAY_SQL = _DEBUT.format(op="<>")

PREMIERE_HABIT_SQL = """
WITH f AS (SELECT company_id, show_id, min(perf_date) AS d FROM performances
           WHERE company_id IN (SELECT company_id FROM companies) GROUP BY ALL),
pr AS (SELECT p.company_id, p.hall_id = p.company_id AS home FROM performances p
       JOIN f ON p.company_id = f.company_id AND p.show_id = f.show_id AND p.perf_date = f.d)
SELECT company_id, CASE WHEN bool_and(home) THEN 'always_home' WHEN NOT bool_or(home) THEN 'always_away'
                        ELSE 'mixed' END AS habit
FROM pr GROUP BY company_id
"""

_TITLES = """
WITH c AS (
  SELECT s.show_name, {measure} AS m
  FROM performances p JOIN shows s ON s.show_id = p.show_id AND s.company_id = p.company_id
  WHERE p.perf_date BETWEEN DATE '2012-02-29' AND DATE '2018-04-17' AND s.show_name IS NOT NULL
  GROUP BY s.show_name
)
SELECT CAST(row_number() OVER (ORDER BY m DESC, show_name ASC) AS INTEGER) AS rank, show_name, CAST(m AS BIGINT) AS {name}
FROM c ORDER BY rank LIMIT {k}
"""

TOP_SHOWS_BY_PERFORMANCES_SQL = _TITLES.format(measure="count(*)", name="performances", k=3)
TOP_SHOWS_BY_CAPACITY_SQL = _TITLES.format(measure="sum(p.capacity)", name="seats", k=5)

_PRODUCTIONS = """
n AS (SELECT c.show_id, c.company_id, s.show_name, co.company_name, c.seats_sold
      FROM c JOIN shows s ON s.show_id = c.show_id AND s.company_id = c.company_id
      LEFT JOIN companies co ON co.company_id = c.company_id)
SELECT CAST(row_number() OVER (ORDER BY seats_sold DESC, show_id, company_id) AS INTEGER) AS rank,
       show_id, company_id, show_name, company_name, CAST(seats_sold AS BIGINT) AS seats_sold
FROM n ORDER BY rank LIMIT 5
"""

TOP_SHOWS_BY_SEATS_SOLD_SQL = f"""
WITH {DISTINCT_SEATS},
c AS (SELECT show_id, company_id, count(*) AS seats_sold FROM da
      WHERE perf_date BETWEEN DATE '2012-02-29' AND DATE '2018-04-17' GROUP BY ALL),
{_PRODUCTIONS}
"""

TOP_SHOWS_BY_SEATS_SOLD_LITERAL_SQL = f"""
WITH {DISTINCT_SEATS},
p AS (SELECT show_id, company_id, count(*) AS p FROM performances
      WHERE perf_date BETWEEN DATE '2012-02-29' AND DATE '2018-04-17' GROUP BY ALL),
a AS (SELECT show_id, company_id, count(*) AS a FROM da GROUP BY ALL),
c AS (SELECT p.show_id, p.company_id, p.p * a.a AS seats_sold FROM p JOIN a ON a.show_id = p.show_id AND a.company_id = p.company_id),
{_PRODUCTIONS}
"""

APPROX_TOP_SHOWS_BY_SEATS_SOLD_SQL = f"""
WITH {DISTINCT_SEATS}
SELECT show_id, company_id, CAST(count(*) AS BIGINT) AS seats_est FROM da
GROUP BY ALL ORDER BY seats_est DESC, show_id, company_id LIMIT 10
"""

SHOW_TOURING_FOOTPRINT_SQL = """
WITH b AS (
  SELECT show_id, company_id, count(*) AS performances, count(DISTINCT hall_id) AS halls,
         sum(CASE WHEN hall_id <> company_id THEN 1 ELSE 0 END) AS away,
         min(perf_date) AS first_date, max(perf_date) AS last_date
  FROM performances GROUP BY ALL
),
ci AS (SELECT p.show_id, p.company_id, count(DISTINCT h.city) AS cities
       FROM performances p JOIN halls h ON h.hall_id = p.hall_id GROUP BY ALL)
SELECT b.show_id, b.company_id, CAST(b.performances AS BIGINT) AS performances, CAST(b.halls AS BIGINT) AS halls,
       CAST(b.away AS BIGINT) AS away, CAST(coalesce(ci.cities, 0) AS BIGINT) AS cities, b.first_date, b.last_date
FROM b LEFT JOIN ci ON ci.show_id = b.show_id AND ci.company_id = b.company_id
"""

# -- accounting -------------------------------------------------------------------

_BALANCE_SELECT = """
SELECT arrival_seq, show_id, company_id, hall_id, perf_date,
       CAST(income AS DECIMAL(18,2)) AS ticket_income, CAST(costs AS DECIMAL(18,2)) AS costs,
       CAST(balance AS DECIMAL(18,2)) AS balance, balance >= 0 AS profitable{extra}
FROM x
"""

SOLD_OUT_HOME_SQL = """
WITH x AS (SELECT *, capacity * 25 AS income, fees + production AS costs, capacity * 25 + fees + production AS balance
           FROM performances WHERE hall_id = company_id)
""" + _BALANCE_SELECT.format(extra="")

SOLD_OUT_TOURING_SQL = """
WITH x AS (SELECT *, 0 AS income, travel + fees + production AS costs, travel + fees + production + global_price AS balance
           FROM performances WHERE hall_id <> company_id)
""" + _BALANCE_SELECT.format(extra="")

ACTUAL_TOURING_SQL = SOLD_OUT_TOURING_SQL

SOLD_OUT_HOST_SQL = """
WITH x AS (SELECT p.*, c.company_name AS host_name, p.capacity * 25 AS income, -p.global_price AS costs,
                  p.capacity * 25 - p.global_price AS balance
           FROM performances p LEFT JOIN companies c ON c.company_id = p.hall_id WHERE p.hall_id <> p.company_id)
""" + _BALANCE_SELECT.format(extra=", host_name")

_SALES = f"""{DISTINCT_SEATS},
sales AS (SELECT perf_date, show_id, company_id, hall_id, count(*) AS seats, sum(price) AS rev FROM da GROUP BY ALL)"""

_SALES_JOIN = """LEFT JOIN sales s ON s.perf_date = p.perf_date AND s.show_id = p.show_id
                        AND s.company_id = p.company_id AND s.hall_id = p.hall_id"""

ACTUAL_HOME_SQL = f"""
WITH {_SALES},
x AS (SELECT p.*, coalesce(s.rev, 0) AS income, p.fees + p.production AS costs,
             coalesce(s.rev, 0) + p.fees + p.production AS balance
      FROM performances p {_SALES_JOIN} WHERE p.hall_id = p.company_id)
""" + _BALANCE_SELECT.format(extra="")

ACTUAL_HOST_SQL = f"""
WITH {_SALES},
x AS (SELECT p.*, c.company_name AS host_name, coalesce(s.rev, 0) AS income, -p.global_price AS costs,
             coalesce(s.rev, 0) - p.global_price AS balance
      FROM performances p {_SALES_JOIN} LEFT JOIN companies c ON c.company_id = p.hall_id
      WHERE p.hall_id <> p.company_id)
""" + _BALANCE_SELECT.format(extra=", host_name")

PERFORMANCE_BALANCES_SQL = f"""
WITH {_SALES},
n AS (SELECT arrival_seq, perf_date, show_id, company_id, hall_id, hall_id = company_id AS home,
             CASE WHEN hall_id = company_id THEN 0 ELSE -abs(travel) END AS travel, -abs(fees) AS fees,
             CASE WHEN hall_id = company_id THEN 0 ELSE abs(global_price) END AS global_price,
             -abs(production) AS production
      FROM performances)
SELECT p.arrival_seq, CASE WHEN home THEN 'home' ELSE 'away' END AS kind,
       CAST(coalesce(s.seats, 0) AS BIGINT) AS seats_sold, CAST(coalesce(s.rev, 0) AS DECIMAL(18,2)) AS ticket_income,
       CAST(CASE WHEN home THEN coalesce(s.rev, 0) + fees + production
                 ELSE travel + global_price + fees + production END AS DECIMAL(18,2)) AS producer_balance,
       CAST(CASE WHEN NOT home THEN coalesce(s.rev, 0) - global_price END AS DECIMAL(18,2)) AS host_balance
FROM n p {_SALES_JOIN}
"""

# The hall-level balances join seats to performances on the hall alone; these
# statements build every (seat, performance, hall listing) triple outright.
_NAMED = """
r AS (SELECT p.*, s.show_name, c.company_name FROM performances p
      JOIN shows s ON s.show_id = p.show_id AND s.company_id = p.company_id
      JOIN companies c ON c.company_id = p.company_id
      WHERE p.hall_id {op} p.company_id),
t AS (SELECT r.show_name, r.company_name, a.perf_date AS d, r.travel, r.fees, r.global_price, r.production,
             h.hall_name, a.price
      FROM da a JOIN r ON r.hall_id = a.hall_id JOIN halls h ON h.hall_id = a.hall_id)"""

_LITERAL_SELECT = """
SELECT show_name, company_name, d AS perf_date, CAST(income AS DECIMAL(18,2)) AS ticket_income,
       CAST(costs AS DECIMAL(18,2)) AS costs, CAST(balance AS DECIMAL(18,2)) AS balance, balance >= 0 AS profitable{extra}
FROM best WHERE rn = 1
"""

ACTUAL_HOME_LITERAL_SQL = f"""
WITH {DISTINCT_SEATS},{_NAMED.format(op="=")},
g AS (SELECT show_name, company_name, d, fees, production, sum(price) AS income,
             fees + production AS costs, sum(price) + fees + production AS balance
      FROM t GROUP BY show_name, company_name, d, fees, production),
best AS (SELECT *, row_number() OVER (PARTITION BY show_name, company_name, d
                                      ORDER BY costs ASC NULLS LAST, balance ASC NULLS LAST) AS rn FROM g)
""" + _LITERAL_SELECT.format(extra="")

ACTUAL_TOURING_LITERAL_SQL = f"""
WITH {DISTINCT_SEATS},{_NAMED.format(op="<>")},
g AS (SELECT DISTINCT show_name, company_name, d, 0 AS income, travel + global_price + fees + production AS costs,
             travel + global_price + fees + production AS balance FROM t),
best AS (SELECT *, row_number() OVER (PARTITION BY show_name, company_name, d ORDER BY costs ASC NULLS LAST) AS rn FROM g)
""" + _LITERAL_SELECT.format(extra="")

ACTUAL_HOST_LITERAL_SQL = f"""
WITH {DISTINCT_SEATS},{_NAMED.format(op="<>")},
g AS (SELECT show_name, company_name, d, hall_name, global_price, sum(price) AS income, -global_price AS costs,
             sum(price) - global_price AS balance
      FROM t GROUP BY show_name, company_name, d, hall_name, global_price),
best AS (SELECT *, row_number() OVER (PARTITION BY show_name, company_name, d
                                      ORDER BY costs ASC NULLS LAST, hall_name ASC, balance ASC NULLS LAST) AS rn FROM g)
""" + _LITERAL_SELECT.format(extra=", hall_name")

# -- health ---------------------------------------------------------------------------

RUNNING_BALANCE_WITHOUT_TICKETS_SQL = f"""
WITH {NO_TICKET_LEDGER_CTE},
{RUNNING_BALANCE_CTE}
SELECT company_id, balance_date, net, balance FROM balances
"""

RUNNING_BALANCE_SQL = f"""
WITH {FULL_LEDGER_CTE},
{RUNNING_BALANCE_CTE}
SELECT company_id, balance_date, net, balance FROM balances
"""

FIRST_RED_DATE_SQL = f"""
WITH {NO_TICKET_LEDGER_CTE},
{RUNNING_BALANCE_CTE}
SELECT company_id, min(balance_date) AS first_red_date FROM balances WHERE balance < 0 GROUP BY company_id
"""

FIRST_PERMANENT_RED_DATE_SQL = f"""
WITH {NO_TICKET_LEDGER_CTE},
{RUNNING_BALANCE_CTE}
SELECT b.company_id, min(b.balance_date) AS first_permanent_red_date FROM balances b
WHERE b.balance + 2000 < 0
  AND NOT EXISTS (SELECT 1 FROM balances l WHERE l.company_id = b.company_id AND l.balance_date > b.balance_date
                  AND l.balance + 2000 >= 0)
GROUP BY b.company_id
"""

SEATS_TO_AVOID_RED_SQL = f"""
WITH {NO_TICKET_LEDGER_CTE},
{RUNNING_BALANCE_CTE},
short AS (SELECT company_id, min(balance) AS lowest FROM balances GROUP BY company_id HAVING min(balance) < 0),
days AS (
  SELECT company_id, d, sum(net) AS net, sum(sales) AS sales FROM (
    SELECT theatre_id AS company_id, posting_date AS d, amount AS net, 0 AS sales FROM ledger
    UNION ALL
    SELECT hall_id, perf_date, 0, capacity * 25 FROM performances
  ) WHERE company_id IN (SELECT company_id FROM short) GROUP BY ALL
),
sold_out AS (
  SELECT d.company_id, c.budget + sum(d.net + d.sales) OVER (PARTITION BY d.company_id ORDER BY d.d
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM days d JOIN companies c ON c.company_id = d.company_id
)
SELECT s.company_id, CAST(-s.lowest AS DECIMAL(18,2)) AS shortfall,
       CAST(ceil(-s.lowest / 25) AS BIGINT) AS tickets_needed,
       coalesce((SELECT min(b) >= 0 FROM sold_out o WHERE o.company_id = s.company_id), false) AS enough
FROM short s
"""

# -- ledger ---------------------------------------------------------------------------

PERFORMANCE_POSTINGS_SQL = f"""
WITH {PERFORMANCE_POSTINGS_CTE}
SELECT arrival_seq, role, theatre_id, posting_date, amount FROM perf_postings
"""

DONATION_POSTINGS_SQL = f"""
WITH {DONATION_POSTINGS_CTE}
SELECT company_id, posting_date, amount FROM don_postings
"""

DONATION_POSTINGS_LITERAL_SQL = """
WITH s AS (SELECT d.company_id, d.amount, coalesce(d.start_date, c.budget_date) AS start
           FROM donations d LEFT JOIN companies c ON c.company_id = d.company_id)
SELECT company_id, start AS posting_date, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM s WHERE amount IS NOT NULL AND start IS NOT NULL GROUP BY ALL
"""

BOX_OFFICE_POSTINGS_SQL = f"""
WITH {BOX_OFFICE_CTE}
SELECT hall_id, month, posting_date, revenue FROM box
"""

BUILD_LEDGER_SQL = f"""
WITH {FULL_LEDGER_CTE}
SELECT theatre_id, posting_date, kind, amount FROM ledger
"""

_BUDGETS_CTE = """
moved AS (SELECT theatre_id AS company_id, sum(amount) AS moved, max(posting_date) AS last
          FROM ledger WHERE posting_date <= DATE '2022-01-01' GROUP BY ALL),
budgets AS (SELECT c.company_id, c.company_name, c.capacity,
                   CAST(c.budget + coalesce(m.moved, 0) AS DECIMAL(18,2)) AS budget,
                   coalesce(m.last, c.budget_date) AS budget_date
            FROM companies c LEFT JOIN moved m ON m.company_id = c.company_id)"""

THEATRE_BUDGETS_SQL = f"""
WITH {FULL_LEDGER_CTE},{_BUDGETS_CTE}
SELECT company_id, company_name, budget, budget_date FROM budgets
"""

REFRESH_COMPANY_BUDGETS_SQL = f"""
WITH {FULL_LEDGER_CTE},{_BUDGETS_CTE}
SELECT company_id, company_name, capacity, budget, budget_date FROM budgets
"""

COMPANY_YEARLY_ACCOUNTS_SQL = f"""
WITH {FULL_LEDGER_CTE}
SELECT theatre_id AS company_id, CAST(year(posting_date) AS INTEGER) AS year,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'producer'), 0) AS DECIMAL(18,2)) AS producer,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'host'), 0) AS DECIMAL(18,2)) AS host,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'donation'), 0) AS DECIMAL(18,2)) AS donation,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'box_office'), 0) AS DECIMAL(18,2)) AS box_office,
       CAST(sum(amount) AS DECIMAL(18,2)) AS net
FROM ledger WHERE theatre_id IN (SELECT company_id FROM companies)
GROUP BY theatre_id, year(posting_date)
"""

# -- rules and pricing ----------------------------------------------------------------

_LATER = """
SELECT p.arrival_seq, '{rule}' AS rule, CAST({code} AS INTEGER) AS error_code FROM performances p
WHERE EXISTS (SELECT 1 FROM performances q WHERE {cond} AND q.arrival_seq < p.arrival_seq)
"""

HALL_DOUBLE_BOOKINGS_SQL = _LATER.format(
    rule="hall_double_booking", code=-20001, cond="q.hall_id = p.hall_id AND q.perf_date = p.perf_date")
SHOW_DOUBLE_BOOKINGS_SQL = _LATER.format(
    rule="show_double_booking", code=-20002,
    cond="q.show_id = p.show_id AND q.company_id = p.company_id AND q.perf_date = p.perf_date")
COMPANY_DOUBLE_BOOKINGS_SQL = _LATER.format(
    rule="company_double_booking", code=-20002, cond="q.company_id = p.company_id AND q.perf_date = p.perf_date")

UNKNOWN_SHOW_PERFORMANCES_SQL = """
SELECT arrival_seq, 'unknown_show' AS rule, CAST(-20002 AS INTEGER) AS error_code FROM performances p
WHERE NOT EXISTS (SELECT 1 FROM shows s WHERE s.show_id = p.show_id AND s.company_id = p.company_id)
"""

UNKNOWN_HALL_PERFORMANCES_SQL = """
SELECT arrival_seq, 'unknown_hall' AS rule, CAST(-20003 AS INTEGER) AS error_code FROM performances p
WHERE NOT EXISTS (SELECT 1 FROM halls h WHERE h.hall_id = p.hall_id)
"""

TARIFF_VIOLATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets),
e AS (SELECT *, CASE lower(status) WHEN 'normal' THEN 25 WHEN 'elderly' THEN 20 WHEN 'student' THEN 15
                     WHEN 'unemployed' THEN 15 WHEN 'child' THEN 10 END AS expected FROM t)
SELECT ticket_id, tariff, price, show_id, company_id, customer_id, status, CAST(-20007 AS INTEGER) AS error_code
FROM e WHERE status IS NOT NULL AND (expected IS NULL OR (price IS NOT NULL AND price <> expected))
"""

UNKNOWN_CUSTOMER_TICKETS_SQL = """
SELECT DISTINCT ticket_id, tariff, price, show_id, company_id, customer_id, status, CAST(-20000 AS INTEGER) AS error_code
FROM tickets t
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id)
"""

NORMALIZE_COST_SIGNS_SQL = """
SELECT arrival_seq,
       CAST(CASE WHEN hall_id = company_id THEN 0 ELSE -abs(travel) END AS DECIMAL(15,2)) AS travel,
       CAST(-abs(fees) AS DECIMAL(15,2)) AS fees,
       CAST(CASE WHEN hall_id = company_id THEN 0 ELSE abs(global_price) END AS DECIMAL(15,2)) AS global_price,
       CAST(-abs(production) AS DECIMAL(15,2)) AS production
FROM performances
"""

RECORD_PAYMENTS_SQL = """
SELECT DISTINCT DATE '2022-01-01' AS paid_date, t.ticket_id, t.price, t.show_id, t.company_id FROM tickets t
WHERE t.ticket_id IS NOT NULL AND t.price IS NOT NULL AND t.show_id IS NOT NULL AND t.company_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.ticket_id = t.ticket_id AND p.price = t.price
                  AND p.show_id = t.show_id AND p.company_id = t.company_id)
"""

DYNAMIC_PRICES_CTE = f"""{DISTINCT_SEATS},
paid AS (SELECT ticket_id, min(paid_date) AS paid FROM payments GROUP BY ticket_id),
r AS (SELECT da.*, datediff('day', paid.paid, da.perf_date) AS lead,
             rank() OVER (PARTITION BY da.perf_date, da.show_id, da.company_id, da.hall_id
                          ORDER BY paid.paid ASC NULLS LAST, da.ticket_id ASC) - 1 AS sold_before
      FROM da LEFT JOIN paid ON paid.ticket_id = da.ticket_id),
priced AS (SELECT ticket_id, perf_date, show_id, company_id, hall_id, capacity, price,
                  CAST(CASE WHEN lead = 0 AND sold_before < 0.03 * capacity THEN 0.50
                            WHEN lead = 0 AND sold_before < 0.50 * capacity THEN 0.70
                            WHEN lead BETWEEN 0 AND 15 THEN 0.80 ELSE 1.00 END AS DECIMAL(3,2)) AS factor
           FROM r)"""

DYNAMIC_TICKET_PRICES_SQL = f"""
WITH {DYNAMIC_PRICES_CTE}
SELECT *, CAST(round(price * factor, 2) AS DECIMAL(15,2)) AS final_price FROM priced
"""

DYNAMIC_TICKET_PRICES_LITERAL_SQL = f"""
WITH {DISTINCT_SEATS},
priced AS (SELECT ticket_id, perf_date, show_id, company_id, hall_id, capacity, price,
                  CAST(CASE WHEN datediff('day', perf_date, DATE '2022-01-01') <= 15 THEN 0.80 ELSE 1.00 END
                       AS DECIMAL(3,2)) AS factor FROM da)
SELECT *, CAST(round(price * factor, 2) AS DECIMAL(15,2)) AS final_price FROM priced
"""

DISCOUNT_TIER_SUMMARY_SQL = f"""
WITH {DYNAMIC_PRICES_CTE}
SELECT hall_id, factor, CAST(count(*) AS BIGINT) AS seats, CAST(sum(price) AS DECIMAL(18,2)) AS list_revenue,
       CAST(sum(round(price * factor, 2)) AS DECIMAL(18,2)) AS final_revenue
FROM priced GROUP BY ALL
"""

# -- further network reports ----------------------------------------------------------

LATE_ADMISSION_LAG_SQL = """
WITH first AS (
  SELECT perf_date, ticket_id, price, show_id, company_id, hall_id, capacity, min(recorded_at) AS first_recorded
  FROM admissions GROUP BY ALL
),
lagged AS (SELECT hall_id, CAST(date_trunc('month', perf_date) AS DATE) AS month,
                  datediff('day', perf_date, CAST(first_recorded AS DATE)) AS lag FROM first)
SELECT hall_id, month, CAST(count(*) AS BIGINT) AS seats,
       CAST(count(*) FILTER (WHERE lag <= 0) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE lag > 0 AND lag <= 7) AS BIGINT) AS late_week,
       CAST(count(*) FILTER (WHERE lag > 7 AND lag <= 30) AS BIGINT) AS late_month,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_over_month,
       CAST(max(greatest(lag, 0)) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY ALL
"""

DONOR_DEPENDENCY_SQL = f"""
WITH {DONATION_POSTINGS_CTE},
{BOX_OFFICE_CTE},
pp AS (SELECT DISTINCT perf_date, show_id, company_id, hall_id, capacity, travel, fees, global_price, production
       FROM performances),
credits AS (
  SELECT company_id, year(perf_date) AS year, 0 AS donation, 0 AS box_office, coalesce(abs(global_price), 0) AS fees
  FROM pp WHERE hall_id <> company_id
  UNION ALL SELECT company_id, year(posting_date), amount, 0, 0 FROM don_postings
  UNION ALL SELECT hall_id, year(posting_date), 0, revenue, 0 FROM box
),
sums AS (SELECT company_id, year, sum(donation) AS d, sum(box_office) AS b, sum(fees) AS f FROM credits
         WHERE company_id IN (SELECT company_id FROM companies) GROUP BY ALL)
SELECT company_id, CAST(year AS INTEGER) AS year, CAST(d AS DECIMAL(18,2)) AS donation,
       CAST(b AS DECIMAL(18,2)) AS box_office, CAST(f AS DECIMAL(18,2)) AS touring_fees,
       CASE WHEN d + b + f <> 0 THEN CAST(CAST(d AS DECIMAL(18,2)) AS DOUBLE)
            / CAST(CAST(d + b + f AS DECIMAL(18,2)) AS DOUBLE) END AS donation_share
FROM sums
"""

# -- planning and settlement ----------------------------------------------------------

RECONCILE_TICKET_SALES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets), p AS (SELECT DISTINCT * FROM payments),
a AS (SELECT DISTINCT perf_date, ticket_id, price, show_id, company_id, hall_id, capacity FROM admissions),
every AS (
  SELECT 't' AS kind, ticket_id, price, show_id, company_id, NULL AS day FROM t
  UNION ALL SELECT 'p', ticket_id, price, show_id, company_id, paid_date FROM p
  UNION ALL SELECT 'a', ticket_id, price, show_id, company_id, perf_date FROM a
),
sold AS (
  SELECT ticket_id, count(*) FILTER (WHERE kind = 't') AS t, count(*) FILTER (WHERE kind = 'p') AS p, count(*) FILTER (WHERE kind = 'a') AS a,
         min(day) FILTER (WHERE kind = 'p') AS paid_on, max(day) FILTER (WHERE kind = 'a') AS played_on, count(DISTINCT price) AS prices,
         count(DISTINCT CASE WHEN show_id IS NOT NULL AND company_id IS NOT NULL THEN show_id || '/' || company_id END) AS productions,
         CAST(coalesce(sum(price) FILTER (WHERE kind = 'a'), 0) AS DECIMAL(18,2)) AS due,
         CAST(coalesce(sum(price) FILTER (WHERE kind = 'p'), 0) AS DECIMAL(18,2)) AS paid
  FROM every WHERE ticket_id IS NOT NULL GROUP BY ticket_id
)
SELECT ticket_id, 'no_ticket' AS issue, due, paid FROM sold WHERE t = 0
UNION ALL SELECT ticket_id, 'conflicting_ticket', due, paid FROM sold WHERE t > 1
UNION ALL SELECT ticket_id, 'unpaid', due, paid FROM sold WHERE p = 0
UNION ALL SELECT ticket_id, 'paid_again', due, paid FROM sold WHERE p > 1
UNION ALL SELECT ticket_id, 'no_seat', due, paid FROM sold WHERE a = 0
UNION ALL SELECT ticket_id, 'several_seats', due, paid FROM sold WHERE a > 1
UNION ALL SELECT ticket_id, 'late_payment', due, paid FROM sold WHERE paid_on > played_on
UNION ALL SELECT ticket_id, 'mixed_price', due, paid FROM sold WHERE prices > 1
UNION ALL SELECT ticket_id, 'mixed_show', due, paid FROM sold WHERE productions > 1
"""

SHOW_PRICE_ELASTICITY_SQL = f"""
WITH {DYNAMIC_PRICES_CTE},
nights AS (
  SELECT show_id, company_id, price, perf_date, hall_id, count(*) AS n, sum(CAST(round(price * factor, 2) AS DECIMAL(15,2))) AS paid,
         count(*) FILTER (WHERE factor = 1.00) AS s100, count(*) FILTER (WHERE factor = 0.80) AS s080,
         count(*) FILTER (WHERE factor = 0.70) AS s070, count(*) FILTER (WHERE factor = 0.50) AS s050
  FROM priced GROUP BY ALL
),
points AS (SELECT *, CASE WHEN paid > 0 THEN ln(CAST(CAST(paid * 100 AS BIGINT) AS DOUBLE) / n) END AS x, ln(n) AS y FROM nights)
SELECT show_id, company_id, price, CAST(count(*) AS BIGINT) AS performances, CAST(sum(n) AS BIGINT) AS seats,
       CAST(sum(s100) AS BIGINT) AS seats_100, CAST(sum(s080) AS BIGINT) AS seats_080,
       CAST(sum(s070) AS BIGINT) AS seats_070, CAST(sum(s050) AS BIGINT) AS seats_050,
       CASE WHEN min(x) < max(x) THEN round(regr_slope(y, x), 6) END AS elasticity
FROM points GROUP BY ALL
"""

# -- upkeep of the stored tables ------------------------------------------------------

FORGET_INACTIVE_CUSTOMERS_SQL = """
WITH days AS (SELECT ticket_id, paid_date AS day FROM payments UNION ALL SELECT ticket_id, perf_date FROM admissions)
SELECT t.customer_id, max(d.day) AS last_seen, count(DISTINCT t.ticket_id) AS tickets
FROM tickets t LEFT JOIN days d USING (ticket_id)
WHERE t.customer_id IN (SELECT customer_id FROM customers)
GROUP BY t.customer_id HAVING max(d.day) < DATE '2019-01-01'
"""

REPAIR_THEATRE_TABLES_SQL = r"""
WITH cells AS (
  SELECT 'halls' AS table_name, 'hall_name' AS column_name, hall_name AS old_value FROM halls
  UNION ALL SELECT 'halls', 'city', city FROM halls
  UNION ALL SELECT 'companies', 'company_name', company_name FROM companies
  UNION ALL SELECT 'shows', 'show_name', show_name FROM shows
  UNION ALL SELECT 'customers', 'customer_name', customer_name FROM customers
  UNION ALL SELECT 'customers', 'status', status FROM customers
  UNION ALL SELECT 'tickets', 'tariff', tariff FROM tickets
  UNION ALL SELECT 'tickets', 'status', status FROM tickets
  UNION ALL SELECT 'donors', 'donor_name', donor_name FROM donors
),
tidied AS (SELECT *, trim(regexp_replace(nfc_normalize(old_value), '\s+', ' ', 'g')) AS tidy FROM cells WHERE old_value IS NOT NULL),
spellings AS (SELECT column_name, tidy, count(*) AS uses FROM tidied GROUP BY ALL),
texts AS (
  SELECT table_name, t.column_name, old_value,
         CASE WHEN t.column_name IN ('show_name', 'city', 'tariff', 'status')
              THEN (SELECT s.tidy FROM spellings s WHERE s.column_name = t.column_name AND lower(s.tidy) = lower(t.tidy)
                    ORDER BY uses DESC, s.tidy LIMIT 1)
              ELSE tidy END AS new_value
  FROM (SELECT DISTINCT * FROM tidied) t
),
nights AS (SELECT perf_date, show_id, company_id, hall_id,
                  CASE WHEN count(capacity) = count(*) AND min(capacity) = max(capacity) THEN min(capacity) END AS held
           FROM performances GROUP BY ALL),
filed AS (
  SELECT a.perf_date, a.capacity, a.show_id, a.company_id, a.hall_id,
         CASE WHEN s.perf_date IS NULL AND (e.perf_date IS NULL) <> (l.perf_date IS NULL)
              THEN coalesce(e.perf_date, l.perf_date) ELSE a.perf_date END AS new_date
  FROM admissions a
  LEFT JOIN nights s ON s.perf_date = a.perf_date AND s.show_id = a.show_id AND s.company_id = a.company_id AND s.hall_id = a.hall_id
  LEFT JOIN nights e ON e.perf_date = a.perf_date - 1 AND e.show_id = a.show_id AND e.company_id = a.company_id AND e.hall_id = a.hall_id
  LEFT JOIN nights l ON l.perf_date = a.perf_date + 1 AND l.show_id = a.show_id AND l.company_id = a.company_id AND l.hall_id = a.hall_id
),
seats AS (
  SELECT f.perf_date, f.new_date, f.capacity, n.held
  FROM filed f LEFT JOIN nights n ON n.perf_date = f.new_date AND n.show_id = f.show_id AND n.company_id = f.company_id AND n.hall_id = f.hall_id
)
SELECT table_name, column_name, old_value, new_value, count(*) AS rows
FROM cells JOIN texts USING (table_name, column_name, old_value) WHERE old_value <> new_value GROUP BY ALL
UNION ALL
SELECT 'admissions', 'perf_date', CAST(perf_date AS VARCHAR), CAST(new_date AS VARCHAR), count(*) FROM seats WHERE new_date <> perf_date GROUP BY ALL
UNION ALL
SELECT 'admissions', 'capacity', CAST(capacity AS VARCHAR), CAST(held AS VARCHAR), count(*) FROM seats WHERE held <> capacity GROUP BY ALL
"""
