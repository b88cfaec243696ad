"""One row per theatre on its financial health.

The report joins, per company, its budget as of a day, when it would go red
without ticket sales and when for good, its first unsold night and the seats
that would cover the shortfall. Every part is one of the accounting
operators. The ledger, one row per theatre, day and kind, is computed once and
saved; budgets, red dates and the shortfall all come from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proscenium.operators import accounting, ledger, reports
from proscenium.session import checkpointed


def theatre_red_report(companies: DataFrame, performances: DataFrame, donations: DataFrame, admissions: DataFrame,
                       as_of="2022-01-01", expected_revenue=2000, price=25) -> DataFrame:
    full = checkpointed(ledger.build_ledger(performances, donations, admissions, companies))
    budgets = ledger.theatre_budgets(companies, full, as_of).select("company_id", "budget")
    balances = ledger.running_balance(companies, full.filter("kind <> 'box_office'"))
    red = accounting.first_red_date(balances)
    permanent = accounting.first_permanent_red_date(balances, expected_revenue)
    unsold = reports.first_unsold_date(performances, admissions, companies).select(
        F.col("hall_id").alias("company_id"), "first_unsold_date"
    )
    cover = accounting.seats_to_avoid_red(balances, companies, performances, price)
    return (
        companies.select("company_id")
        .join(budgets, "company_id", "left")
        .join(red, "company_id", "left")
        .join(permanent, "company_id", "left")
        .join(unsold, "company_id", "left")
        .join(cover, "company_id", "left")
        .select(
            "company_id", "budget", "first_red_date", "first_permanent_red_date", "first_unsold_date",
            "shortfall", "tickets_needed", "enough",
        )
    )
