"""Each query against its DuckDB statement, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from compare import assert_same_rows, duck_rows, duckdb_over, spark_rows
from conftest import data_dir
from proscenium import jobs
from proscenium.operators import duckdb_sql as O
from proscenium.plans import duckdb_sql as P
from proscenium.streaming import duckdb_sql as S

CASES = {
    "tour_cities": (jobs.tour_cities, O.TOUR_CITIES_SQL),
    "ticket_prices_on": (jobs.ticket_prices_on, O.TICKET_PRICES_ON_SQL),
    "price_distribution": (jobs.price_distribution, O.PRICE_DISTRIBUTION_SQL),
    "tariff_distribution": (jobs.tariff_distribution, O.TARIFF_DISTRIBUTION_SQL),
    "average_load_factor": (jobs.average_load_factor, O.AVERAGE_LOAD_FACTOR_SQL),
    "average_load_factor_with_unsold": (jobs.average_load_factor_with_unsold, O.AVERAGE_LOAD_FACTOR_WITH_UNSOLD_SQL),
    "hall_yearly_utilization": (jobs.hall_yearly_utilization, O.HALL_YEARLY_UTILIZATION_SQL),
    "first_unsold_date": (jobs.first_unsold_date, O.FIRST_UNSOLD_DATE_SQL),
    "tickets_sold_if_funded": (jobs.tickets_sold_if_funded, O.TICKETS_SOLD_IF_FUNDED_SQL),
    "never_at_home": (jobs.never_at_home, O.NEVER_AT_HOME_SQL),
    "debut_at_home": (jobs.debut_at_home, O.DEBUT_AT_HOME_SQL),
    "debut_away": (jobs.debut_away, O.DEBUT_AWAY_SQL),
    "premiere_habit": (jobs.premiere_habit, O.PREMIERE_HABIT_SQL),
    "top_shows_by_performances": (jobs.top_shows_by_performances, O.TOP_SHOWS_BY_PERFORMANCES_SQL),
    "top_shows_by_capacity": (jobs.top_shows_by_capacity, O.TOP_SHOWS_BY_CAPACITY_SQL),
    "top_shows_by_seats_sold": (jobs.top_shows_by_seats_sold, O.TOP_SHOWS_BY_SEATS_SOLD_SQL),
    "top_shows_by_seats_sold_literal": (jobs.top_shows_by_seats_sold_literal, O.TOP_SHOWS_BY_SEATS_SOLD_LITERAL_SQL),
    "approx_top_shows_by_seats_sold": (jobs.approx_top_shows_by_seats_sold, O.APPROX_TOP_SHOWS_BY_SEATS_SOLD_SQL),
    "show_touring_footprint": (jobs.show_touring_footprint, O.SHOW_TOURING_FOOTPRINT_SQL),
    "sold_out_home": (jobs.sold_out_home, O.SOLD_OUT_HOME_SQL),
    "sold_out_touring": (jobs.sold_out_touring, O.SOLD_OUT_TOURING_SQL),
    "sold_out_host": (jobs.sold_out_host, O.SOLD_OUT_HOST_SQL),
    "actual_home": (jobs.actual_home, O.ACTUAL_HOME_SQL),
    "actual_touring": (jobs.actual_touring, O.ACTUAL_TOURING_SQL),
    "actual_host": (jobs.actual_host, O.ACTUAL_HOST_SQL),
    "actual_home_literal": (jobs.actual_home_literal, O.ACTUAL_HOME_LITERAL_SQL),
    "actual_touring_literal": (jobs.actual_touring_literal, O.ACTUAL_TOURING_LITERAL_SQL),
    "actual_host_literal": (jobs.actual_host_literal, O.ACTUAL_HOST_LITERAL_SQL),
    "performance_balances": (jobs.performance_balances, O.PERFORMANCE_BALANCES_SQL),
    "running_balance": (jobs.running_balance, O.RUNNING_BALANCE_SQL),
    "running_balance_without_tickets": (jobs.running_balance_without_tickets, O.RUNNING_BALANCE_WITHOUT_TICKETS_SQL),
    "first_red_date": (jobs.first_red_date, O.FIRST_RED_DATE_SQL),
    "first_permanent_red_date": (jobs.first_permanent_red_date, O.FIRST_PERMANENT_RED_DATE_SQL),
    "seats_to_avoid_red": (jobs.seats_to_avoid_red, O.SEATS_TO_AVOID_RED_SQL),
    "theatre_red_report": (jobs.theatre_red_report, P.THEATRE_RED_REPORT_SQL),
    "performance_postings": (jobs.performance_postings, O.PERFORMANCE_POSTINGS_SQL),
    "donation_postings": (jobs.donation_postings, O.DONATION_POSTINGS_SQL),
    "donation_postings_literal": (jobs.donation_postings_literal, O.DONATION_POSTINGS_LITERAL_SQL),
    "box_office_postings": (jobs.box_office_postings, O.BOX_OFFICE_POSTINGS_SQL),
    "build_ledger": (jobs.build_ledger, O.BUILD_LEDGER_SQL),
    "theatre_budgets": (jobs.theatre_budgets, O.THEATRE_BUDGETS_SQL),
    "refresh_company_budgets": (jobs.refresh_company_budgets, O.REFRESH_COMPANY_BUDGETS_SQL),
    "company_yearly_accounts": (jobs.company_yearly_accounts, O.COMPANY_YEARLY_ACCOUNTS_SQL),
    "hall_double_bookings": (jobs.hall_double_bookings, O.HALL_DOUBLE_BOOKINGS_SQL),
    "show_double_bookings": (jobs.show_double_bookings, O.SHOW_DOUBLE_BOOKINGS_SQL),
    "company_double_bookings": (jobs.company_double_bookings, O.COMPANY_DOUBLE_BOOKINGS_SQL),
    "tariff_violations": (jobs.tariff_violations, O.TARIFF_VIOLATIONS_SQL),
    "unknown_customer_tickets": (jobs.unknown_customer_tickets, O.UNKNOWN_CUSTOMER_TICKETS_SQL),
    "unknown_show_performances": (jobs.unknown_show_performances, O.UNKNOWN_SHOW_PERFORMANCES_SQL),
    "unknown_hall_performances": (jobs.unknown_hall_performances, O.UNKNOWN_HALL_PERFORMANCES_SQL),
    "normalize_cost_signs": (jobs.normalize_cost_signs, O.NORMALIZE_COST_SIGNS_SQL),
    "record_payments": (jobs.record_payments, O.RECORD_PAYMENTS_SQL),
    "dynamic_ticket_prices": (jobs.dynamic_ticket_prices, O.DYNAMIC_TICKET_PRICES_SQL),
    "dynamic_ticket_prices_literal": (jobs.dynamic_ticket_prices_literal, O.DYNAMIC_TICKET_PRICES_LITERAL_SQL),
    "discount_tier_summary": (jobs.discount_tier_summary, O.DISCOUNT_TIER_SUMMARY_SQL),
    "key_violations": (jobs.key_violations, P.KEY_VIOLATIONS_SQL),
    "foreign_key_violations": (jobs.foreign_key_violations, P.FOREIGN_KEY_VIOLATIONS_SQL),
    "column_violations": (jobs.column_violations, P.COLUMN_VIOLATIONS_SQL),
    "validate_catalog": (jobs.validate_catalog, P.VALIDATE_CATALOG_SQL),
    "load_theatre_tables": (jobs.load_theatre_tables, P.LOAD_THEATRE_TABLES_SQL),
    "append_theatre_tables": (jobs.append_theatre_tables, P.APPEND_THEATRE_TABLES_SQL),
    "ingest_performances": (jobs.ingest_performances, P.INGEST_PERFORMANCES_SQL),
    "ingest_tickets": (jobs.ingest_tickets, P.INGEST_TICKETS_SQL),
    "ingest_admissions": (jobs.ingest_admissions, P.INGEST_ADMISSIONS_SQL),
    "ingest_donations": (jobs.ingest_donations, P.INGEST_DONATIONS_SQL),
    "reject_summary": (jobs.reject_summary, P.REJECT_SUMMARY_SQL),
    "full_refresh": (jobs.full_refresh, P.FULL_REFRESH_SQL),
    "stream_budgets": (jobs.stream_budgets, S.STREAM_BUDGETS_SQL),
    "stream_box_office": (jobs.stream_box_office, S.STREAM_BOX_OFFICE_SQL),
    "late_admission_lag": (jobs.late_admission_lag, O.LATE_ADMISSION_LAG_SQL),
    "donor_dependency": (jobs.donor_dependency, O.DONOR_DEPENDENCY_SQL),
    "reconcile_ticket_sales": (jobs.reconcile_ticket_sales, O.RECONCILE_TICKET_SALES_SQL),
    "show_price_elasticity": (jobs.show_price_elasticity, O.SHOW_PRICE_ELASTICITY_SQL),
    "repair_theatre_tables": (jobs.repair_theatre_tables, O.REPAIR_THEATRE_TABLES_SQL),
    "forget_inactive_customers": (jobs.forget_inactive_customers, O.FORGET_INACTIVE_CUSTOMERS_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {"ticket_prices_on", "average_load_factor", "average_load_factor_with_unsold"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    want = duck_rows(duckdb_over(path), sql)
    assert_same_rows(got, want, f"{name} on {folder}")
    if name in ORDERED:
        key = {"ticket_prices_on": 0}.get(name, 2)
        assert [r[key] for r in got] == [r[key] for r in want]
