"""Runnable jobs: each takes a session and the folder holding the eleven
tables (``{path}/{table}.parquet``) and returns its result as a DataFrame.

Jobs that write (loads, ingests, the ledger, streams) write to a new folder
under the session's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proscenium.operators import accounting, booking, constraints, ledger, reports, rules
from proscenium.operators.elasticity import show_price_elasticity as price_elasticity
from proscenium.operators.forecasting import forecast_final_sales as final_sales
from proscenium.operators.outlook import budget_outlook as outlook
from proscenium.operators.recommendation import recommend_shows as recommend
from proscenium.operators.reconciliation import reconcile_ticket_sales as reconcile
from proscenium.operators.rescheduling import plan_return_visits as return_visits, reschedule_clashes as reschedule
from proscenium.operators.settlement import settle_touring_fees as settle, unpaid_fee_cascade as fee_cascade
from proscenium.plans import health, ingest, refresh, upkeep
from proscenium.session import run_dir
from proscenium.sources.store import TableStore
from proscenium.sources.tables import Tables, load_tables, table_path
from proscenium.streaming import booking_guard, box_office, budgets

AS_OF = "2022-01-01"


def _store(spark: SparkSession, job: str) -> tuple[TableStore, str]:
    root = run_dir(spark, job)
    return TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"


# -- scheduling and ticketing -----------------------------------------------------

def tour_cities(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.tour_cities(t.performances, t.halls, t.shows, t.companies)


def ticket_prices_on(spark: SparkSession, path: str) -> DataFrame:
    return reports.ticket_prices_on(Tables(spark, path).admissions)


def price_distribution(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.price_distribution(t.admissions, t.shows, t.companies)


def tariff_distribution(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.tariff_distribution(t.admissions, t.tickets, t.shows, t.companies)


def average_load_factor(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.average_load_factor(t.admissions, t.halls)


def average_load_factor_with_unsold(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.average_load_factor_with_unsold(t.performances, t.admissions, t.halls)


def hall_yearly_utilization(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.hall_yearly_utilization(t.performances, t.admissions)


def first_unsold_date(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.first_unsold_date(t.performances, t.admissions, t.companies)


def tickets_sold_if_funded(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.tickets_sold_if_funded(t.admissions, t.companies)


# -- network and popularity ---------------------------------------------------------

def never_at_home(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.never_at_home(t.performances, t.companies)


def debut_at_home(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.debut_at_home(t.performances, t.companies)


def debut_away(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.debut_away(t.performances, t.companies)


def premiere_habit(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.premiere_habit(t.performances, t.companies)


def top_shows_by_performances(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.top_shows_by_performances(t.performances, t.shows)


def top_shows_by_capacity(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.top_shows_by_capacity(t.performances, t.shows)


def top_shows_by_seats_sold(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.top_shows_by_seats_sold(t.admissions, t.shows, t.companies)


def top_shows_by_seats_sold_literal(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.top_shows_by_seats_sold_literal(t.performances, t.admissions, t.shows, t.companies)


def approx_top_shows_by_seats_sold(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_top_shows_by_seats_sold(Tables(spark, path).admissions)


def show_touring_footprint(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.show_touring_footprint(t.performances, t.halls)


# -- accounting -----------------------------------------------------------------------

def sold_out_home(spark: SparkSession, path: str) -> DataFrame:
    return accounting.sold_out_home(Tables(spark, path).performances)


def sold_out_touring(spark: SparkSession, path: str) -> DataFrame:
    return accounting.sold_out_touring(Tables(spark, path).performances)


def sold_out_host(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return accounting.sold_out_host(t.performances, t.companies)


def actual_home(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return accounting.actual_home(t.performances, t.admissions)


def actual_touring(spark: SparkSession, path: str) -> DataFrame:
    return accounting.actual_touring(Tables(spark, path).performances)


def actual_host(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return accounting.actual_host(t.performances, t.admissions, t.companies)


def actual_home_literal(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return accounting.actual_home_literal(t.admissions, t.performances, t.halls, t.shows, t.companies)


def actual_touring_literal(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return accounting.actual_touring_literal(t.admissions, t.performances, t.halls, t.shows, t.companies)


def actual_host_literal(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return accounting.actual_host_literal(t.admissions, t.performances, t.halls, t.shows, t.companies)


def performance_balances(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return accounting.performance_balances(t.performances, t.admissions)


def _no_ticket_balances(t: Tables) -> DataFrame:
    return accounting.balance_without_tickets(t.companies, t.performances, t.donations)


def first_red_date(spark: SparkSession, path: str) -> DataFrame:
    return accounting.first_red_date(_no_ticket_balances(Tables(spark, path)))


def first_permanent_red_date(spark: SparkSession, path: str) -> DataFrame:
    return accounting.first_permanent_red_date(_no_ticket_balances(Tables(spark, path)))


def seats_to_avoid_red(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return accounting.seats_to_avoid_red(_no_ticket_balances(t), t.companies, t.performances)


def theatre_red_report(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return health.theatre_red_report(t.companies, t.performances, t.donations, t.admissions, AS_OF)


# -- ledger ---------------------------------------------------------------------------

def performance_postings(spark: SparkSession, path: str) -> DataFrame:
    return ledger.performance_postings(Tables(spark, path).performances)


def donation_postings(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ledger.donation_postings(t.donations, t.companies)


def donation_postings_literal(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ledger.donation_postings_literal(t.donations, t.companies)


def box_office_postings(spark: SparkSession, path: str) -> DataFrame:
    return ledger.box_office_postings(Tables(spark, path).admissions)


def _full_ledger(t: Tables) -> DataFrame:
    return ledger.build_ledger(t.performances, t.donations, t.admissions, t.companies)


def build_ledger(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, _ = _store(spark, "build_ledger")
    refresh.write_ledger(store, t.performances, t.donations, t.admissions, t.companies)
    return store.read("ledger")


def theatre_budgets(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ledger.theatre_budgets(t.companies, _full_ledger(t), AS_OF)


def refresh_company_budgets(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, _ = _store(spark, "refresh_company_budgets")
    refresh.store_company_budgets(store, t.companies, _full_ledger(t), AS_OF)
    return store.read("companies")


def running_balance(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ledger.running_balance(t.companies, _full_ledger(t))


def running_balance_without_tickets(spark: SparkSession, path: str) -> DataFrame:
    return _no_ticket_balances(Tables(spark, path))


def company_yearly_accounts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ledger.company_yearly_accounts(t.companies, _full_ledger(t))


# -- rules and pricing --------------------------------------------------------------------

def hall_double_bookings(spark: SparkSession, path: str) -> DataFrame:
    return rules.hall_double_bookings(Tables(spark, path).performances)


def show_double_bookings(spark: SparkSession, path: str) -> DataFrame:
    return rules.show_double_bookings(Tables(spark, path).performances)


def company_double_bookings(spark: SparkSession, path: str) -> DataFrame:
    return rules.company_double_bookings(Tables(spark, path).performances)


def tariff_violations(spark: SparkSession, path: str) -> DataFrame:
    return rules.tariff_violations(Tables(spark, path).tickets)


def unknown_customer_tickets(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.unknown_customer_tickets(t.tickets, t.customers)


def unknown_show_performances(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.unknown_show_performances(t.performances, t.shows)


def unknown_hall_performances(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.unknown_hall_performances(t.performances, t.halls)


def normalize_cost_signs(spark: SparkSession, path: str) -> DataFrame:
    return rules.normalize_cost_signs(Tables(spark, path).performances)


def record_payments(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, _ = _store(spark, "record_payments")
    new = rules.record_payments(t.tickets, t.payments, AS_OF)
    store.write("payments", new, "append", token="record_payments")
    store.write("calendar", rules.calendar_with(t.calendar, AS_OF).join(t.calendar, "day", "left_anti"), "append", token="record_payments")
    return store.read("payments")


def dynamic_ticket_prices(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.dynamic_ticket_prices(t.admissions, t.payments)


def dynamic_ticket_prices_literal(spark: SparkSession, path: str) -> DataFrame:
    return rules.dynamic_ticket_prices_literal(Tables(spark, path).admissions, AS_OF)


def discount_tier_summary(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.discount_tier_summary(rules.dynamic_ticket_prices(t.admissions, t.payments))


def booking_acceptance_sequential(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return booking.booking_acceptance_sequential(t.performances, t.shows, t.halls)


# -- constraints ------------------------------------------------------------------------------

def key_violations(spark: SparkSession, path: str) -> DataFrame:
    return constraints.key_violations(load_tables(spark, path))


def foreign_key_violations(spark: SparkSession, path: str) -> DataFrame:
    return constraints.foreign_key_violations(load_tables(spark, path))


def column_violations(spark: SparkSession, path: str) -> DataFrame:
    return constraints.column_violations(load_tables(spark, path))


def validate_catalog(spark: SparkSession, path: str) -> DataFrame:
    store, _ = _store(spark, "validate_catalog")
    store.write("violations", constraints.validate_catalog(load_tables(spark, path)), "overwrite")
    return store.read("violations")


# -- loading and ingesting ----------------------------------------------------------------------

def load_theatre_tables(spark: SparkSession, path: str) -> DataFrame:
    store, _ = _store(spark, "load_theatre_tables")
    return refresh.load_theatre_tables(spark, path, store)


def append_theatre_tables(spark: SparkSession, path: str) -> DataFrame:
    """Load the tables, then append the same files again as a second batch."""
    store, _ = _store(spark, "append_theatre_tables")
    refresh.load_theatre_tables(spark, path, store)
    return refresh.append_theatre_tables(store, load_tables(spark, path), "append")


def full_refresh(spark: SparkSession, path: str) -> DataFrame:
    store, _ = _store(spark, "full_refresh")
    return refresh.full_refresh(spark, path, store, as_of=AS_OF)


def ingest_performances(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, _ = _store(spark, "ingest_performances")
    return ingest.ingest_performances(store, t.performances, t.shows, t.halls, batch_id=table_path(path, "performances"))


def ingest_tickets(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, _ = _store(spark, "ingest_tickets")
    return ingest.ingest_tickets(store, t.tickets, t.customers, t.shows, t.payments, t.calendar,
                                 batch_id=table_path(path, "tickets"), as_of=AS_OF)


def ingest_admissions(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, _ = _store(spark, "ingest_admissions")
    return ingest.ingest_admissions(store, t.admissions, t.tickets, t.halls, t.payments, batch_id=table_path(path, "admissions"))


def ingest_donations(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, _ = _store(spark, "ingest_donations")
    return ingest.ingest_donations(store, t.donations, t.donors, t.companies, batch_id=table_path(path, "donations"))


def ingest_next_delivery(spark: SparkSession, path: str, until: str = "2017-01-01") -> DataFrame:
    """Decisions on a second delivery: home bookings and the seats recorded before ``until`` came with the first, all others follow."""
    t = load_tables(spark, path)
    store, _ = _store(spark, "ingest_next_delivery")
    first = {"performances": F.col("hall_id") == F.col("company_id"), "admissions": F.col("recorded_at") < F.lit(until).cast("timestamp")}
    part = lambda name, came: t[name].where(F.coalesce(first[name], F.lit(False)) == came)
    ingest.ingest_delivery(store, part("performances", True), part("admissions", True), t, "first")
    return ingest.ingest_delivery(store, part("performances", False), part("admissions", False), t, "second")


def repair_theatre_tables(spark: SparkSession, path: str) -> DataFrame:
    """Changes made in repaired copies of the tables; the files under ``path`` stay as delivered."""
    names = ("halls", "companies", "shows", "customers", "tickets", "performances", "admissions", "donors")
    store, _ = _store(spark, "repair_theatre_tables")
    return upkeep.repair_theatre_tables(load_tables(spark, path, names=names), store)


def forget_inactive_customers(spark: SparkSession, path: str, cutoff: str = "2019-01-01") -> DataFrame:
    """Load the tables into a store, then remove customers last seen before ``cutoff`` from it."""
    store, _ = _store(spark, "forget_inactive_customers")
    refresh.append_theatre_tables(store, load_tables(spark, path, names=("customers", "tickets", "payments", "admissions")))
    return upkeep.forget_inactive_customers(store, cutoff)


def reject_summary(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ingest.reject_summary({
        "performances": ingest.check_performances(t.performances, t.shows, t.halls),
        "tickets": ingest.check_tickets(t.tickets, t.customers, t.shows),
        "admissions": ingest.check_admissions(t.admissions, t.tickets, t.halls, t.payments),
        "donations": ingest.check_donations(t.donations, t.donors, t.companies),
    })


# -- streams ----------------------------------------------------------------------------------------

def stream_budgets(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, checkpoint = _store(spark, "stream_budgets")
    budgets.run_stream_budgets(spark, table_path(path, "performances") + "*", table_path(path, "donations") + "*", t.companies,
                               store, checkpoint, AS_OF)
    return budgets.current_budgets(store, t.companies)


def stream_box_office(spark: SparkSession, path: str) -> DataFrame:
    store, checkpoint = _store(spark, "stream_box_office")
    box_office.run_stream_box_office(spark, table_path(path, "admissions") + "*", store, checkpoint)
    return box_office.streamed_box_office(store)


def stream_booking_guard(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    store, checkpoint = _store(spark, "stream_booking_guard")
    booking_guard.run_stream_booking_guard(spark, table_path(path, "performances") + "*", t.shows, t.halls, store, checkpoint)
    return booking_guard.guard_decisions(store)


# -- further network reports -------------------------------------------------------------------------

def late_admission_lag(spark: SparkSession, path: str) -> DataFrame:
    return reports.late_admission_lag(Tables(spark, path).admissions)


def donor_dependency(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ledger.donor_dependency(t.companies, t.performances, t.donations, t.admissions)


def hall_booking_pressure(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return booking.hall_booking_pressure(t.performances, booking.booking_acceptance_sequential(t.performances, t.shows, t.halls))


# -- planning and settlement ---------------------------------------------------------------------------

def reschedule_clashes(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reschedule(t.performances, t.shows, t.halls, t.calendar)


def plan_return_visits(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return return_visits(t.performances, t.admissions, t.shows, t.halls, t.calendar)


def budget_outlook(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return outlook(t.companies, t.performances, t.donations, t.admissions)


def recommend_shows(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return recommend(t.tickets, t.customers, t.performances)


def settle_touring_fees(spark: SparkSession, path: str) -> DataFrame:
    return settle(Tables(spark, path).performances)


def unpaid_fee_cascade(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return fee_cascade(t.companies, t.performances, t.donations)


def forecast_final_sales(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return final_sales(t.performances, t.admissions, t.payments)


def reconcile_ticket_sales(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reconcile(t.tickets, t.payments, t.admissions)


def show_price_elasticity(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return price_elasticity(rules.dynamic_ticket_prices(t.admissions, t.payments))
