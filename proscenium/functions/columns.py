"""Column expressions and small frame helpers shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proscenium.schema import AMOUNT, FACTOR, MONEY, PERF

ADMISSION_COLUMNS = ["perf_date", "ticket_id", "price", "show_id", "company_id", "hall_id", "capacity"]
TICKET_KEY = ["ticket_id", "price", "show_id", "company_id"]
PERFORMANCE_KEY = ["perf_date", "show_id", "company_id", "hall_id", "capacity"]
AMOUNT_COLUMNS = ["travel", "fees", "global_price", "production"]

# Full price per customer status, as the ticketing rule defines it.
TARIFF_PRICES: dict[str, int] = {
    "normal": 25,
    "elderly": 20,
    "student": 15,
    "unemployed": 15,
    "child": 10,
}

FULL_PRICE = 25


def distinct_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions equal in every column but ``recorded_at`` count once.

    Replays of a seat assignment differ only in their arrival time, so the
    seat itself is the seven other columns.
    """
    return admissions.select(*ADMISSION_COLUMNS).dropDuplicates()


def amount(col: Column | str) -> Column:
    """Cast to the ledger's ``decimal(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(AMOUNT)


def factor(value: float) -> Column:
    return F.lit(value).cast(FACTOR)


def is_home(company: str = "company_id", hall: str = "hall_id") -> Column:
    return F.col(hall) == F.col(company)


def normalized_amounts(home: Column | None = None) -> dict[str, Column]:
    """Amounts with the signs a performance's situation implies.

    Costs become negative and the touring fee positive. At home there is no
    travel and no fee, so those become 0 even when missing. Applying the
    expressions twice changes nothing.
    """
    h = is_home() if home is None else home
    return {
        "travel": F.when(h, F.lit(0).cast(MONEY)).otherwise(-F.abs("travel")).cast(MONEY),
        "fees": (-F.abs("fees")).cast(MONEY),
        "global_price": F.when(h, F.lit(0).cast(MONEY)).otherwise(F.abs("global_price")).cast(MONEY),
        "production": (-F.abs("production")).cast(MONEY),
    }


def _exact_div(num: Column, den: Column) -> Column:
    """Floor of ``num / den`` for non-negative decimals, computed exactly.

    Decimal division rounds its result to a fixed scale before ``floor``
    could see it; subtracting the remainder first keeps the quotient exact.
    """
    return ((num - num % den) / den).cast("decimal(38,0)")


def half_up_mean_hundredths(total_scaled: Column, n: Column, scale_digits: int = 18) -> Column:
    """Round ``total_scaled / (n * 10**scale_digits)`` half up to hundredths.

    ``total_scaled`` is a sum of values already multiplied by
    ``10**scale_digits``. Integer arithmetic in ``decimal(38,0)`` keeps the
    rounding exact where floating point would round 0.285 down.
    """
    unit = F.lit(10**scale_digits).cast("decimal(38,0)")
    nn = n.cast("decimal(38,0)")
    num = total_scaled.cast("decimal(38,0)") * F.lit(200).cast("decimal(38,0)") + nn * unit
    den = nn * unit * F.lit(2).cast("decimal(38,0)")
    hundredths = _exact_div(num, den)
    return F.when(n > 0, (hundredths.cast("decimal(12,2)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(10,2)"))


def scaled_ratio(numerator: Column, denominator: Column, scale_digits: int = 22) -> Column:
    """``numerator * 10**scale_digits / denominator``, rounded to the nearest; null when the denominator is 0."""
    num = numerator.cast("decimal(38,0)") * F.lit(str(2 * 10**scale_digits)).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    return F.when(denominator != 0, _exact_div(num + den, den * F.lit(2).cast("decimal(38,0)")))


def between_dates(col: str, start, end) -> Column:
    """Inclusive date range; ``None`` on either side leaves it open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return cond


def perf_sales(admissions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Seats sold and ticket revenue per performance key over distinct admissions."""
    k = keys or PERF
    return (
        distinct_admissions(admissions)
        .groupBy(*k)
        .agg(F.count(F.lit(1)).alias("seats_sold"), amount(F.sum("price")).alias("ticket_income"))
    )
