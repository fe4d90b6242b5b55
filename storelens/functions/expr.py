"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation. Conventions:

* Money is carried as ``DECIMAL`` while it is summed, so totals do not depend
  on partition order, and cast to ``DOUBLE`` only at the edge.
* ``half_up`` rounds half away from zero (SQL ``ROUND`` on numerics);
  ``half_even`` rounds half to even (banker's rounding, as data-frame
  libraries do). Both work on the decimal form of the value.
* Division never raises: ``ratio`` yields NULL on a zero or NULL divisor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Prices carry at most a few decimals; 4 keeps them exact.
PRICE = DecimalType(16, 4)
MONEY = DecimalType(38, 6)

_EDGE_SPACE = r"^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text for case-insensitive comparisons."""
    return F.lower(strip(c))


def status_is(c: str | Column, value: str) -> Column:
    """Status equals ``value`` once trimmed and compared case-insensitively."""
    return F.coalesce(norm_text(c) == F.lit(value.lower()), F.lit(False))


def flag(cond: Column) -> Column:
    """Boolean condition as a 0/1 integer; NULL counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero, as a double."""
    return F.round(col(c), places).cast("double")


def half_even(c: str | Column, places: int = 2) -> Column:
    """Round half to even, as a double."""
    return F.bround(col(c), places).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    return ratio(num, den) * F.lit(100.0)


def growth_pct(cur: str | Column, prev: str | Column) -> Column:
    """``(cur - prev) / prev * 100``; NULL when ``prev`` is NULL or 0."""
    return pct(col(cur).cast("double") - col(prev).cast("double"), prev)


def price(c: str | Column) -> Column:
    return col(c).cast(PRICE)


def line_value(qty: str | Column = "quantity", unit_price: str | Column = "unit_price",
               discount: str | Column = "discount_pct") -> Column:
    """Exact ``quantity * unit_price * (1 - discount/100)`` as a decimal.

    NULL when the price is NULL.
    """
    units = col(qty).cast("long") * (F.lit(100) - col(discount).cast("long"))
    return (price(unit_price) * units.cast(DecimalType(20, 0)) / F.lit(100)).cast(MONEY)


def gross_value(qty: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact ``quantity * unit_price`` as a decimal."""
    return (price(unit_price) * col(qty).cast(DecimalType(20, 0))).cast(MONEY)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a DATE."""
    return F.trunc(col(c).cast("date"), "month")


def month_label(c: str | Column) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(col(c).cast("date"), "yyyy-MM")


def quarter_label(c: str | Column) -> Column:
    """``Q1`` .. ``Q4`` without the year."""
    return F.concat(F.lit("Q"), F.quarter(col(c).cast("date")).cast("string"))


def month_index(c: str | Column) -> Column:
    """``year * 12 + month``, for whole-month differences."""
    d = col(c).cast("date")
    return F.year(d) * 12 + F.month(d)


def parse_loose_date(c: str | Column) -> Column:
    """Date from ``yyyy-MM-dd`` or ``yyyy/MM/dd`` text; NULL otherwise."""
    s = strip(c)
    return F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date")
    ).when(
        s.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_timestamp(s, F.lit("yyyy/MM/dd")).cast("date")
    )


def capitalize(c: str | Column) -> Column:
    """Strip white space, then first letter upper case and the rest lower."""
    s = strip(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, F.lit(2), F.length(s))))


def right_closed_bins(c: str | Column, edges: Sequence[float], labels: Sequence[str],
                      open_top: bool = False) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding ``c``.

    NULL below the first edge (the first edge itself is excluded) and above the
    last, unless ``open_top``, in which case everything above the last inner
    edge falls into the final label.
    """
    x = col(c)
    expr = None
    n = len(labels)
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1] if i + 1 < len(edges) else None
        cond = x > F.lit(lo)
        if hi is not None and not (open_top and i == n - 1):
            cond = cond & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def ordered_buckets(c: str | Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """First label whose upper bound holds ``c`` (``c <= bound``); last label otherwise.

    A NULL value falls into the last label, as an SQL ``CASE ... ELSE`` does.
    """
    x = col(c)
    expr = None
    for bound, label in zip(bounds, labels[:-1]):
        cond = x <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def label_order(c: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of ``c`` in ``labels``."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), col(c)).cast("int")


def severity(dev: str | Column, critical: float = 40.0, warning: float = 20.0) -> Column:
    a = F.abs(col(dev))
    return (F.when(col(dev).isNull(), F.lit("critical"))
            .when(a >= critical, F.lit("critical"))
            .when(a >= warning, F.lit("warning"))
            .otherwise(F.lit("info")))


def arg_best(value: str | Column, key: str | Column, highest: bool = True) -> Column:
    """Aggregate: the ``key`` with the highest (or lowest) ``value``; ties to the smallest key.

    Rows with a NULL value are ignored.
    """
    v = col(value)
    k = col(key)
    order = F.struct((-v if highest else v).alias("v"), k.alias("k"))
    return F.min_by(k, F.when(v.isNotNull(), order))
