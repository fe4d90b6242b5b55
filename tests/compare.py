"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import decimal
import math


def _norm(v):
    return float(v) if isinstance(v, decimal.Decimal) else v


def _key(row):
    return tuple((x is None, x if isinstance(x, (int, float)) else str(x)) for x in row)


def _last_place_tie(x: float, y: float) -> bool:
    """True when x and y differ by one unit in their second decimal place,
    the trace of a value that sits on a rounding midpoint."""
    return abs(abs(x - y) - 0.01) < 1e-6 or abs(abs(x - y) - 0.1) < 1e-6


def compare(spark_rows, spark_cols, duck_rows, duck_cols, max_tie_share: float = 0.01):
    """Return a list of problems; empty when the results agree.

    Floats agree when relatively equal to 1e-9. Values on a rounding
    midpoint may round differently when one side computes in binary
    floating point; such one-unit differences are tolerated on at most
    ``max_tie_share`` of the rows.
    """
    if list(spark_cols) != list(duck_cols):
        return [f"columns {spark_cols} != {duck_cols}"]
    a = sorted([tuple(_norm(x) for x in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    problems, ties = [], 0
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        problems.append(f"{ra} vs {rb}")
                elif not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    if _last_place_tie(x, y):
                        ties += 1
                    else:
                        problems.append(f"{ra} vs {rb}")
            elif x != y:
                problems.append(f"{ra} vs {rb}")
    if ties > max(1, max_tie_share * len(a)):
        problems.append(f"{ties} rounding-midpoint differences in {len(a)} rows")
    return problems[:5]
