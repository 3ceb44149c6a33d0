"""Currency, rounding, clipping and forecast error expressions. Nulls propagate unless documented otherwise."""

from __future__ import annotations

from tillcast.functions.sql import literal


def sum_or_zero(amount: str, where: str | None = None) -> str:
    """Sum the non-null amounts, optionally filtered by ``where``. Return 0 if there are none."""
    return f"coalesce(sum({amount}){f' FILTER (WHERE {where})' if where else ''}, 0)"


def exact_mean(value: str) -> str:
    """Average values as decimals so the result is independent of row order. Values must be below ten billion."""
    return f"double(avg(try_cast({value} AS decimal(28, 18))))"


def to_euros(cents: str) -> str:
    """Convert integer cents to euros. Sum before converting so totals are independent of summation order."""
    return f"(({cents}) / 100)"


def to_cents(euros: str) -> str:
    """Convert a ``to_euros`` amount back to integer cents for exact sums and comparisons."""
    return f"bigint(rint(({euros}) * 100))"


def expected_amount(amount: str, probability: str) -> str:
    """Weight an amount, such as forecast rainfall, by its probability."""
    return f"(({amount}) * ({probability}))"


def round_half_even(value: str, digits: int = 0) -> str:
    """Round half to even (banker's rounding), matching NumPy and pandas."""
    return f"(rint(({value}) * {10**digits}) / {10**digits})"


def round_aggregate(value: str, digits: int = 0) -> str:
    """Apply ``round_half_even`` to a sum or mean whose floating-point error depends on summation order.

    The error is rounded off first so that ties round the same way on every run.
    """
    return f"(rint({round_half_even(f'({value}) * {10**digits}', 8)}) / {10**digits})"


def truncate(value: str) -> str:
    """Truncate toward zero to an integer."""
    return f"try_cast({value} AS bigint)"


def clip_lower(value: str, lower: float) -> str:
    """Clip to a minimum of ``lower``. Unlike ``greatest``, this preserves nulls."""
    return f"if({value} < {literal(lower)}, {literal(lower)}, {value})"


def error_columns(predicted: str, actual: str) -> dict[str, str]:
    """Return signed and absolute errors, in units and as a percentage of ``actual`` (null when ``actual`` is 0)."""
    error = f"({predicted} - ({actual}))"
    pct_error = f"try_divide(100 * {error}, {actual})"
    return {
        "error": error,
        "abs_error": f"abs({error})",
        "pct_error": pct_error,
        "abs_pct_error": f"abs({pct_error})",
    }
