"""Per-series Pearson correlations and correlation-based rankings.

Each column pair uses the rows where both are non-null. The correlation is null if either is constant on those rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tillcast.functions.sql import aggregate, literal, quoted
from tillcast.operators.ranking import add_rank
from tillcast.operators.series import with_stats
from tillcast.session import spread

# Correlations are rounded to this many decimal places for ranking. Magnitudes below this precision are reported as 0.
_ROUNDING_DIGITS = 9


def correlation_matrix(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``(*keys, feature_a, feature_b, n, correlation)`` for every ordered pair of columns.

    Only one triangle of the matrix is computed; the other is mirrored from it.
    """
    return symmetrize_matrix(
        _correlate(df, keys, list(combinations_with_replacement(columns, 2))), keys
    )


def symmetrize_matrix(triangle_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the full matrix from one row per unordered pair of the column names ``_first`` and ``_second``."""
    pairs = "struct(_first AS feature_a, _second AS feature_b), struct(_second AS feature_a, _first AS feature_b)"
    with_exact_diagonal = (
        "if(_first = _second, sign(correlation), correlation) AS correlation"
    )
    return triangle_df.selectExpr(
        *keys, f"inline(array_distinct(array({pairs})))", "n", with_exact_diagonal
    )


def rank_features(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    columns: Sequence[str],
    digits: int | None = None,
) -> DataFrame:
    """Return ``(*keys, feature, n, correlation, place)``, ranked by descending signed correlation with the target.

    With ``digits``, a column is treated as constant if its values are equal when rounded to that many decimal places.
    This absorbs floating-point differences caused by summation order.
    """
    pairs = _correlate(df, keys, [(name, target) for name in columns], digits)
    return _rank(
        pairs.selectExpr(*keys, "_first AS feature", "n", "correlation"),
        keys,
        "feature",
    )


def rank_categories(
    df: DataFrame, keys: Sequence[str], target: str, column: str
) -> DataFrame:
    """Rank the 0/1 indicator of each non-null value of ``column``, as in ``rank_features``.

    ``n_with`` is the category's count out of ``n`` rows. An indicator's correlation can be derived from the rows where
    it is 1, so no indicator columns are built and ``column`` can have high cardinality.
    """
    stats = {
        f"_{function}": f"{function}({target})"
        for function in ("avg", "var_pop", "min", "max")
    }
    df_with_stats = with_stats(
        df.where(f"{target} IS NOT NULL"), keys, n="count(*)", **stats
    )
    pearson = f"try_divide(sum({target} - _avg), sqrt(count(*) * (n - count(*)) * max(_var_pop)))"
    correlations = aggregate(
        df_with_stats.where(f"{column} IS NOT NULL"),
        [*keys, column, "n"],
        n_with="count(*)",
        correlation=stabilize_correlation(pearson, "bool_or(_min < _max)"),
    )
    return _rank(correlations, keys, column)


def _correlate(
    df: DataFrame,
    keys: Sequence[str],
    pairs: list[tuple[str, str]],
    digits: int | None = None,
) -> DataFrame:
    """Compute one correlation per series and column pair, with the column names in ``_first`` and ``_second``.

    Pairs are exploded into rows instead of separate aggregates, which keeps the generated code small for any number of
    pairs. The data is first partitioned by series, so the exploded rows are aggregated in the same task and are never
    shuffled.
    """
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    left_indices, right_indices = (
        literal(names.index(name) for name in side) for side in zip(*pairs)
    )
    packed = df.selectExpr(
        *keys,
        f"array({', '.join(f'double({quoted(name)})' for name in names)}) AS _values",
    )
    exploded = (
        spread(packed, keys)
        .selectExpr("*", f"explode({literal(range(len(pairs)))}) AS _pair")
        .selectExpr(
            *keys,
            "_pair",
            f"_values[{left_indices}[_pair]] AS _a",
            f"_values[{right_indices}[_pair]] AS _b",
        )
    )

    def has_variance(column: str, other_column: str) -> str:
        low, high = (
            f"{function}(if({other_column} IS NULL, NULL, {column}))"
            for function in ("min", "max")
        )
        return (
            f"{low} < {high}"
            if digits is None
            else f"round({low}, {digits}) < round({high}, {digits})"
        )

    pearson = "try_divide(regr_sxy(_b, _a), sqrt(regr_sxx(_b, _a) * regr_syy(_b, _a)))"
    correlation = stabilize_correlation(
        pearson, f"{has_variance('_a', '_b')} AND {has_variance('_b', '_a')}"
    )
    return aggregate(
        exploded, [*keys, "_pair"], n="regr_count(_b, _a)", correlation=correlation
    ).selectExpr(
        *keys,
        f"{literal(names)}[{left_indices}[_pair]] AS _first",
        f"{literal(names)}[{right_indices}[_pair]] AS _second",
        "n",
        "correlation",
    )


def stabilize_correlation(pearson: str, has_variance: str) -> str:
    """Correct for floating-point error: return null for constant columns, snap near-zero to 0 and clamp to [-1, 1]."""
    clamped = f"if(abs({pearson}) > 1, sign({pearson}), {pearson})"
    return f"if({has_variance}, if(abs({pearson}) < 1e-{_ROUNDING_DIGITS}, 0, {clamped}), NULL)"


def _rank(df: DataFrame, keys: Sequence[str], tie_break: str) -> DataFrame:
    return add_rank(
        df, keys, f"round(correlation, {_ROUNDING_DIGITS}) DESC NULLS LAST, {tie_break}"
    )
