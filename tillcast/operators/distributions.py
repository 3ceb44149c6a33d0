"""Aggregations for histograms, heatmaps and density plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tillcast.functions.sql import aggregate, with_columns, literal
from tillcast.operators.joins import join_on_common_columns
from tillcast.operators.series import with_stats
from tillcast.session import materialize, spread

# Prevents floating-point error from putting a value on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-9
# Binning at this resolution changes a kernel by less than 1% of its height, up to eight bandwidths away.
_CELLS_PER_BANDWIDTH = 32
_SCOTT_BANDWIDTH = "(_std * pow(n, -0.2D))"


def histogram(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bins: int
) -> DataFrame:
    """Return ``(*keys, feature, bin, lo, hi, n)``: counts in equal-width bins between each series' min and max.

    Empty bins are included. A value on an inner edge goes in the upper bin, and a constant column in the first bin.
    """
    bin_structs = ", ".join(
        f"struct({literal(name)} AS feature, _lo_{name} AS lo, _hi_{name} AS hi, {_bin_number(df, name, bins)} AS _bin)"
        for name in columns
    )
    binned = _with_min_max(df, keys, columns).selectExpr(
        *keys, f"inline(array({bin_structs}))"
    )
    bin_counts = ", ".join(
        f"struct({number} AS bin, count_if(_bin = {number}) AS n)"
        for number in range(1, bins + 1)
    )
    counts = aggregate(
        binned,
        [*keys, "feature"],
        lo="min(lo)",
        hi="max(hi)",
        _counts=f"array({bin_counts})",
    )
    return counts.selectExpr("*", "inline(_counts)").selectExpr(
        *keys, "feature", "bin", "lo", "hi", "n"
    )


def density_grid(
    df: DataFrame, x: str, y: str, bins: tuple[int, int] = (50, 50)
) -> DataFrame:
    """Return ``(<x>_bin, <y>_bin, n)``: the non-empty bins of a 2D histogram over the range of two numeric columns."""
    bin_exprs = [
        f"{_bin_number(df, name, n_bins)} AS {name}_bin"
        for name, n_bins in zip((x, y), bins)
    ]
    points = df.where(f"{x} IS NOT NULL AND {y} IS NOT NULL")
    return aggregate(_with_min_max(points, (), (x, y)), bin_exprs, n="count(*)")


def kernel_density(
    df: DataFrame, keys: Sequence[str], column: str, n_points: int = 200
) -> DataFrame:
    """Compute each series' exact Gaussian kernel density at evenly spaced points ``x`` between its min and max.

    The bandwidth follows Scott's rule. A series with fewer than two distinct values produces no rows.
    """
    values = spread(
        df.where(f"{column} IS NOT NULL").selectExpr(
            *keys, f"{column} AS _value", "1 AS _weight"
        ),
        keys,
    )
    df_with_stats = with_stats(
        values,
        keys,
        n="count(*)",
        _std="stddev(_value)",
        _lo="min(_value)",
        _hi="max(_value)",
    )
    return _sum_kernels(df_with_stats, keys, n_points)


def binned_kernel_density(
    df: DataFrame, keys: Sequence[str], column: str, n_points: int = 200
) -> DataFrame:
    """Approximate ``kernel_density`` to within 1% of the peak density, for groups of any size.

    Values are first grouped into cells much narrower than the bandwidth, each represented by its weighted mean. Kernels
    are then summed over the cells, whose number grows only with the fifth root of the row count.
    """
    non_null_df = df.where(f"{column} IS NOT NULL")
    counts = materialize(
        aggregate(non_null_df, [*keys, f"{column} AS _value"], _weight="count(*)")
    )
    weighted_mean = "sum(_value * _weight) / sum(_weight)"
    stats = aggregate(
        join_on_common_columns(
            counts, aggregate(counts, keys, _mean=weighted_mean), "inner"
        ),
        keys,
        n="sum(_weight)",
        _std="sqrt(try_divide(sum(_weight * pow(_value - _mean, 2)), sum(_weight) - 1))",
        _lo="min(_value)",
        _hi="max(_value)",
    )
    cell_expr = f"floor(try_divide({_CELLS_PER_BANDWIDTH} * (_value - _lo), {_SCOTT_BANDWIDTH})) AS _cell"
    counts_with_stats = join_on_common_columns(counts, stats, "inner")
    cells = aggregate(
        counts_with_stats,
        [*stats.columns, cell_expr],
        _value=weighted_mean,
        _weight="sum(_weight)",
    )
    return _sum_kernels(spread(cells, [*keys, "_cell"]), keys, n_points)


def _sum_kernels(values: DataFrame, keys: Sequence[str], n_points: int) -> DataFrame:
    """Sum weighted kernels at each grid point. Exploded rows are aggregated in the same task, before any shuffle."""
    kernels = with_columns(values.where("_lo < _hi"), bandwidth=_SCOTT_BANDWIDTH)
    exploded = with_columns(kernels, point_no=f"explode(sequence(1, {n_points}))")
    grid_df = with_columns(
        exploded, x=f"_lo + (_hi - _lo) * (point_no - 1) / {n_points - 1}"
    )
    weighted_kernel = (
        "_weight * exp((x - _value) * (x - _value) / (-2 * bandwidth * bandwidth))"
    )
    return aggregate(
        grid_df,
        [*keys, "point_no"],
        n="max(n)",
        x="max(x)",
        bandwidth="max(bandwidth)",
        density=f"sum({weighted_kernel}) / (max(n) * max(bandwidth) * sqrt(2 * pi()))",
    )


def _with_min_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    min_exprs = {f"_lo_{name}": f"min({name})" for name in columns}
    return with_stats(
        df, keys, **min_exprs, **{f"_hi_{name}": f"max({name})" for name in columns}
    )


def _bin_number(df: DataFrame, column: str, bins: int) -> str:
    """Return SQL for a value's 1-based bin number. Integer columns are binned with exact arithmetic."""
    lo, hi = f"_lo_{column}", f"_hi_{column}"
    if isinstance(df.schema[column].dataType, IntegralType):
        bin_index = f"{bins} * (bigint({column}) - {lo}) div (bigint({hi}) - {lo})"
    else:
        bin_index = f"floor({bins} * ({column} - {lo}) / ({hi} - {lo}) + {literal(_EDGE_TOLERANCE)})"
    return f"CASE WHEN {column} = {lo} THEN 1 WHEN {column} > {lo} THEN int(least({bin_index} + 1, {bins})) END"
