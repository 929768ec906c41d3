"""Engagement scoring: capped, robust-scaled and min-max-scaled votes and
comment counts, blended into a 0-1 score.

Per feature the scaler needs the cap (nearest-rank median of the distinct
values) and, over the capped values, the nearest-rank quartiles, min and max.
Capping is monotone, so the capped column's k-th smallest value is
min(k-th smallest value, cap): every statistic comes from one table of
(feature, value, count) rows. The fit is therefore one partial aggregation
(bounded by the distinct values, not the rows), one window over each
feature's sorted values, and a final aggregate, for both features at once.

Robust scaling is (capped - q50) / scale with scale = q75 - q25, or 1 when
that is 0; as it is an increasing affine map, the rescaled min and max are
the rescaled capped min and max. Min-max scaling gives 0 for a constant
column. The fitted parameters are joined back to every row: broadcast when
ungrouped (one row), an ordinary join on the group keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.quantiles import rank_position

FEATURES = {"upvotes": "upvotes", "num_comments": "n_comments"}

PARAM_COLUMNS = ["cap", "q25", "q50", "q75", "scale", "min_rescaled", "max_rescaled", "n_rows"]


def cap_values(x: Column, cap: Column) -> Column:
    """Values at or above the cap become the cap; NULL stays NULL."""
    return F.when(x >= cap, cap).otherwise(x)


def robust_scale(x: Column, center: Column, scale: Column) -> Column:
    return (x - center) / scale


def minmax_scale(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), 0 when hi = lo, NULL for NULL x."""
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.0))
        .otherwise((x - lo) / (hi - lo))
    )


def _stacked(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """(group..., feature, value) rows for both features, NULLs dropped."""
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("long").alias("value")) for f in FEATURES
    ])
    return (
        df.select(*group_by, F.explode(pairs).alias("_p"))
        .select(*group_by, "_p.feature", "_p.value")
        .where(F.col("value").isNotNull())
    )


def _params(stats: DataFrame, group_by: Sequence[str]) -> DataFrame:
    width = (F.col("q75") - F.col("q25")).cast("double")
    scale = F.when(width == 0, F.lit(1.0)).otherwise(width)
    return stats.select(
        *group_by,
        "feature",
        F.col("cap").cast("int").alias("cap"),
        F.col("q25").cast("int").alias("q25"),
        F.col("q50").cast("int").alias("q50"),
        F.col("q75").cast("int").alias("q75"),
        scale.alias("scale"),
        robust_scale(F.col("lo"), F.col("q50"), scale).alias("min_rescaled"),
        robust_scale(F.col("hi"), F.col("q50"), scale).alias("max_rescaled"),
        F.col("n").cast("long").alias("n_rows"),
    )


def fit_exact(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Exact scaler parameters: (group..., feature, PARAM_COLUMNS...)."""
    g = list(group_by)
    keys = g + ["feature"]
    counts = _stacked(df, g).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.partitionBy(*keys).orderBy("value")
    whole = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys, "value",
        F.row_number().over(ordered).alias("r"),
        F.sum("c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.count(F.lit(1)).over(whole).alias("d"),
        F.sum("c").over(whole).alias("n"),
    )

    def at_rank(q: float) -> Column:
        return F.min(F.when(F.col("cum") >= rank_position(F.col("n"), q), F.col("value")))

    stats = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("r") >= rank_position(F.col("d"), 0.5), F.col("value"))).alias("cap"),
        at_rank(0.25).alias("_q25"), at_rank(0.5).alias("_q50"), at_rank(0.75).alias("_q75"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.max("n").alias("n"),
    )
    capped = stats.select(
        *keys, "cap", "n",
        *[F.least(F.col(f"_{c}"), F.col("cap")).alias(c) for c in ("q25", "q50", "q75", "lo", "hi")],
    )
    return _params(capped, g)


def fit_sketched(df: DataFrame, group_by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Scaler parameters from quantile sketches: the cap from the distinct
    values, the quartiles from the rows, each within n / accuracy ranks."""
    g = list(group_by)
    keys = g + ["feature"]
    rows = _stacked(df, g)
    caps = rows.distinct().groupBy(*keys).agg(
        F.percentile_approx("value", 0.5, accuracy).alias("cap"))
    quarts = rows.groupBy(*keys).agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.count(F.lit(1)).alias("n"))
    both = quarts.join(caps, keys)
    capped = both.select(
        *keys, "cap", "n",
        *[F.least(F.col("_q")[i], F.col("cap")).alias(c) for i, c in enumerate(("q25", "q50", "q75"))],
        F.least(F.col("_lo"), F.col("cap")).alias("lo"),
        F.least(F.col("_hi"), F.col("cap")).alias("hi"),
    )
    return _params(capped, g)


def fit_scaler(df: DataFrame, group_by: Sequence[str] = (), approx: bool = False,
               accuracy: int = 10000) -> DataFrame:
    """Parameters of both features, one row per (group..., feature)."""
    return fit_sketched(df, group_by, accuracy) if approx else fit_exact(df, group_by)


def apply_scaler(value: Column, prefix: str) -> dict[str, Column]:
    """Capped, rescaled and min-max columns of a feature, given its fitted
    parameters as columns `{prefix}_cap`, `{prefix}_q50`, ..."""
    def p(name: str) -> Column:
        return F.col(f"{prefix}_{name}")

    capped = cap_values(value, p("cap"))
    rescaled = robust_scale(capped, p("q50"), p("scale"))
    return {
        "capped": capped,
        "rescaled": rescaled,
        "minmax": minmax_scale(rescaled, p("min_rescaled"), p("max_rescaled")),
    }


def attach_params(df: DataFrame, params: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Join both features' parameters to every row, as `{prefix}_{param}` columns.

    The parameters are pivoted to one row per group first; ungrouped, that
    single row is broadcast.
    """
    g = list(group_by)
    wide = params.groupBy(*g).agg(*[
        F.max(F.when(F.col("feature") == f, F.col(c))).alias(f"{prefix}_{c}")
        for f, prefix in FEATURES.items() for c in PARAM_COLUMNS
    ])
    if g:
        return df.join(wide, g, "left")
    return df.crossJoin(F.broadcast(wide))


def score_columns() -> list[Column]:
    """The seven score columns, computed from attached parameters."""
    up = apply_scaler(F.col("upvotes"), "upvotes")
    nc = apply_scaler(F.col("num_comments"), "n_comments")
    return [
        up["capped"].cast("int").alias("upvotes_capped"),
        nc["capped"].cast("int").alias("n_comments_capped"),
        up["rescaled"].alias("upvotes_rescaled"),
        nc["rescaled"].alias("n_comments_rescaled"),
        up["minmax"].alias("upvotes_minmax"),
        nc["minmax"].alias("n_comments_minmax"),
        ((up["minmax"] + nc["minmax"]) / 2).alias("score_adjusted"),
    ]


def scored_submissions(base: DataFrame, group_by: Sequence[str] = (),
                       approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Every post of `base` with its 7 score columns; the scaler is fitted on
    the same rows (per group when `group_by` is given)."""
    params = fit_scaler(base, group_by, approx, accuracy)
    return attach_params(base, params, group_by).select(*base.columns, *score_columns())


def scaler_table(params: DataFrame) -> DataFrame:
    """The fitted parameters as one row per feature."""
    return params.select("feature", *PARAM_COLUMNS)


def score_with(df: DataFrame, table: DataFrame) -> DataFrame:
    """Score rows with a stored scaler table (one row per feature)."""
    return attach_params(df, table).select(*df.columns, *score_columns())
