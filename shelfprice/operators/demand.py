"""Demand models fitted per product: least squares, penalised Poisson, candidate grids.

Every fit is one grouped aggregation over daily rows. A product contributes at most
one row per window day, so a fit never holds more than the window's days. The
Poisson fit iterates inside a higher-order-function expression on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.stats import t_quantile_column
from shelfprice.operators.sales import PRODUCT_KEY

KEYS = (PRODUCT_KEY,)
FIT_COLUMNS = ["n_days", "slope", "intercept", "slope_se", "intercept_se"]

# Grid shape: 4 slopes by 5 intercepts over plus and minus one standard error.
N_SLOPES = 4
N_INTERCEPTS = 5

# Grid slopes within this fraction of |slope| + slope_se of zero count as zero.
ZERO_SLOPE_TOL = 1e-12

# Penalised Poisson settings: L2 penalty, rounds, relative tolerance, start floor, weight floor.
POISSON_REG = 0.3
POISSON_MAX_ROUNDS = 10
POISSON_TOL = 1e-6
POISSON_START_FLOOR = 0.1
POISSON_MU_FLOOR = 1e-16


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.element_at(F.transform(F.array(value), body), 1)


# --------------------------------------------------------------------------- least squares

def ols_aggregates(x: Column, y: Column, date: Column) -> list[Column]:
    """Aggregates a least-squares fit needs, over rows where ``x`` and ``y`` are set.

    ``pts`` holds the points sorted by date (a fit holds at most one point per day);
    the moments are summed from it in that order, so the fit never depends on how
    rows were partitioned.
    """
    present = x.isNotNull() & y.isNotNull()
    return [
        F.count(F.when(present, F.lit(1))).alias("n"),
        F.min(F.when(present, x)).alias("x_min"), F.max(F.when(present, x)).alias("x_max"),
        F.min(F.when(present, y)).alias("y_min"), F.max(F.when(present, y)).alias("y_max"),
        F.array_sort(F.collect_list(F.when(present, F.struct(date.alias("date"), x.alias("x"), y.alias("y")))))
        .alias("pts"),
    ]


def ols_fittable() -> Column:
    """At least three points and two distinct prices."""
    return F.coalesce((F.col("n") >= 3) & (F.col("x_min") < F.col("x_max")), F.lit(False))


def _sum(points: Column, fn) -> Column:
    return F.aggregate(points, F.lit(0.0), lambda acc, p: acc + fn(p))


def ols_struct() -> Column:
    """``struct(slope, intercept, slope_se, intercept_se)`` from :func:`ols_aggregates`.

    Centred sums are taken in two passes over the date-sorted points. ``slope_se =
    sqrt(SSE / (n - 2) / Sxx)`` with ``SSE`` summed from the residuals; this equals
    ``sqrt(max(1 - r2, 0) * Syy / Sxx / (n - 2))`` but stays accurate when the points
    lie on a line, where ``1 - r2`` is only rounding noise. Equal volumes on every
    day, or a covariance that is zero up to rounding, give the exact slope 0.
    """
    n = F.col("n")
    pts = F.col("pts")

    def with_means(m: Column) -> Column:
        mx, my = m["mx"], m["my"]
        sxx = _sum(pts, lambda p: (p["x"] - mx) * (p["x"] - mx))
        sxy = _sum(pts, lambda p: (p["x"] - mx) * (p["y"] - my))
        syy = _sum(pts, lambda p: (p["y"] - my) * (p["y"] - my))
        return let(F.struct(sxx.alias("sxx"), sxy.alias("sxy"), syy.alias("syy")),
                   lambda c: with_sums(mx, my, c["sxx"], c["sxy"], c["syy"]))

    def with_sums(mx: Column, my: Column, sxx: Column, sxy: Column, syy: Column) -> Column:
        flat_y = F.col("y_min") == F.col("y_max")
        zero = flat_y | (F.abs(sxy) <= F.sqrt(sxx * syy) * ZERO_SLOPE_TOL)
        slope = F.when(zero, F.lit(0.0)).otherwise(F.try_divide(sxy, sxx))
        intercept = F.when(flat_y, F.col("y_min")).otherwise(my - slope * mx)

        def with_coef(c: Column) -> Column:
            a, b = c["slope"], c["intercept"]
            sse = _sum(pts, lambda p: (p["y"] - (b + a * p["x"])) * (p["y"] - (b + a * p["x"])))
            se = F.sqrt(F.try_divide(F.try_divide(sse, n - 2), sxx))
            return F.struct(a.alias("slope"), b.alias("intercept"), se.alias("slope_se"),
                            (se * F.sqrt(sxx / n + mx * mx)).alias("intercept_se"))
        return let(F.struct(slope.alias("slope"), intercept.alias("intercept")), with_coef)

    means = F.struct((_sum(pts, lambda p: p["x"]) / n).alias("mx"), (_sum(pts, lambda p: p["y"]) / n).alias("my"))
    return let(means, with_means)


def with_ols_fit(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fitted rows of :func:`ols_aggregates` as ``keys, n_days, slope, intercept, slope_se, intercept_se``.

    The fit is computed once into a struct column and its fields read from it, so
    no later projection or pushed-down filter repeats the fit expression per field.
    """
    return (agg.filter(ols_fittable())
            .select(*keys, F.col("n").cast("int").alias("n_days"), ols_struct().alias("_fit"))
            .select(*keys, "n_days", *[F.col("_fit")[c].alias(c) for c in FIT_COLUMNS[1:]]))


def fit_ols(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Least squares of daily volume on daily price with both standard errors.

    Only products with at least three days and two distinct prices are fitted; see
    :func:`ols_struct` for the formulas.
    """
    agg = daily.groupBy(*keys).agg(*ols_aggregates(F.col("price"), F.col("sales_amount"), F.col("date")))
    return with_ols_fit(agg, keys)


def fit_intervals(fit: DataFrame, level: float = 0.95, keys: Sequence[str] = KEYS) -> DataFrame:
    """Student-t confidence intervals of slope and intercept with ``n_days - 2`` degrees of freedom."""
    q = t_quantile_column(F.col("n_days") - 2, p=0.5 + level / 2)
    return fit.withColumn("_q", q).select(
        *keys, "n_days",
        (F.col("slope") - F.col("_q") * F.col("slope_se")).alias("slope_lo"),
        (F.col("slope") + F.col("_q") * F.col("slope_se")).alias("slope_hi"),
        (F.col("intercept") - F.col("_q") * F.col("intercept_se")).alias("intercept_lo"),
        (F.col("intercept") + F.col("_q") * F.col("intercept_se")).alias("intercept_hi"),
    )


def optimal_price(a: Column, b: Column) -> Column:
    """Turning point of revenue ``p * (b + a p)``: ``-b / (2a)``, null when ``a = 0``."""
    return F.try_divide(-b, a * 2)


def is_demand_curve(a: Column, b: Column) -> Column:
    """True when the line slopes down from a positive intercept."""
    return F.coalesce((a < 0) & (b > 0), F.lit(False))


def optimal_prices(fit: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each fitted product's revenue-optimal price, flagged when the line is no demand curve."""
    return fit.select(*keys, optimal_price(F.col("slope"), F.col("intercept")).alias("p_opt"),
                      is_demand_curve(F.col("slope"), F.col("intercept")).alias("is_valid"))


def fit_residuals(fit: DataFrame, daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Observed against fitted daily demand for fitted products."""
    predicted = F.col("intercept") + F.col("slope") * F.col("price")
    return (daily.join(fit.select(*keys, "slope", "intercept"), list(keys), "inner")
            .select(*keys, "date", "price", "sales_amount", predicted.alias("predicted"))
            .withColumn("residual", F.col("sales_amount") - F.col("predicted")))


def unfitted_products(counts: DataFrame, daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Products with window lines but no least-squares fit, with the reason."""
    days = daily.groupBy(*keys).agg(F.count("*").cast("int").alias("n_days"),
                                    F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    joined = counts.select(*keys).join(days, list(keys), "left")
    n = F.coalesce(F.col("n_days"), F.lit(0))
    fitted = (n >= 3) & (F.col("_lo") < F.col("_hi"))
    return (joined.filter(~F.coalesce(fitted, F.lit(False)))
            .select(*keys, n.alias("n_days"),
                    F.when(n < 3, F.lit("too_few_days")).otherwise(F.lit("constant_price")).alias("reason")))


# --------------------------------------------------------------------------- train split, Poisson

def train_flag(seed: int, key: Column, date: Column) -> Column:
    """Repeatable 70 % split: MD5 of ``seed|key|yyyy-MM-dd``, first 8 hex digits mod 100 < 70."""
    text = F.concat_ws("|", F.lit(str(int(seed))), key, F.date_format(date, "yyyy-MM-dd"))
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100
    return bucket < 70


def train_split(daily: DataFrame, seed: int = 0, key: str = PRODUCT_KEY) -> DataFrame:
    """Mark about 70 % of each product's days as training days, by a hash of seed, key and date."""
    return daily.withColumn("is_train", train_flag(seed, F.col(key), F.col("date")))


def _poisson_expr(points: Column, reg: float, max_rounds: int, tol: float) -> Column:
    """Penalised identity-link Poisson fit over ``array<struct<x, y>>`` as one expression.

    Returns ``struct(a, b, done, rounds, W, mwx, vwx)``: the coefficients, whether the
    relative-change test stopped the rounds, and the last round's weight moments.
    """
    lam = F.lit(float(reg))

    def mean_of(fn) -> Column:
        return F.aggregate(points, F.lit(0.0), lambda acc, p: acc + fn(p)) / F.size(points)

    def start(m: Column) -> Column:
        mx, mz = m["mx"], m["mz"]
        varx = mean_of(lambda p: (p["x"] - mx) * (p["x"] - mx))
        cov = mean_of(lambda p: (p["x"] - mx) * (F.greatest(p["y"], F.lit(POISSON_START_FLOOR)) - mz))
        sdz = F.sqrt(mean_of(lambda p: (F.greatest(p["y"], F.lit(POISSON_START_FLOOR)) - mz)
                             * (F.greatest(p["y"], F.lit(POISSON_START_FLOOR)) - mz)))
        a0 = F.when(sdz == 0, F.lit(0.0)).otherwise(
            F.try_divide(cov, varx * (F.lit(1.0) + F.try_divide(lam, sdz))))
        return F.struct(a0.alias("a"), (mz - a0 * mx).alias("b"))

    means = F.struct(mean_of(lambda p: p["x"]).alias("mx"),
                     mean_of(lambda p: F.greatest(p["y"], F.lit(POISSON_START_FLOOR))).alias("mz"))
    init = let(let(means, start), lambda s: F.struct(
        s["a"].alias("a"), s["b"].alias("b"), F.lit(False).alias("done"), F.lit(0).alias("rounds"),
        F.lit(None).cast("double").alias("W"), F.lit(None).cast("double").alias("mwx"),
        F.lit(None).cast("double").alias("vwx")))

    def weighted(s: Column) -> Column:
        return F.transform(points, lambda p: F.struct(
            p["x"].alias("x"), p["y"].alias("y"),
            (F.lit(1.0) / F.greatest(s["b"] + s["a"] * p["x"], F.lit(POISSON_MU_FLOOR))).alias("w")))

    def one_round(s: Column) -> Column:
        # The sums read each weight several times, so a round works them out first.
        return let(weighted(s), lambda pts: reweighted(s, pts))

    def reweighted(s: Column, pts: Column) -> Column:
        sums = F.aggregate(pts, F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"),
                                         F.lit(0.0).alias("wy")),
                           lambda acc, p: F.struct((acc["w"] + p["w"]).alias("w"),
                                                   (acc["wx"] + p["w"] * p["x"]).alias("wx"),
                                                   (acc["wy"] + p["w"] * p["y"]).alias("wy")))

        def centred(m: Column) -> Column:
            W, mwx, mwy = m["w"], m["mwx"], m["mwy"]
            c = F.aggregate(pts, F.struct(F.lit(0.0).alias("xx"), F.lit(0.0).alias("xy")),
                            lambda acc, p: F.struct(
                                (acc["xx"] + p["w"] * (p["x"] - mwx) * (p["x"] - mwx)).alias("xx"),
                                (acc["xy"] + p["w"] * (p["x"] - mwx) * (p["y"] - mwy)).alias("xy")))

            def update(cs: Column) -> Column:
                vwx, cwxy = cs["xx"] / W, cs["xy"] / W
                a1 = cwxy / (vwx + lam)
                b1 = mwy - a1 * mwx
                done = ((F.abs(a1 - s["a"]) <= F.abs(s["a"]) * tol)
                        & (F.abs(b1 - s["b"]) <= F.abs(s["b"]) * tol))
                return F.struct(a1.alias("a"), b1.alias("b"), done.alias("done"),
                                (s["rounds"] + 1).alias("rounds"), W.alias("W"), mwx.alias("mwx"),
                                vwx.alias("vwx"))
            return let(c, update)
        means = lambda t: F.struct(t["w"].alias("w"), (t["wx"] / t["w"]).alias("mwx"), (t["wy"] / t["w"]).alias("mwy"))
        return let(let(sums, means), centred)

    rounds = F.sequence(F.lit(1), F.lit(int(max_rounds)))
    return F.aggregate(rounds, init, lambda s, _i: F.when(s["done"], s).otherwise(one_round(s)))


def fit_poisson(train: DataFrame, keys: Sequence[str] = KEYS, reg: float = POISSON_REG,
                max_rounds: int = POISSON_MAX_ROUNDS, tol: float = POISSON_TOL) -> DataFrame:
    """L2-penalised identity-link Poisson fit of volume on price over training days.

    ``train`` holds daily rows with ``is_train``; products need three training days
    and two distinct training prices. ``converged`` is false when the rounds ran out
    before the coefficients settled.
    """
    days = train.filter(F.col("is_train"))
    grouped = days.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("date").alias("date"), F.col("price").alias("x"),
                                             F.col("sales_amount").alias("y")))).alias("pts"),
        F.min("price").alias("x_min"), F.max("price").alias("x_max"),
    ).filter((F.size("pts") >= 3) & (F.col("x_min") < F.col("x_max")))
    fit = poisson_columns(F.col("pts"), reg, max_rounds, tol)
    return (grouped.select(*keys, F.size("pts").cast("int").alias("n_days"), fit.alias("_fit"))
            .select(*keys, "n_days", *[F.col("_fit")[c].alias(c) for c in FIT_COLUMNS[1:]],
                    F.col("_fit")["converged"].alias("converged")))


def poisson_columns(points: Column, reg: float = POISSON_REG, max_rounds: int = POISSON_MAX_ROUNDS,
                    tol: float = POISSON_TOL) -> Column:
    """``struct(slope, intercept, slope_se, intercept_se, converged)`` of a Poisson fit of ``points``."""
    lam = F.lit(float(reg))

    def finish(f: Column) -> Column:
        slope_se = F.sqrt(F.lit(1.0) / (f["W"] * (f["vwx"] + lam)))
        return F.struct(f["a"].alias("slope"), f["b"].alias("intercept"), slope_se.alias("slope_se"),
                        F.sqrt(F.lit(1.0) / f["W"] + f["mwx"] * f["mwx"] * slope_se * slope_se).alias("intercept_se"),
                        f["done"].alias("converged"))
    return let(_poisson_expr(points, reg, max_rounds, tol), finish)


def poisson_unfitted(counts: DataFrame, train: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Products with window lines but no Poisson fit, judged on their training days."""
    return unfitted_products(counts, train.filter(F.col("is_train")), keys)


def fit_poisson_holdout(fit: DataFrame, split: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Score a Poisson fit on each product's held-out days: error and mean deviance."""
    test = split.filter(~F.col("is_train"))
    mu = F.col("intercept") + F.col("slope") * F.col("price")
    y = F.col("sales_amount")
    scored = (fit.select(*keys, "slope", "intercept")
              .join(test.select(*keys, "price", "sales_amount"), list(keys), "left")
              .withColumn("mu", mu))
    deviance = F.when(F.col("mu") > 0, F.lit(2.0) * (y * F.log(y / F.col("mu")) - (y - F.col("mu"))))
    return scored.groupBy(*keys).agg(
        F.count("sales_amount").cast("int").alias("n_test"),
        F.count(F.when(F.col("mu") > 0, F.lit(1))).cast("int").alias("n_scored"),
        F.avg(F.abs(y - F.col("mu"))).alias("mae"),
        F.avg(deviance).alias("mean_deviance"),
    )


# --------------------------------------------------------------------------- candidate lines

def grid_from(fit: Column) -> Column:
    """The 20 candidate lines of a fit struct as ``array<struct<h, a, b, p_opt>>``, slope-major."""
    def build(f: Column) -> Column:
        slope, intercept, slope_se, intercept_se = f["slope"], f["intercept"], f["slope_se"], f["intercept_se"]

        def one(h: Column) -> Column:
            i = (h / N_INTERCEPTS).cast("int")
            j = h % N_INTERCEPTS
            a_raw = (slope - slope_se) + i * (slope_se * 2 / (N_SLOPES - 1))
            # A slope that is zero up to rounding is zero: its optimum does not exist.
            scale = F.abs(slope) + slope_se
            a = F.when(F.abs(a_raw) <= scale * ZERO_SLOPE_TOL, F.lit(0.0)).otherwise(a_raw)
            b = (intercept - intercept_se) + j * (intercept_se * 2 / (N_INTERCEPTS - 1))
            return let(F.struct(a.alias("a"), b.alias("b")), lambda ab: F.struct(
                h.alias("h"), ab["a"].alias("a"), ab["b"].alias("b"),
                optimal_price(ab["a"], ab["b"]).alias("p_opt")))
        return F.transform(F.sequence(F.lit(0), F.lit(N_SLOPES * N_INTERCEPTS - 1)), one)
    return let(fit, build)


def fit_struct_of() -> Column:
    """The fit columns ``slope, intercept, slope_se, intercept_se`` of a row as one struct."""
    return F.struct(*[F.col(c) for c in FIT_COLUMNS[1:]])


def grid_array(fit: DataFrame) -> Column:
    """The 20 candidate lines of a fit row as ``array<struct<h, a, b, p_opt>>``, slope-major."""
    return grid_from(fit_struct_of())


def with_grid(fit: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fits with their candidate grid in column ``grid``."""
    return fit.select(*keys, grid_array(fit).alias("grid"))


def hypothesis_grid(fit: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """20 rows per fitted product: candidate slope ``a``, intercept ``b`` and optimum ``p_opt``."""
    return with_grid(fit, keys).select(*keys, F.inline("grid"))


def demand_curves(grid: DataFrame, ranges: DataFrame, points: int = 100, pad: float = 3.0,
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Each candidate line at ``points`` prices over ``[lo - 3w, hi + 3w]`` and at its optimum."""
    w = F.col("hi") - F.col("lo")
    span = w * (1 + 2 * pad)
    start = F.col("lo") - w * pad
    joined = grid.join(ranges.select(*keys, "lo", "hi"), list(keys), "inner")
    curve = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                        lambda k: F.struct(k.alias("point"), (start + k * (span / (points - 1))).alias("price")))
    opt = F.when(F.col("p_opt").isNotNull(),
                 F.array(F.struct(F.lit(points).alias("point"), F.col("p_opt").alias("price")))
                 ).otherwise(F.array().cast("array<struct<point:int,price:double>>"))
    return (joined.select(*keys, "h", "a", "b", F.inline(F.concat(curve, opt)))
            .select(*keys, "h", "point", "price", (F.col("b") + F.col("a") * F.col("price")).alias("demand")))


def price_elasticity(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Price elasticity of demand at each fitted product's mean price.

    For the least-squares line ``y = b + a x`` the elasticity at the mean point is
    ``a * mean(x) / mean(y)``. Below -1 demand is elastic: a price rise loses revenue.
    """
    agg = daily.groupBy(*keys).agg(*ols_aggregates(F.col("price"), F.col("sales_amount"), F.col("date")))
    n = F.col("n")
    fitted = agg.filter(ols_fittable()).select(
        *keys, n.cast("int").alias("n_days"), ols_struct()["slope"].alias("slope"),
        (_sum(F.col("pts"), lambda p: p["x"]) / n).alias("mean_price"),
        (_sum(F.col("pts"), lambda p: p["y"]) / n).alias("mean_demand"))
    elasticity = F.try_divide(F.col("slope") * F.col("mean_price"), F.col("mean_demand"))
    return fitted.select(*keys, "n_days", "mean_price", "mean_demand", "slope",
                         elasticity.alias("elasticity"), (elasticity < -1).alias("is_elastic"))
