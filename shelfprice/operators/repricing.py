"""Sequential repricing: demand shifts, interval demand, and the replayed price path.

Whether a day triggers depends on the demand at the previous trigger, so the replay
is a true recurrence that window functions cannot express. Each product's window
days (at most 35) are gathered into one date-sorted array and folded with
``aggregate``; the fold's state carries the anchor, the open interval, the price
and hypothesis in force, and the rows emitted so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.operators.demand import KEYS, is_demand_curve, let, with_grid

THRESHOLD = 0.05

# Relative tolerance under which two candidates' errors are taken as equal.
TIE_TOL = 1e-9

STEP_TYPE = ("struct<t:int,date:date,price_charged:double,demand:double,anchor:double,"
             "triggered:boolean,segment:int,interval_mean:double,price:double,h:int,"
             "next_price:double,next_h:int>")


def day_arrays(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per product with ``days``: its daily rows sorted by date."""
    return daily.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct("date", "price", F.col("sales_amount").alias("demand")))).alias("days"))


def _choose(grid: Column, mean: Column, price: Column) -> Column:
    """The candidate (``a != 0``) with the smallest ``abs(mean - (b + a*price))``, lowest ``h`` on ties.

    Errors within ``TIE_TOL`` (relative) of the smallest count as equal, so that
    candidates tied in exact arithmetic are not split by rounding noise.
    Returns ``struct(h, err, p_opt)``, or null when no candidate has an error.
    """
    scored = F.filter(F.transform(F.filter(grid, lambda g: g["a"] != 0), lambda g: F.struct(
        g["h"].alias("h"), F.abs(mean - (g["b"] + g["a"] * price)).alias("err"), g["p_opt"].alias("p_opt"))),
        lambda s: s["err"].isNotNull() & ~F.isnan(s["err"]))

    def with_scored(sc: Column) -> Column:
        def pick(best_err: Column) -> Column:
            limit = best_err + (F.lit(1.0) + best_err) * TIE_TOL
            return F.array_min(F.filter(sc, lambda s: s["err"] <= limit))
        return let(F.array_min(F.transform(sc, lambda s: s["err"])), pick)
    return let(scored, with_scored)


def replay(days: Column, grid: Column | None, threshold: float = THRESHOLD) -> Column:
    """Fold sorted days into ``array<STEP_TYPE>``: triggers, interval means and the price path.

    For each day in date order: record the price and hypothesis in force, add the
    day's demand to the open interval, and if ``abs(anchor / demand - 1) > threshold``
    re-choose the hypothesis at the recommended price from the interval mean, move the
    anchor to today's demand and close the interval. Day 0 never triggers. Without a
    grid only triggers and interval means are produced.
    """
    thr = F.lit(float(threshold))
    if grid is None:
        first_h = F.lit(None).cast("int")
        first_p = F.lit(None).cast("double")
    else:
        first = F.element_at(grid, 1)
        first_h, first_p = first["h"], first["p_opt"]
    init = F.struct(
        F.lit(None).cast("double").alias("anchor"), F.lit(0).alias("t"), F.lit(0).alias("segment"),
        F.lit(0.0).alias("isum"), F.lit(0).alias("icount"),
        first_p.alias("p"), first_h.alias("h"),
        F.array().cast(f"array<{STEP_TYPE}>").alias("out"))

    def step(s: Column, d: Column) -> Column:
        anchor = F.coalesce(s["anchor"], d["demand"])
        change = F.abs(F.try_divide(anchor, d["demand"]) - F.lit(1.0))
        triggered = (s["t"] > 0) & F.coalesce(change > thr, F.lit(False))
        isum = s["isum"] + d["demand"]
        icount = s["icount"] + 1
        mean = isum / icount
        keep = F.struct(s["h"].alias("h"), s["p"].alias("p"))
        if grid is None:
            after = keep
        else:
            moved = let(_choose(grid, mean, s["p"]), lambda best: F.when(best.isNull(), keep).otherwise(
                F.struct(best["h"].alias("h"), best["p_opt"].alias("p"))))
            after = F.when(triggered, moved).otherwise(keep)

        def emit(b: Column) -> Column:
            nh, np_ = b["h"], b["p"]
            row = F.struct(
                s["t"].alias("t"), d["date"].alias("date"), d["price"].alias("price_charged"),
                d["demand"].alias("demand"), anchor.alias("anchor"), triggered.alias("triggered"),
                s["segment"].alias("segment"), mean.alias("interval_mean"),
                s["p"].alias("price"), s["h"].alias("h"), np_.alias("next_price"), nh.alias("next_h"))
            return F.struct(
                F.when(triggered, d["demand"]).otherwise(anchor).alias("anchor"),
                (s["t"] + 1).alias("t"),
                (s["segment"] + F.when(triggered, 1).otherwise(0)).alias("segment"),
                F.when(triggered, F.lit(0.0)).otherwise(isum).alias("isum"),
                F.when(triggered, F.lit(0)).otherwise(icount).alias("icount"),
                np_.alias("p"), nh.alias("h"),
                F.concat(s["out"], F.array(row)).alias("out"))
        return let(after, emit)

    return F.aggregate(days, init, step, lambda s: s["out"])


def replay_rows(daily: DataFrame, fit: DataFrame | None = None, keys: Sequence[str] = KEYS,
                threshold: float = THRESHOLD) -> DataFrame:
    """Replay every product's days; with a fit, only fitted products and their price path."""
    arrays = day_arrays(daily, keys)
    if fit is None:
        steps = arrays.select(*keys, F.inline(replay(F.col("days"), None, threshold)))
        return steps
    grids = with_grid(fit, keys)
    joined = arrays.join(grids, list(keys), "inner")
    return joined.select(*keys, F.inline(replay(F.col("days"), F.col("grid"), threshold)))


def demand_shifts(daily: DataFrame, keys: Sequence[str] = KEYS, threshold: float = THRESHOLD) -> DataFrame:
    """Days on which demand moved more than ``threshold`` from the demand at the last flag."""
    return replay_rows(daily, None, keys, threshold).select(
        *keys, "t", "date", "demand", "anchor", "triggered")


def interval_demand(daily: DataFrame, keys: Sequence[str] = KEYS, threshold: float = THRESHOLD) -> DataFrame:
    """Mean demand since the previous shift (including the day), with its segment number."""
    return replay_rows(daily, None, keys, threshold).select(*keys, "t", "date", "segment", "interval_mean")


def price_path(daily: DataFrame, fit: DataFrame, keys: Sequence[str] = KEYS,
               threshold: float = THRESHOLD) -> DataFrame:
    """The recommended price and hypothesis in force on each replayed day of fitted products."""
    return replay_rows(daily, fit, keys, threshold).select(
        *keys, "t", "date", "demand", "price", "h", "triggered")


def recommended_price(daily: DataFrame, fit: DataFrame, as_of: Column, keys: Sequence[str] = KEYS,
                      threshold: float = THRESHOLD) -> DataFrame:
    """Per fitted product: the price in force on the last replayed day, and the one after it.

    ``is_valid`` tells whether the hypothesis behind ``price`` is a demand curve
    (downward slope, positive intercept).
    """
    arrays = day_arrays(daily, keys)
    grids = with_grid(fit, keys)
    res = outcome(F.col("days"), F.col("grid"), threshold)
    return (arrays.join(grids, list(keys), "inner")
            .select(*keys, as_of.alias("date"), res.alias("_res"))
            .select(*keys, "date", *[F.col("_res")[c].alias(c) for c in ("price", "next_price", "is_valid", "n_days")]))


def outcome(days: Column, grid: Column, threshold: float = THRESHOLD) -> Column:
    """``struct(price, next_price, is_valid, n_days)`` of replaying ``days`` with ``grid``.

    One expression, so a later filter or projection that reads several fields does
    not repeat the replay.
    """
    def with_grid_(g: Column) -> Column:
        def with_path(path: Column) -> Column:
            last = F.element_at(path, -1)
            chosen = F.element_at(g, last["h"] + 1)
            return F.struct(last["price"].alias("price"), last["next_price"].alias("next_price"),
                            F.when(last["h"].isNotNull(), is_demand_curve(chosen["a"], chosen["b"]))
                            .alias("is_valid"),
                            F.size(path).cast("int").alias("n_days"))
        return let(replay(days, g, threshold), with_path)
    return let(grid, with_grid_)


def best_hypothesis(daily: DataFrame, fit: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """For each day of a fitted product, the candidate that best explains its demand at its price."""
    grids = with_grid(fit, keys)
    best = _choose(F.col("grid"), F.col("sales_amount"), F.col("price"))
    return (daily.join(grids, list(keys), "inner")
            .select(*keys, "date", best.alias("_b"))
            .select(*keys, "date", F.col("_b.h").alias("h"), F.col("_b.err").alias("error"),
                    F.col("_b.p_opt").alias("p_opt")))


def _lg(x: Column) -> Column:
    return F.when(x > 0, F.log(x)).otherwise(F.lit(0.0))


def phase_lengths(T: Column) -> tuple[Column, Column, Column]:
    """Phase 0, 1 and 2 lengths from iterated logarithms of ``T``; phase 3 takes the rest."""
    l1 = _lg(T)
    l2 = _lg(l1)
    l3 = _lg(l2)

    def length(v: Column) -> Column:
        return F.greatest(F.lit(0), (F.ceil(v) * 2).cast("int"))
    return length(l3), length(l2), length(l1)


def price_phases(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each day's repricing phase from the iterated-logarithm schedule over ``T = days + 1`` steps."""
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count("*").over(Window.partitionBy(*keys))
    df = daily.select(*keys, "date", (F.row_number().over(w) - 1).cast("int").alias("t"),
                      (n + 1).alias("_T"))
    L0, L1, L2 = phase_lengths(F.col("_T").cast("double"))
    t = F.col("t")
    phase = (F.when(t < L0, 0).when(t < L0 + L1, 1).when(t < L0 + L1 + L2, 2).otherwise(3))
    return df.select(*keys, "t", "date", phase.cast("int").alias("phase"))
