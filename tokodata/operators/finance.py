"""Finance reports: revenue, cost and profit by day, week, month and year.

Every report names its basis (see `tokodata.plans.facts`): period reports and
profit-and-loss use costed lines; the overview and snapshots take revenue from
all sold lines and header counts from the orders themselves. Several periods
are computed from one scan with conditional aggregates rather than one query
per period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokodata.functions import dates
from tokodata.functions.numbers import percent, round_half_away, round_half_up
from tokodata.plans import facts
from tokodata.plans.periods import (
    Period,
    date_spine,
    month_period,
    numbered_week,
    periods_of,
    span,
    week_period,
    year_period,
)



def _day() -> Column:
    """Order creation date."""
    return F.to_date("created_at")

MEASURES = ["order_count", "revenue", "cost", "gross_profit"]


def _measures_out(prefix: str = "") -> list[Column]:
    return [F.col(prefix + m).cast("bigint").alias(m) for m in MEASURES]


def _period_report(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    period: Period,
    detail_key: Column,
    detail_cols: list[Column],
    total_cols: list[Column],
) -> DataFrame:
    """Detail rows per key with sales, then one total row that always exists."""
    lines = facts.costed_lines(orders, items, products, period.start, period.end)
    po = facts.per_order(lines, [detail_key.alias("key")])
    detail = facts.summarize(po, ["key"]).select(
        F.lit(False).alias("is_total"), *detail_cols, *_measures_out(), F.col("key").alias("_key")
    )
    total = facts.summarize(po, []).select(
        F.lit(True).alias("is_total"), *total_cols, *_measures_out(), F.lit(None).alias("_key")
    )
    return detail.unionByName(total).orderBy("is_total", "_key").drop("_key")


def daily_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Measures and net profit per day with costed sales, whole history."""
    po = facts.per_order(facts.costed_lines(facts.dated(orders), items, products), [_day().alias("day")])
    return facts.summarize(po, ["day"]).select(
        "day", *_measures_out(), F.col("gross_profit").cast("bigint").alias("net_profit")
    )


def yearly_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Per month of `year` with costed sales, plus the year total (zeros if none)."""
    return _period_report(
        orders, items, products, year_period(dt.date(year, 1, 1)),
        F.month("created_at"),
        [F.col("key").cast("int").alias("month")],
        [F.lit(None).cast("int").alias("month")],
    )


def monthly_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, year: int, month: int
) -> DataFrame:
    """Per day of the month with costed sales, plus the month total."""
    return _period_report(
        orders, items, products, month_period(dt.date(year, month, 1)), _day(),
        [F.col("key").alias("day"), F.dayofmonth("key").alias("day_of_month")],
        [F.lit(None).cast("date").alias("day"), F.lit(None).cast("int").alias("day_of_month")],
    )


def weekly_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, year: int, week: int
) -> DataFrame:
    """Per day of shop week (year, week) with costed sales, plus the week total.

    Every row carries the week's first and last date.
    """
    p = numbered_week(year, week)
    out = _period_report(
        orders, items, products, p, _day(),
        [F.col("key").alias("day"), F.dayofmonth("key").alias("day_of_month"),
         dates.english_weekday(F.col("key")).alias("weekday")],
        [F.lit(None).cast("date").alias("day"), F.lit(None).cast("int").alias("day_of_month"),
         F.lit(None).cast("string").alias("weekday")],
    )
    return out.withColumn("week_start", F.lit(p.start)).withColumn(
        "week_end", F.lit(p.end - dt.timedelta(days=1))
    )


def _conditional_figures(po: DataFrame, periods: dict[str, Period], day: Column) -> list[Column]:
    """For each named period: order count and sums over the per-order frame."""
    out = []
    for name, p in periods.items():
        inside = p.contains(day)
        out.append(F.count_if(inside).alias(f"{name}_order_count"))
        for m in ("revenue", "cost", "gross_profit"):
            if m in po.columns:
                out.append(
                    F.coalesce(F.sum(F.when(inside, F.col(m))), F.lit(0))
                    .cast("bigint").alias(f"{name}_{m}")
                )
    return out


GRAINS = ("day", "week", "month", "year")


def profit_loss(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date,
    week_rule: str = "shop", grains: tuple[str, ...] = GRAINS,
) -> DataFrame:
    """Profit and loss for the day, week, month and year containing `as_of`.

    One row per requested grain, always present, with the Indonesian period
    label, net_profit (= gross_profit) and margin_pct (2 decimals, 0 unless
    revenue > 0). Any grain other than day, week, month or year is an error.
    """
    unknown = [g for g in grains if g not in GRAINS]
    if unknown or not grains:
        raise ValueError(f"grains must be among {GRAINS}, got {grains}")
    periods = {g: p for g, p in periods_of(as_of, week_rule).items() if g in grains}
    lo, hi = span(*periods.values())
    po = facts.per_order(facts.costed_lines(orders, items, products, lo, hi), [_day().alias("day")])
    wide = po.agg(*_conditional_figures(po, periods, F.col("day")))
    rows = F.array(*[
        F.struct(
            F.lit(g).alias("grain"), F.lit(p.label).alias("label"),
            *[F.col(f"{g}_{m}").alias(m) for m in MEASURES],
        )
        for g, p in periods.items()
    ])
    r = wide.select(F.inline(rows))
    return r.select(
        "grain", "label", *_measures_out(),
        F.col("gross_profit").cast("bigint").alias("net_profit"),
        round_half_away(percent(F.col("gross_profit"), F.col("revenue")), 2).alias("margin_pct"),
    )


def weekly_profit_loss(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Profit and loss per numbered week (ISO number on the calendar year) with sales."""
    po = facts.per_order(
        facts.costed_lines(facts.dated(orders), items, products),
        [F.year(_day()).alias("year"), F.weekofyear(_day()).alias("week")],
    )
    return weekly_statement(facts.summarize(po, ["year", "week"]))


def weekly_statement(weeks: DataFrame) -> DataFrame:
    """Bounds, net profit and margin for the measures of numbered weeks."""
    start = dates.year_week_start(F.col("year"), F.col("week"))
    return weeks.select(
        F.col("year").cast("int"), F.col("week").cast("int"),
        start.alias("start_date"), F.date_add(start, 6).alias("end_date"),
        *_measures_out(), F.col("gross_profit").cast("bigint").alias("net_profit"),
        round_half_away(percent(F.col("gross_profit"), F.col("revenue")), 2).alias("margin_pct"),
    )


def revenue_detail(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date,
    day: dt.date | None = None, week_rule: str = "shop", trailing_days: int = 7,
) -> DataFrame:
    """Daily costed figures, newest first, for each detail mode.

    Modes: `day` (the given day), `week` and `month` of `as_of`, and `trailing`
    (created on or after as_of - trailing_days, no upper bound).
    """
    modes: dict[str, tuple[dt.date, dt.date | None]] = {}
    if day is not None:
        modes["day"] = (day, day + dt.timedelta(days=1))
    w, m = week_period(as_of, week_rule), month_period(as_of)
    modes["week"] = (w.start, w.end)
    modes["month"] = (m.start, m.end)
    modes["trailing"] = (as_of - dt.timedelta(days=trailing_days), None)
    in_any = F.lit(False)
    for lo, hi in modes.values():
        in_any = in_any | facts.ts_range("created_at", lo, hi)
    first = min(lo for lo, _ in modes.values())
    sold = facts.costed_lines(orders.filter(in_any), items, products, first)
    daily = facts.summarize(facts.per_order(sold, [_day().alias("day")]), ["day"])
    d = F.col("day")
    tags = [
        F.when((d >= F.lit(lo)) & (d < F.lit(hi)) if hi else d >= F.lit(lo), F.lit(name))
        for name, (lo, hi) in modes.items()
    ]
    return (
        daily.select("*", F.explode(F.array(*tags)).alias("mode"))
        .filter(F.col("mode").isNotNull())
        .select("mode", "day", F.date_format("day", "dd MMM yyyy").alias("label"), *_measures_out())
        .orderBy("mode", F.desc("day"))
    )


def revenue_by_order(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date
) -> DataFrame:
    """The day's completed orders with costed lines, newest first, with TRX code."""
    lines = facts.costed_lines(orders, items, products, as_of, as_of + dt.timedelta(days=1))
    po = facts.per_order(lines, ["created_at"])
    return po.orderBy(F.desc("created_at"), "order_id").select(
        "order_id",
        F.date_format("created_at", "dd MMM yyyy HH:mm").alias("created_label"),
        F.concat(F.lit("TRX-"), F.lpad(F.col("order_id").cast("string"), 6, "0")).alias("code"),
        F.col("line_count").cast("bigint"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES[1:]],
    )


def _sold_with_headers(
    orders: DataFrame, items: DataFrame, lo: dt.date, hi: dt.date | None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Per completed order in range, with or without lines: revenue from all its
    sold lines and, given products, cost of lines whose product exists."""
    lines = facts.sold_lines(orders, items, lo, hi, keep_empty_orders=True)
    if products is not None:
        costs = products.select(F.col("id").alias("product_id"), "unit_cost")
        lines = lines.join(costs, "product_id", "left")
    po = facts.per_order(lines, [_day().alias("day")])
    return po


def revenue_snapshot(orders: DataFrame, items: DataFrame, as_of: dt.date, week_rule: str = "shop") -> DataFrame:
    """Today's and this week's sold-line revenue, and this week's completed headers."""
    p = periods_of(as_of, week_rule)
    lo, hi = span(p["day"], p["week"])
    po = _sold_with_headers(orders, items, lo, hi)
    day = F.col("day")
    return po.agg(
        facts.sum_or_zero(F.when(p["day"].contains(day), F.col("revenue"))).alias("today_revenue"),
        facts.sum_or_zero(F.when(p["week"].contains(day), F.col("revenue"))).alias("week_revenue"),
        F.count_if(p["week"].contains(day)).cast("bigint").alias("week_orders"),
    )


def finance_overview(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date,
    week_rule: str = "shop",
) -> DataFrame:
    """Today, this week and this month on the overview's basis.

    revenue from all sold lines, cost from lines with a known product (NULL cost
    adds 0), profit = revenue - cost, orders = completed headers, margin in
    percent to 2 decimals, week_average = revenue per header order rounded.
    """
    p = periods_of(as_of, week_rule)
    sel = {k: p[k] for k in ("day", "week", "month")}
    lo, hi = span(*sel.values())
    po = _sold_with_headers(orders, items, lo, hi, products)
    day = F.col("day")
    aggs = []
    for name, period in sel.items():
        inside = period.contains(day)
        aggs += [
            F.coalesce(F.sum(F.when(inside, F.col("revenue"))), F.lit(0)).cast("bigint").alias(f"{name}_revenue"),
            F.coalesce(F.sum(F.when(inside, F.col("cost"))), F.lit(0)).cast("bigint").alias(f"{name}_cost"),
            F.count_if(inside).cast("bigint").alias(f"{name}_orders"),
        ]
    wide = po.agg(*aggs)
    out = []
    for name, prefix in (("day", "today"), ("week", "week"), ("month", "month")):
        rev, cost = F.col(f"{name}_revenue"), F.col(f"{name}_cost")
        out += [rev.alias(f"{prefix}_revenue"), cost.alias(f"{prefix}_cost"),
                (rev - cost).alias(f"{prefix}_profit")]
        if name != "day":
            out.append(round_half_up(percent(rev - cost, rev), 2).alias(f"{prefix}_margin"))
            out.append(F.col(f"{name}_orders").alias(f"{prefix}_orders"))
        if name == "week":
            n = F.col("week_orders")
            out.append(
                F.when(n > 0, round_half_up(rev.cast("double") / n.cast("double"), 0))
                .otherwise(0).cast("bigint").alias("week_average")
            )
    return wide.select(*out)


def day_over_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each day's sold-line revenue against the calendar day before, in percent.

    Covers every date from the first to the last order, empty days as 0.
    """
    po = facts.per_order(facts.sold_lines(orders, items), [_day().alias("day")])
    return against_day_before(date_spine(orders), po.groupBy("day").agg(F.sum("revenue").alias("revenue")))


def against_day_before(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Each day of `spine` with its revenue in `daily` and that of the day before."""
    full = spine.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue")
    )
    prev = daily.select(F.date_add("day", 1).alias("day"), F.col("revenue").alias("prev"))
    return full.join(prev, "day", "left").select(
        "day", "revenue",
        F.coalesce("prev", F.lit(0)).cast("bigint").alias("prev_revenue"),
    ).withColumn(
        "change_pct",
        F.when(
            F.col("prev_revenue") > 0,
            round_half_away(
                (F.col("revenue") - F.col("prev_revenue")).cast("double") * 100.0
                / F.col("prev_revenue").cast("double"), 2),
        ).otherwise(F.lit(0.0)),
    )


def revenue_trend(orders: DataFrame, items: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Sold-line revenue and order count per day since as_of - days (no upper bound)."""
    po = facts.per_order(
        facts.sold_lines(orders, items, as_of - dt.timedelta(days=days), None), [_day().alias("day")]
    )
    return po.groupBy("day").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count("*").alias("order_count"),
    ).orderBy("day")


def weekly_profit_trend(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date,
    week_rule: str = "shop",
) -> DataFrame:
    """Per day of this week with costed sales: weekday, revenue, cost, profit."""
    w = week_period(as_of, week_rule)
    po = facts.per_order(facts.costed_lines(orders, items, products, w.start, w.end), [_day().alias("day")])
    return facts.summarize(po, ["day"]).select(
        "day", dates.english_weekday(F.col("day")).alias("weekday"),
        *_measures_out()[1:],
    ).orderBy("day")


def product_week_figures(
    orders: DataFrame, items: DataFrame, products: DataFrame,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Units, revenue and profit per (Monday-started week, product) of costed lines."""
    return product_figures(orders, items, products, dates.iso_week_start(_day()).alias("week_start"), start, end)


def product_figures(
    orders: DataFrame, items: DataFrame, products: DataFrame, period: Column,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Units, revenue and profit per (`period` of the order, product) of costed lines."""
    lines = facts.line_measures(facts.costed_lines(orders, items, products, start, end))
    return lines.groupBy(period, "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("bigint").alias("profit"),
    )


def rank_top(figures: DataFrame, partition: list[str], k: int) -> DataFrame:
    """Top k rows per partition by units, ties to the lower product id."""
    w = Window.partitionBy(*partition).orderBy(F.desc("units"), "product_id")
    return figures.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """The k best sellers by units in every Monday-to-Sunday week."""
    return best_per_week(product_week_figures(facts.dated(orders), items, products), products, k)


def best_per_week(figures: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The k best sellers of each week of `figures`, with their names."""
    top = rank_top(figures, ["week_start"], k)
    names = products.select(F.col("id").alias("product_id"), "name")
    return top.join(names, "product_id", "left").select(
        "week_start", F.col("rank").cast("int"), "product_id", "name", "units", "revenue", "profit"
    )


def product_margins(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, profit and margin band per product sold, whole history.

    The band uses the unrounded margin: high from 20, medium from 10, else low.
    """
    lines = facts.line_measures(facts.costed_lines(orders, items, products))
    per = lines.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("bigint").alias("profit"),
    )
    margin = percent(F.col("profit"), F.col("revenue"))
    return per.select(
        "product_id", "units", "revenue", "profit",
        round_half_away(margin, 1).alias("margin_pct"),
        F.when(margin >= 20, "high").when(margin >= 10, "medium").otherwise("low").alias("band"),
    )


def month_summary(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date,
    week_rule: str = "shop", k: int = 5,
) -> DataFrame:
    """Month revenue, profit (revenue - known cost) and completed headers, with
    the units of the week's k best sellers."""
    m, w = month_period(as_of), week_period(as_of, week_rule)
    po = _sold_with_headers(orders, items, m.start, m.end, products)
    month = po.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("month_revenue"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("bigint").alias("month_cost"),
        F.count("*").cast("bigint").alias("month_orders"),
    )
    week = product_week_figures(orders, items, products, w.start, w.end)
    best = week.groupBy("product_id").agg(F.sum("units").alias("units"))
    units = best.orderBy(F.desc("units"), "product_id").limit(k).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("week_top_units")
    )
    return month.crossJoin(units).select(
        "month_revenue",
        (F.col("month_revenue") - F.col("month_cost")).alias("month_profit"),
        "month_orders", "week_top_units",
    )


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct lines of completed orders with the order's user and time."""
    return facts.sold_lines(orders, items, order_columns=("user_id",)).select(
        "line_id", "order_id", "user_id", "created_at", "product_id", "price", "quantity",
        (F.col("price") * F.col("quantity")).alias("revenue"),
    )


def costed_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Costed lines with revenue, cost and gross profit per line."""
    return facts.line_measures(facts.costed_lines(orders, items, products)).select(
        "line_id", "order_id", "created_at", "product_id", "price", "quantity", "unit_cost",
        "revenue", "cost", "gross_profit",
    )


def daily_report(
    orders: DataFrame, items: DataFrame, products: DataFrame, day: dt.date
) -> DataFrame:
    """The measures and net profit of one day; one row of zeros if nothing sold."""
    lines = facts.costed_lines(orders, items, products, day, day + dt.timedelta(days=1))
    po = facts.per_order(lines, [])
    return facts.summarize(po, []).select(
        F.lit(day).alias("day"), *_measures_out(),
        F.col("gross_profit").cast("bigint").alias("net_profit"),
    )


def best_sellers(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date,
    k: int = 5, week_rule: str = "shop",
) -> DataFrame:
    """The k best sellers by units in the week of `as_of`, ties to the lower id."""
    w = week_period(as_of, week_rule)
    lines = facts.line_measures(facts.costed_lines(orders, items, products, w.start, w.end))
    per = lines.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("bigint").alias("profit"),
    )
    top = per.orderBy(F.desc("units"), "product_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("units"), "product_id")))
    names = products.select(F.col("id").alias("product_id"), "name")
    return ranked.join(names, "product_id", "left").select(
        F.col("rank").cast("int"), "product_id", "name", "units", "revenue", "profit"
    )


def top_product_units(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date, k: int = 5
) -> DataFrame:
    """Units summed over the week's k best sellers (0 when nothing sold)."""
    return best_sellers(orders, items, products, as_of, k).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")
    )
