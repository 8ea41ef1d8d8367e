"""Display exports: the codes, labels and amounts the shop's pages show, as
columns, and finance report documents written as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokodata.functions import dates
from tokodata.functions.status import status_label
from tokodata.functions.text import is_empty, padded_code, rupiah
from tokodata.plans import facts

DEFAULT_IMAGE = "/images/default-product.jpg"
DEFAULT_DESCRIPTION = "Produk berkualitas dari toko kami."

# Payment method labels shown on the order pages.
PAYMENT_LABELS = {"COD": "Bayar di Tempat (COD)", "midtrans": "Pembayaran Online"}


def indonesian_date(c: Column) -> Column:
    """`12 Juni 2024`: day, Indonesian month name, year."""
    return F.concat_ws(" ", F.dayofmonth(c).cast("string"), dates.month_name_id(c), F.year(c).cast("string"))


def order_display(orders: DataFrame) -> DataFrame:
    """Order export: ORD code, receipt code, rupiah total and status labels."""
    method = F.col("payment_method")
    pay = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in PAYMENT_LABELS.items() for x in kv]), method),
        method,
    )
    return orders.select(
        "id",
        padded_code("#ORD-", "id").alias("code"),
        F.substring("order_number", -6, 6).alias("receipt"),
        rupiah(F.coalesce("total", F.lit(0))).alias("total_text"),
        status_label(F.col("status"), "admin_list").alias("status_admin_list"),
        status_label(F.col("status"), "admin_dashboard").alias("status_admin_dashboard"),
        status_label(F.col("status"), "customer_list").alias("status_customer_list"),
        status_label(F.col("status"), "customer_dashboard").alias("status_customer_dashboard"),
        F.concat_ws(
            ", ", indonesian_date(F.col("created_at")), F.date_format("created_at", "HH:mm")
        ).alias("date_text"),
        pay.alias("payment_text"),
    )


def user_display(accounts: DataFrame) -> DataFrame:
    """Account export: USR code, handle, initial, role and status labels."""
    name = F.col("name")
    return accounts.select(
        "id",
        padded_code("#USR-", "id").alias("code"),
        F.when(
            name.isNotNull(), F.concat(F.lit("@"), F.regexp_replace(F.lower(name), r"(?U)\s+", ""))
        ).alias("handle"),
        F.when(is_empty(name), F.lit("U")).otherwise(F.upper(F.substring(name, 1, 1))).alias("initial"),
        F.when(F.col("role") == "admin", "Admin").otherwise("Customer").alias("role_label"),
        F.when(F.col("status") == "active", "Aktif").otherwise("Nonaktif").alias("status_label"),
        indonesian_date(F.col("created_at")).alias("joined_text"),
        F.when(F.col("updated_at").isNull(), F.lit("Belum pernah diperbarui"))
        .otherwise(indonesian_date(F.col("updated_at"))).alias("update_note"),
    )


def product_display(products: DataFrame) -> DataFrame:
    """Catalogue export: code, rupiah price, fallbacks and a status label."""
    return products.select(
        "id",
        padded_code("#", "id").alias("code"),
        rupiah(F.coalesce("price", F.lit(0))).alias("price_text"),
        F.when(is_empty("image"), F.lit(DEFAULT_IMAGE)).otherwise(F.col("image")).alias("image"),
        F.when(is_empty("description"), F.lit(DEFAULT_DESCRIPTION))
        .otherwise(F.col("description")).alias("description"),
        F.when(F.col("status") == "active", "Aktif").when(F.col("status") == "inactive", "Nonaktif")
        .otherwise("Tidak diketahui").alias("status_label"),
    )


def compact_rupiah(c: Column) -> Column:
    """`Rp 1.5Jt` from a million, `Rp 25K` from a thousand, else `Rp 900`.

    Rounded half up on the exact whole-rupiah amount (1,350,000 is 1.4Jt).
    """
    v = c.cast("bigint")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(v)
    tenths = F.floor((a + 50_000) / 100_000).cast("bigint")
    thousands = F.floor((a + 500) / 1_000).cast("bigint")
    return (
        F.when(a >= 1_000_000, F.concat(
            F.lit("Rp "), sign, F.floor(tenths / 10).cast("bigint").cast("string"), F.lit("."),
            (tenths % 10).cast("string"), F.lit("Jt"),
        ))
        .when(a >= 1_000, F.concat(F.lit("Rp "), sign, thousands.cast("string"), F.lit("K")))
        .otherwise(F.concat(F.lit("Rp "), v.cast("string")))
    )


def period_measures(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Costed measures per day, week (Monday), month and year with sales.

    Columns: grain, period_start, detail_start (the day, or the month for a
    year), order_count, revenue, cost, gross_profit. Detail rows come from one
    per-order frame with grouping sets, so the history is scanned once.
    """
    day = F.to_date("created_at")
    po = facts.per_order(facts.costed_lines(orders, items, products), [day.alias("day")])
    po = po.select(
        "*",
        dates.iso_week_start(F.col("day")).alias("week"),
        F.trunc("day", "month").alias("month"),
        F.trunc("day", "year").alias("year"),
    )
    grouped = po.groupingSets(
        [["week", "day"], ["month", "day"], ["year", "month"], ["week"], ["month"], ["year"]],
        "week", "month", "year", "day",
    ).agg(
        F.grouping_id().alias("gid"),
        *facts.measures(po),
    )
    return grouped


def _summaries(measures: DataFrame) -> DataFrame:
    week, month, year, day = (F.col(c) for c in ("week", "month", "year", "day"))
    return measures.filter(day.isNull() & ~(year.isNotNull() & month.isNotNull())).select(
        F.when(week.isNotNull(), F.lit("week")).when(month.isNotNull(), F.lit("month"))
        .otherwise(F.lit("year")).alias("grain"),
        F.coalesce(week, month, year).alias("period_start"),
        "order_count", "revenue", "cost", "gross_profit",
    ).filter("period_start IS NOT NULL")


def period_summaries(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Measures of each week, month and year with sales."""
    return _summaries(period_measures(orders, items, products))


def report_documents(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One document per week, month and year with sales: its ordered detail
    rows (per day, or per month for a year) and its summary measures."""
    g = period_measures(orders, items, products)
    week, month, year, day = (F.col(c) for c in ("week", "month", "year", "day"))
    detail_rows = g.filter(day.isNotNull() | (year.isNotNull() & month.isNotNull())).select(
        F.when(week.isNotNull(), F.lit("week")).when(year.isNotNull(), F.lit("year"))
        .otherwise(F.lit("month")).alias("grain"),
        F.coalesce(week, year, month).alias("period_start"),
        F.coalesce(day, month).alias("start"),
        "order_count", "revenue", "cost", "gross_profit",
    )
    details = detail_rows.groupBy("grain", "period_start").agg(
        F.array_sort(
            F.collect_list(F.struct("start", "order_count", "revenue", "cost", "gross_profit"))
        ).alias("detail")
    )
    return _summaries(g).join(details, ["grain", "period_start"]).select(
        "grain", "period_start", "detail", "order_count", "revenue", "cost", "gross_profit"
    )


def revenue_display(report: DataFrame) -> DataFrame:
    """Export form of period measures: Indonesian labels, rupiah and compact amounts.

    `report` has grain, period_start and the measures (one row per period, as
    from `period_summaries`); TOTAL rows are added per grain for weeks and months.
    """
    label = (
        F.when(F.col("grain") == "week", F.concat(F.lit("Minggu "), F.date_format("period_start", "dd/MM/yyyy")))
        .when(F.col("grain") == "month", dates.month_label(F.col("period_start")))
        .otherwise(dates.year_label(F.col("period_start")))
    )
    rows = report.select(
        "grain", "period_start", F.lit(False).alias("is_total"), label.alias("label"),
        "order_count", "revenue", "cost", "gross_profit",
    )
    totals = report.filter(F.col("grain").isin("week", "month")).groupBy("grain").agg(
        F.lit(None).cast("date").alias("period_start"), F.lit(True).alias("is_total"),
        F.lit("TOTAL").alias("label"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("revenue").cast("bigint").alias("revenue"), F.sum("cost").cast("bigint").alias("cost"),
        F.sum("gross_profit").cast("bigint").alias("gross_profit"),
    )
    both = rows.unionByName(totals)
    return both.select(
        "grain", "period_start", "is_total", "label",
        "order_count",
        rupiah("revenue").alias("revenue_text"), rupiah("cost").alias("cost_text"),
        rupiah("gross_profit").alias("profit_text"),
        compact_rupiah(F.col("revenue")).alias("revenue_compact"),
        compact_rupiah(F.col("gross_profit")).alias("profit_compact"),
    )
