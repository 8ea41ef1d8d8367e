"""Catalogue listings, searches and maintenance jobs.

Maintenance jobs apply a table of change requests to the catalogue as joins and
per-key aggregates: the latest edit wins (max_by on seq), status toggles are
counted and applied by parity, and deletions are guarded by a semi join
against the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokodata.functions.text import contains_any, is_empty
from tokodata.plans.ordering import latest_per_key, with_position

DEFAULT_IMAGE = "/images/default-product.jpg"

LISTED = ["id", "name", "description", "price", "image", "category", "status", "created_at", "updated_at"]


def list_products(products: DataFrame) -> DataFrame:
    """Catalogue columns without cost or stock, newest first (NULL last)."""
    ranked = with_position(products.select(*LISTED))
    return ranked.select("position", *LISTED)


def active_catalog(products: DataFrame, limit: int = 10) -> DataFrame:
    """The first `limit` active products by id."""
    return (
        products.filter(F.col("status") == "active").orderBy("id").limit(limit)
        .select("id", "name", "description", "price", "image", "category")
    )


def products_by_id(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Product rows for distinct requested ids, with a found flag."""
    k = keys.select(F.col("id").cast("bigint")).filter(F.col("id").isNotNull()).distinct()
    cols = ["name", "price", "unit_cost", "stock", "category", "status"]
    p = products.select("id", *cols, F.lit(True).alias("found"))
    return k.join(p, "id", "left").select(
        "id", F.coalesce("found", F.lit(False)).alias("found"), *cols
    )


def search_catalog(products: DataFrame, term: str | None) -> DataFrame:
    """Active products whose name, description or category contains the term."""
    return products.filter(
        (F.col("status") == "active") & contains_any(["name", "description", "category"], term)
    ).select("id", "name", "price", "category")


def filter_products(
    products: DataFrame, term: str | None = "", status: str = "all", category: str = "all"
) -> DataFrame:
    """Text match AND exact status AND exact category; `all` disables a filter."""
    cond = contains_any(["name", "description", "category"], term)
    if status != "all":
        cond = cond & (F.col("status") == status)
    if category != "all":
        cond = cond & (F.col("category") == category)
    return products.filter(cond).select("id", "name", "price", "category", "status")


def _image(c):
    return F.when(is_empty(c), F.lit(DEFAULT_IMAGE)).otherwise(c)


def latest_updates(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The winning `update` per existing product id (highest seq)."""
    ups = changes.filter(F.col("action") == "update").join(
        products.select("id"), "id", "left_semi"
    )
    return latest_per_key(
        ups.select("id", "seq", "ts", "name", "description", "price", "image", "category", "status"),
        "id",
    )


def upsert_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Edited products after their latest update; cost and stock untouched."""
    win = latest_updates(products, changes)
    keep = products.select("id", "unit_cost", "stock")
    return win.join(keep, "id").select(
        "id", "name", "description", "price", _image(F.col("image")).alias("image"),
        "category", "status", "unit_cost", "stock", F.col("ts").alias("updated_at"),
    )


def new_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Catalogue rows for `insert` requests, with ids after the current maximum.

    The id is the previous maximum plus the request's rank in seq order taken
    as seq - min(seq) + 1: unique and stable on retry, possibly with gaps.
    """
    ins = changes.filter(F.col("action") == "insert")
    base = products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max")).crossJoin(
        ins.agg(F.min("seq").alias("_min"))
    )
    return ins.crossJoin(base).select(
        (F.col("_max") + F.col("seq") - F.col("_min") + 1).alias("id"),
        "name", "description", "price", _image(F.col("image")).alias("image"),
        "category", "status", F.lit(None).cast("bigint").alias("unit_cost"),
        F.lit(0).cast("bigint").alias("stock"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )


def flip_status(status, times):
    """Status after `times` toggles: active<->inactive, anything else to active."""
    once = F.when(status == "active", "inactive").otherwise("active")
    twice = F.when(status == "active", "active").otherwise("inactive")
    return F.when(times == 0, status).when(times % 2 == 1, once).otherwise(twice)


def toggle_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Status before and after each toggled product's toggles, applied by parity."""
    counts = changes.filter((F.col("action") == "toggle") & F.col("id").isNotNull()).groupBy("id").agg(
        F.count("*").alias("toggles")
    )
    return products.select("id", F.col("status").alias("status_before")).join(counts, "id").select(
        "id", "status_before", flip_status(F.col("status_before"), F.col("toggles")).alias("status_after"),
        "toggles",
    )


def delete_products(products: DataFrame, changes: DataFrame, items: DataFrame) -> DataFrame:
    """Outcome per requested deletion: a product on any order line is blocked."""
    req = changes.filter((F.col("action") == "delete") & F.col("id").isNotNull()).select("id").distinct()
    exists = req.join(products.select("id"), "id", "left_semi").withColumn("found", F.lit(True))
    # Distinct product ids first: the map-side distinct folds a popular product's
    # many lines into one row before the shuffle.
    sold = items.select(F.col("product_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    used = req.join(sold, "id", "left_semi").withColumn("used", F.lit(True))
    out = req.join(exists, "id", "left").join(used, "id", "left")
    found = F.coalesce("found", F.lit(False))
    used_c = F.coalesce("used", F.lit(False))
    return out.select(
        "id", found.alias("found"), (found & ~used_c).alias("deleted"), (found & used_c).alias("blocked")
    )


def catalogue_after_changes(products: DataFrame, changes: DataFrame, items: DataFrame) -> DataFrame:
    """The catalogue after a feed of inserts, updates, toggles and deletes.

    Per product, the latest update overwrites the edited fields, toggles after
    it flip the status by parity, a delete removes the product unless it is on
    an order line, and inserts are appended with new ids. updated_at is the time
    of the last change applied (by arrival order).
    """
    win = latest_updates(products, changes).select(
        "id", F.col("seq").alias("u_seq"), F.col("ts").alias("u_ts"),
        *[F.col(c).alias(f"u_{c}") for c in ["name", "description", "price", "image", "category", "status"]],
    )
    toggles = changes.filter((F.col("action") == "toggle") & F.col("id").isNotNull()).select("id", "seq", "ts")
    gone = delete_products(products, changes, items).filter("deleted").select("id")
    base = products.join(gone, "id", "left_anti").join(win, "id", "left")
    after_update = F.col("u_seq").isNull() | (F.col("seq") > F.col("u_seq"))
    late = base.join(toggles, "id").filter(after_update).groupBy("id").agg(
        F.count("*").alias("n_toggles"), F.max_by("ts", "seq").alias("t_ts")
    )
    edited = F.col("u_seq").isNotNull()

    def pick(c):
        return F.when(edited, F.col(f"u_{c}")).otherwise(F.col(c))

    status = flip_status(pick("status"), F.coalesce("n_toggles", F.lit(0)))
    out = base.join(late, "id", "left").select(
        "id", pick("name").alias("name"), pick("description").alias("description"),
        pick("price").alias("price"),
        F.when(edited, _image(F.col("u_image"))).otherwise(F.col("image")).alias("image"),
        pick("category").alias("category"), status.alias("status"), "unit_cost", "stock",
        "created_at",
        F.coalesce(F.col("t_ts"), F.col("u_ts"), F.col("updated_at")).alias("updated_at"),
    )
    return out.unionByName(new_products(products, changes))


def products_after_upserts(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The whole catalogue with edits applied and inserted products appended."""
    edited = upsert_products(products, changes)
    fields = ["name", "description", "price", "image", "category", "status", "updated_at"]
    e = edited.select("id", *[F.col(c).alias(f"e_{c}") for c in fields], F.lit(True).alias("e_hit"))
    merged = products.join(e, "id", "left").select(
        "id",
        *[F.when(F.col("e_hit"), F.col(f"e_{c}")).otherwise(F.col(c)).alias(c) for c in fields[:-1]],
        "unit_cost", "stock", "created_at",
        F.when(F.col("e_hit"), F.col("e_updated_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return merged.unionByName(new_products(products, changes))
