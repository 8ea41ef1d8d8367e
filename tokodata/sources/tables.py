"""Typed loading of the shop tables.

`load_table` reads one table with its declared schema and fills columns the
source lacks with the defaults the original table definitions give (status
`pending`, total 0, price 0, quantity 1); explicit NULLs in the data stay NULL.
`Shop` bundles the tables of one location and loads each lazily on first use.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tokodata.sources.schemas import TABLES

# Defaults the original table definitions give to columns an insert leaves out.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "shop_orders": {"total": 0, "status": "pending"},
    "order_items": {"price": 0, "quantity": 1},
}

# Older extracts name the order line's name column differently.
COLUMN_ALIASES: dict[str, dict[str, str]] = {
    "order_items": {"product_name": "name"},
}

SELF_DESCRIBING = {"parquet", "orc"}

# Month partition column of stored order headers and lines (see `write_shop`).
PARTITION_COLUMN = "order_month"
# The order id by which stored order headers and lines are bucketed.
ORDER_KEYS = {"shop_orders": "id", "order_items": "order_id"}


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of table `name` under `location`: one file or folder per table."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def bucketed_name(path: str) -> str:
    """The catalogue's name of a table whose files at `path` are bucketed (see `write_shop`)."""
    return f"shop_{hashlib.md5(path.encode()).hexdigest()}"


def conform(
    df: DataFrame, table: str, loaded_at: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Project `df` onto the declared schema of `table`.

    Present columns are cast to their declared type. Absent columns get the
    table's default, `loaded_at` for `created_at`/`updated_at` when given, else
    NULL. A legacy alias (such as `product_name`) fills its column when the
    column itself is absent. Columns named in `keep` pass through unchanged.
    """
    schema: StructType = TABLES[table]
    present = set(df.columns)
    defaults = COLUMN_DEFAULTS.get(table, {})
    aliases = {v: k for k, v in COLUMN_ALIASES.get(table, {}).items()}
    cols = []
    for f in schema.fields:
        if f.name in present:
            col = F.col(f.name)
        elif f.name in aliases and aliases[f.name] in present:
            col = F.col(aliases[f.name])
        elif f.name in defaults:
            col = F.lit(defaults[f.name])
        elif f.name in ("created_at", "updated_at") and loaded_at is not None:
            col = loaded_at
        else:
            col = F.lit(None)
        cols.append(col.cast(f.dataType).alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep if k in present])


def load_table(
    spark: SparkSession, location: str, name: str, fmt: str = "parquet", only: Column | None = None,
) -> DataFrame:
    """Read table `name` from `location` with its declared schema.

    For self-describing formats only the columns the files hold are requested
    (the footer lists them; nothing is inferred from the data), so absent
    columns can take their defaults in `conform`. Other formats are read with
    the full declared schema. A table that the session's catalogue knows as bucketed
    is read with its buckets. `only` limits the files that are read by a condition on
    their metadata.
    """
    schema = TABLES[name]
    path = table_path(location, name, fmt)
    if name in ORDER_KEYS and spark.catalog.tableExists(bucketed_name(path)):
        df = spark.table(bucketed_name(path))
        return conform(df if only is None else df.where(only), name, keep=(PARTITION_COLUMN,))
    reader = spark.read.format(fmt)
    partitioned = False
    if fmt in SELF_DESCRIBING:
        held = set(reader.load(path).columns)
        wanted = [f for f in schema.fields if f.name in held]
        types = {f.name: f.dataType for f in schema.fields}
        for alias, target in COLUMN_ALIASES.get(name, {}).items():
            if alias in held and target not in held:
                wanted.append(StructField(alias, types[target], True))
        partitioned = PARTITION_COLUMN in held
        if partitioned:
            wanted.append(StructField(PARTITION_COLUMN, DateType(), True))
        df = spark.read.format(fmt).schema(StructType(wanted)).load(path)
    else:
        df = reader.schema(schema).load(path)
    if only is not None:
        df = df.where(only)
    # The month partition column is kept so period filters can prune partitions.
    return conform(df, name, keep=(PARTITION_COLUMN,) if partitioned else ())


@dataclass
class Shop:
    """The shop's tables at one location, each loaded on first access."""

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.location, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def load_shop(spark: SparkSession, location: str, fmt: str = "parquet") -> Shop:
    """Bundle of the shop tables stored at `location` in format `fmt`."""
    return Shop(spark, location, fmt)


def parse_checkouts(raw: DataFrame, column: str = "value") -> DataFrame:
    """Checkout requests from JSON text, as the storefront posts them.

    Every leaf is read as text (numbers stay as typed, `"12.5x"` included) so
    validation can apply the storefront's own parsing later; seq and ts come
    from the request envelope. Rows that are not JSON objects give NULL fields.
    """
    parsed = F.from_json(F.col(column), TABLES["checkouts"])
    return raw.select(parsed.alias("c")).select("c.*")
