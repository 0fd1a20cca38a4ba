"""The bundle of shop tables that every operator takes and returns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

TABLE_NAMES = (
    "categories", "characteristics", "products", "product_characteristics", "customers",
    "shop_orders", "order_items", "carts", "cart_products",
)


class ShopTables:
    """The nine relational tables of the shop as DataFrames.

    Each table is given as a DataFrame or as a function that makes one; a
    function runs the first time its table is used, so a job pays for listing
    and checking only the tables it reads. Operators never mutate a bundle;
    maintenance operators return a new one through :meth:`replace`, so the
    inputs stay valid for comparison or rollback.
    """

    __slots__ = ("_tables",)

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(TABLE_NAMES) - set(tables)
        extra = set(tables) - set(TABLE_NAMES)
        if missing or extra:
            raise TypeError(f"missing tables {sorted(missing)}, unknown tables {sorted(extra)}")
        object.__setattr__(self, "_tables", dict(tables))

    def __getattr__(self, name: str) -> DataFrame:
        tables = object.__getattribute__(self, "_tables")
        if name not in tables:
            raise AttributeError(name)
        value = tables[name]
        if not isinstance(value, DataFrame):
            value = value()
            tables[name] = value
        return value

    def __setattr__(self, name, value):
        raise AttributeError("ShopTables is immutable; use replace()")

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> ShopTables:
        merged = dict(object.__getattribute__(self, "_tables"))
        merged.update(tables)
        return ShopTables(**merged)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


@dataclass(frozen=True)
class Applied:
    """Result of applying a change feed: the new tables and the refused changes.

    ``rejected`` has at least ``seq`` and ``reason`` columns.
    """

    tables: ShopTables
    rejected: DataFrame
