"""Access to the canonical extract tables of one engagement.

An engagement is a folder holding one Parquet table per extract (``doc_lines.parquet``,
``doc_headers.parquet`` and so on). Reads are lazy: nothing is scanned until an action,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Tables of the canonical model and their key columns.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "companies": ("company",),
    "currencies": ("currency",),
    "fx_rates": (),
    "accounts": ("company", "account", "lang"),
    "ledger_totals": ("company", "account", "fiscal_year", "ledger", "side"),
    "partners": ("partner_id",),
    "doc_headers": ("company", "fiscal_year", "doc_id"),
    "doc_lines": ("company", "fiscal_year", "doc_id", "line"),
    "po_lines": ("po_id", "po_line"),
    "po_history": ("doc_id", "doc_line"),
    "change_log": ("object_class", "object_id", "change_id", "table_name", "row_key", "field", "action"),
    "payment_runs": ("company", "doc_id", "proposal"),
    "sales_items": ("doc_id", "line"),
    "users": ("user_id",),
    "roles": ("role",),
    "transactions": ("tcode",),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract table of the engagement folder ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Extract:
    """The extract tables of one engagement folder, read on first use."""

    spark: SparkSession
    root: str
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_KEYS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
