"""Readers and writers: raw deliveries, warehouse tables, exports, QA stores."""
from tillroll.sources.warehouse import Warehouse

__all__ = [
    "Warehouse",
]
