"""Star schema storage and the jobs that write to it."""

from waitscope.warehouse.store import Warehouse

__all__ = ["Warehouse"]
