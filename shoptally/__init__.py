"""PySpark order analytics for an online shop."""

from shoptally.session import build_session
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store

__all__ = ["Shop", "Store", "build_session"]
