"""Structured Streaming: refreshes started by landing-folder events or new CSV exports, and daily sales kept current."""
from .daily_sales import daily_sales, live_daily_sales, start_daily_sales

__all__ = ["daily_sales", "live_daily_sales",
            "start_daily_sales"
           ]
