"""Declared schemas, readers and writers for the retail tables."""

from panelcast.sources.tables import (
    AR_SERIES_SCHEMA, BOOK_SALES_SCHEMA, HOLIDAY_EVENTS_SCHEMA, PROMO_PLAN_SCHEMA,
    RETAIL_MONTHLY_SCHEMA, STORE_SALES_SCHEMA, read_ar_series, read_book_sales,
    read_holiday_events, read_promo_plan, read_retail_monthly, read_store_sales,
    table_path,
)

__all__ = [
    "AR_SERIES_SCHEMA", "BOOK_SALES_SCHEMA", "HOLIDAY_EVENTS_SCHEMA", "PROMO_PLAN_SCHEMA",
    "RETAIL_MONTHLY_SCHEMA", "STORE_SALES_SCHEMA", "read_ar_series", "read_book_sales",
    "read_holiday_events", "read_promo_plan", "read_retail_monthly", "read_store_sales",
    "table_path",
]
