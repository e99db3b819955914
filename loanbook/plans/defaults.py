"""Default reporting dates for the named queries."""

from datetime import date, datetime

AS_OF = date(2024, 6, 15)
NOW = datetime(2024, 6, 15, 22, 30)
FIRST_MONTH_END = date(2022, 1, 31)
LAST_MONTH_END = date(2024, 5, 31)
