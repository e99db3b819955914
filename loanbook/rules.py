"""Configurable business rules and their defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, time
from decimal import Decimal
from typing import Self

from pyspark.sql import Column

MINUTES_PER_DAY = 24 * 60
POLL_INTERVAL_SECONDS = 180


@dataclass(frozen=True)
class AgingBand:
    """A range of days past due, from ``first_day`` up to the start of the next band."""

    band_id: int
    first_day: int
    label: str
    column: str


# Statement aging bands: 1-30, 31-60, 61-90 and over 90 days past due.
AGING_BANDS = (
    AgingBand(1, 1, "VDO30", "aged_30"),
    AgingBand(2, 31, "VDO60", "aged_60"),
    AgingBand(3, 61, "VDO90", "aged_90"),
    AgingBand(4, 91, "VDOM90", "aged_over_90"),
)

# Products that the partner identifies by code rather than by product id.
PRODUCT_CODES = {1007: "L24", 1008: "L25"}


@dataclass(frozen=True)
class StatementRules:
    """Configuration for statement contents.

    Attributes:
        bands: the aging bands, in ascending order.
        aging_scale: decimal places kept in a band's total; 0 reports whole currency units.
        months: number of calendar months of dues, including the statement month.
        tax_factor: multiplier that adds value-added tax to interest.
        product_codes: codes reported in place of product ids.
        interest_needs_principal: report an interest payment only once principal has been paid.
    """

    bands: tuple[AgingBand, ...] = AGING_BANDS
    aging_scale: int = 0
    months: int = 19
    tax_factor: Decimal = Decimal("1.16")
    product_codes: Mapping[int, str] = field(default_factory=PRODUCT_CODES.copy)
    interest_needs_principal: bool = True

    @property
    def aged_columns(self) -> list[str]:
        return [band.column for band in self.bands]

    @property
    def due_columns(self) -> list[str]:
        return [f"due_m{month_no:02d}" for month_no in range(self.months)]


@dataclass(frozen=True)
class ServiceHours:
    """A daily window ``[wake, sleep)`` in minutes since midnight; defaults to the whole day.

    The window wraps past midnight when ``wake`` is later than ``sleep``.
    """

    wake: int = 0
    sleep: int = MINUTES_PER_DAY

    @classmethod
    def between(cls, start_time: str, end_time: str) -> Self:
        """Create a window from start and end times in ``HH:MM`` format."""
        start = time.fromisoformat(start_time)
        end = time.fromisoformat(end_time)
        return cls(start.hour * 60 + start.minute, end.hour * 60 + end.minute)

    def holds_minute(self, minute: int | Column) -> bool | Column:
        """Return whether a minute of the day, given as an int or a Column, is in the window."""
        has_started = minute >= self.wake
        not_ended = minute < self.sleep
        return (
            has_started | not_ended
            if self.wake > self.sleep
            else has_started & not_ended
        )

    def holds(self, timestamp: datetime) -> bool:
        return self.holds_minute(timestamp.hour * 60 + timestamp.minute)


@dataclass(frozen=True)
class AlertRules:
    """Alert on each consecutive failure below ``quiet_from``, then once per ``remind_every``."""

    quiet_from: int = 10
    remind_every: int = 20

    def reminds_at(self, fail_count: int | Column) -> bool | Column:
        return fail_count % self.remind_every == 0

    def alerts_at(self, fail_count: int | Column) -> bool | Column:
        """Return whether reaching ``fail_count`` consecutive failures raises an alert."""
        return (fail_count < self.quiet_from) | self.reminds_at(fail_count)


DEFAULT_STATEMENT_RULES = StatementRules()
DEFAULT_SERVICE_HOURS = ServiceHours.between("06:00", "23:01")
DEFAULT_ALERT_RULES = AlertRules()
