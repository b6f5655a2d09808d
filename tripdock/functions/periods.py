"""Helpers for monthly periods (``YYYY-MM``) and names templated on them."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, lit, substring_index, trunc, when

_PLACEHOLDER_PATTERNS = {"{year}": "([0-9]{4})", "{month}": "(0[1-9]|1[0-2])"}


@dataclass(frozen=True)
class MonthlyName:
    """A name template with year and month placeholders, such as ``trips_{year}-{month}.csv``."""

    template: str

    def of(self, period: str) -> str:
        """Render the template for a period."""
        year, month = _split_period(period)
        return self.template.replace("{year}", year).replace("{month}", month)

    def period_in(self, name: str) -> str | None:
        """Parse the period from a name, or return None if it does not fully match the template."""
        match = re.fullmatch(self._pattern, name)
        return "-".join(match.group(*self._groups)) if match else None

    def column_of(self, period: Column) -> Column:
        """Render the template for a column of periods, preserving nulls."""
        substitutions = {
            "{year}": substring_index(period, "-", 1),
            "{month}": substring_index(period, "-", -1),
        }
        return concat(*[substitutions.get(token, lit(token)) for token in self._pieces])

    def matches(self, name: Column) -> Column:
        """Check whether each name fully matches the template."""
        return name.rlike(rf"\A{self._pattern}\z")

    def period_column(self, name: Column) -> Column:
        """Parse the period from a column of names, returning null for names that do not match."""
        return when(self.matches(name), self.leading_period(name))

    def leading_period(self, text: Column) -> Column:
        """Extract the period by position from text known to start with a matching name."""
        year_pos = self.template.replace("{month}", "MM").index("{year}") + 1
        month_pos = self.template.replace("{year}", "YYYY").index("{month}") + 1
        return concat(text.substr(year_pos, 4), lit("-"), text.substr(month_pos, 2))

    @property
    def _pieces(self) -> list[str]:
        return [
            token for token in re.split(r"(\{year\}|\{month\})", self.template) if token
        ]

    @property
    def _groups(self) -> tuple[int, int]:
        return (
            (1, 2)
            if self.template.index("{year}") < self.template.index("{month}")
            else (2, 1)
        )

    @property
    def _pattern(self) -> str:
        """The regex for the template. Repeated placeholders must match the same value."""
        pattern = re.escape(self.template)
        for (placeholder, capture), group in zip(
            _PLACEHOLDER_PATTERNS.items(), self._groups
        ):
            escaped = re.escape(placeholder)
            pattern = pattern.replace(escaped, capture, 1).replace(
                escaped, rf"(?:\{group})"
            )
        return pattern


def month_range(start: str, end: str) -> list[str]:
    """Return the periods from ``start`` (inclusive) to ``end`` (exclusive)."""
    start_index = _month_number(start)
    end_index = _month_number(end)
    if end_index < start_index:
        raise ValueError(
            f"The range of months ends at {end}, before it starts at {start}"
        )
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}"
        for index in range(start_index, end_index)
    ]


def date_of(timestamp: Column) -> Column:
    """Return the date of a wall-clock timestamp, independent of the session time zone."""
    return timestamp.cast("date")


def month_of(timestamp: Column) -> Column:
    """Truncate to the first day of the month, which is cheaper to group by than a period string."""
    return trunc(date_of(timestamp), "month")


def period_of(timestamp: Column) -> Column:
    """Format a date or wall-clock timestamp as a ``YYYY-MM`` period."""
    return date_format(month_of(timestamp), "yyyy-MM")


def first_day(period: Column) -> Column:
    return concat(period, lit("-01")).cast("date")


def _split_period(period: str) -> tuple[str, str]:
    match = re.fullmatch("-".join(_PLACEHOLDER_PATTERNS.values()), period)
    if match is None:
        raise ValueError(f"A month is written YYYY-MM, not {period!r}")
    return match.group(1, 2)


def _month_number(period: str) -> int:
    year, month = _split_period(period)
    return int(year) * 12 + int(month) - 1
