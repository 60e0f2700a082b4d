"""Season arithmetic. A season starts on 1 October and is labelled like ``2025-26``."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, pmod, substring, when

SEASON_START_MONTH = 10
OFF_SEASON_MONTHS = (7, 8, 9)
_SEASON_LABEL_PATTERN = "[0-9]{4}-[0-9]{2}"


@dataclass(frozen=True, order=True)
class Season:
    """A season identified by its start year, used as a job parameter."""

    start_year: int

    @classmethod
    def parse(cls, label: str) -> "Season":
        if not re.fullmatch(_SEASON_LABEL_PATTERN, label):
            raise ValueError(f"not a season label: {label!r}")
        return cls(int(label[:4]))

    @classmethod
    def holding(cls, as_of_date: date) -> "Season":
        return cls(
            as_of_date.year
            if as_of_date.month >= SEASON_START_MONTH
            else as_of_date.year - 1
        )

    @classmethod
    def last_completed(cls, as_of_date: date) -> "Season":
        return cls.holding(as_of_date).shifted(
            0 if as_of_date.month in OFF_SEASON_MONTHS else -1
        )

    @property
    def end_year(self) -> int:
        return self.start_year + 1

    @property
    def label(self) -> str:
        return f"{self.start_year}-{self.end_year % 100:02d}"

    def shifted(self, years: int) -> "Season":
        return Season(self.start_year + years)


def is_season_label(text: Column) -> Column:
    return text.rlike(rf"\A{_SEASON_LABEL_PATTERN}\z")


def in_seasons(labels: Sequence[str]) -> Column:
    """Check whether ``season`` is in ``labels``. An empty sequence matches all rows."""
    return col("season").isin(*labels) if labels else lit(True)


def start_year(label: Column) -> Column:
    return substring(label, 1, 4).try_cast("int")


def is_through_season(end_season: Season | None, season_col: str = "season") -> Column:
    """Check whether a row's season is no later than ``end_season``. ``None`` matches all rows."""
    return (
        lit(True)
        if end_season is None
        else start_year(col(season_col)) <= end_season.start_year
    )


def season_label_from_year(year: Column) -> Column:
    """Return the label of the season that starts in ``year``."""
    suffix = lpad(pmod(year + 1, lit(100)).cast("string"), 2, "0")
    return concat(year.cast("string"), lit("-"), suffix)


def season_ending(year: Column) -> Column:
    """Return the label of the season that ends in ``year``."""
    return season_label_from_year(year.cast("long") - 1)


def previous_season(label: Column) -> Column:
    return season_ending(start_year(label))


def season_columns_for_date(as_of_date: Column) -> dict[str, Column]:
    """Return the current, upcoming and last completed season for a date, keyed by column name."""
    month = F.month(as_of_date)
    current_start_year = F.year(as_of_date) - (month < SEASON_START_MONTH).cast("int")
    completed_start_year = when(
        month.isin(*OFF_SEASON_MONTHS), current_start_year
    ).otherwise(current_start_year - 1)
    return {
        "current_season": season_label_from_year(current_start_year),
        "upcoming_season": season_label_from_year(current_start_year + 1),
        "last_completed_season": season_label_from_year(completed_start_year),
    }
