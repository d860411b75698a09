"""Business rules of the daily footprint, kept in one frozen object.

Every value that decides which rows survive or how a flag is set lives here, so a
run can be reproduced from its ``Rules`` and its run date alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Run date the sample sources are built around; jobs take their own.
DEFAULT_RUN_DATE = dt.date(2024, 6, 15)

# Company size segments the footprint targets, upper case as the segment source writes
# them. The Ñ is the precomposed code point U+00D1.
TARGET_SEGMENTS = ("MEDIANA", "PEQUEÑA", "MICRO")

# Holder segments of a service line that mark its premises as commercial, title case as
# the line products source writes them.
BUSINESS_HOLDER_SEGMENTS = ("Corporaciones", "Gran Empresa", "Mediana", "Pequeña", "Micro")

# The five labels a company segment can take in the segment source.
SEGMENT_LABELS = ("MICRO", "PEQUEÑA", "MEDIANA", "GRANDE", "CORPORACIONES")

# Rival flags whose presence grants the free-month promotion.
FREE_MONTH_RIVALS = ("comp_2", "comp_4", "comp_7")

RIVAL_FLAGS = tuple(f"comp_{i}" for i in range(1, 8))

HOLDING_COUNTS = (
    "n_voice",
    "n_mobile_broadband",
    "n_m2m",
    "n_fixed_line",
    "n_adsl",
    "n_fiber",
    "n_tv",
)

SALES_ROLES = ("manager", "deputy_manager", "sales_head", "supervisor", "account_executive")


@dataclass(frozen=True)
class Rules:
    """Switches and lists that shape the footprint.

    ``composite_key`` deduplicates empty terminations by the (address, unit) pair
    instead of the concatenated text key, so premises such as (1, 23) and (12, 3) no
    longer collide. ``blank_is_vacant`` treats an empty line id like a missing one
    when deriving the fiber status, so empty terminations report their vacancy.
    """

    target_segments: tuple[str, ...] = TARGET_SEGMENTS
    business_holder_segments: tuple[str, ...] = BUSINESS_HOLDER_SEGMENTS
    free_month_rivals: tuple[str, ...] = FREE_MONTH_RIVALS
    composite_key: bool = False
    blank_is_vacant: bool = False


def run_month(as_of: dt.date) -> dt.date:
    """First day of the run date's month: the partition of monthly sources a run reads."""
    return as_of.replace(day=1)


def previous_month(first_of_month: dt.date) -> dt.date:
    """First day of the month before the given month."""
    return (first_of_month.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def as_date(value: dt.date | str | None) -> dt.date:
    """Accept a date or ISO text; ``None`` means the default run date."""
    if value is None:
        return DEFAULT_RUN_DATE
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
