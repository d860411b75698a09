"""Derived business columns of the footprint: fiber status, release age, promotion and
commercial flags, and the rendering of value sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiberlens.rules import BUSINESS_HOLDER_SEGMENTS, FREE_MONTH_RIVALS

OCCUPIED = "Ocupada"
AVAILABLE = "Disponible"
NO_VACANCY = "Sin Vacancia"
NOT_AVAILABLE = "No Disponible"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiber_status(line: Column | str, ports: Column | str, blank_is_vacant: bool = False) -> Column:
    """Availability of a termination.

    A termination with a line is 'Ocupada' (an empty or blank line id counts as a line
    unless ``blank_is_vacant``, which treats exactly '' as no line). Otherwise the free
    ports decide: above 0 'Disponible', 0 'Sin Vacancia', NULL 'No Disponible'; a
    negative count gives NULL.
    """
    line, ports = _col(line), _col(ports)
    occupied = line.isNotNull()
    if blank_is_vacant:
        occupied = occupied & (line != "")
    return (
        F.when(occupied, F.lit(OCCUPIED))
        .when(ports > 0, F.lit(AVAILABLE))
        .when(ports == 0, F.lit(NO_VACANCY))
        .when(ports.isNull(), F.lit(NOT_AVAILABLE))
    )


def weeks_since_release(release: Column | str, as_of: dt.date) -> Column:
    """Whole weeks from the release date to the run date, rounded up.

    0 days give 0, 1 to 7 days 1, 8 days 2; future dates give 0 or negative weeks
    (-1 day 0, -7 days -1). NULL without a release date.
    """
    days = F.datediff(F.lit(as_of), _col(release))
    return F.ceil(days / F.lit(7)).cast("int")


def free_month_flag(*flags: Column | str) -> Column:
    """1 when any of the given rival flags is non-NULL and not 0, else 0."""
    cols = [_col(c) for c in (flags or FREE_MONTH_RIVALS)]
    any_present = cols[0] != 0
    for c in cols[1:]:
        any_present = any_present | (c != 0)
    return F.when(any_present, F.lit(1)).otherwise(F.lit(0))


def commercial_flag(
    registered: Column | str,
    holder_segment: Column | str,
    business_segments: tuple[str, ...] = BUSINESS_HOLDER_SEGMENTS,
) -> Column:
    """1 when the premises are registered (``registered`` is non-NULL) or the line
    holder's segment is one of ``business_segments`` (case matters), else 0."""
    is_business = _col(holder_segment).isin(*business_segments)
    return F.when(_col(registered).isNotNull() | is_business, F.lit(1)).otherwise(F.lit(0))


def default_flags(*flags: str) -> dict[str, Column]:
    """Unknown (NULL) rival flags read as absent (0), as int: ``{name: expression}``."""
    return {c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in flags}


def stamp_run_date(as_of: dt.date) -> Column:
    """The run date as a date literal, one value for every row of a run."""
    return F.lit(as_of).cast("date")


def render_set(values: Column | str) -> Column:
    """Render an array as '[a, b]' with its elements sorted ascending by code point;
    an empty array renders as '[]' and a NULL array stays NULL."""
    arr = F.sort_array(_col(values))
    return F.concat(F.lit("["), F.array_join(arr, ", "), F.lit("]"))


def collect_rendered_set(c: Column | str) -> Column:
    """Aggregate: the distinct non-NULL values of a group rendered by ``render_set``."""
    return render_set(F.collect_set(_col(c)))
