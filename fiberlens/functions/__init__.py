"""Column-level rules: typing of dirty ids, tax id forms and derived business columns."""

from fiberlens.functions.keys import (
    COORDINATE_TYPE,
    format_tax_id,
    lenient_decimal,
    lenient_int,
    pad_tax_id,
    premises_key,
    tax_id_check_char,
    tax_id_problem,
    trim_key,
)
from fiberlens.functions.status import (
    collect_rendered_set,
    commercial_flag,
    default_flags,
    fiber_status,
    free_month_flag,
    render_set,
    stamp_run_date,
    weeks_since_release,
)

__all__ = [
    "COORDINATE_TYPE",
    "collect_rendered_set",
    "commercial_flag",
    "default_flags",
    "fiber_status",
    "format_tax_id",
    "free_month_flag",
    "lenient_decimal",
    "lenient_int",
    "pad_tax_id",
    "premises_key",
    "render_set",
    "stamp_run_date",
    "tax_id_check_char",
    "tax_id_problem",
    "trim_key",
    "weeks_since_release",
]
