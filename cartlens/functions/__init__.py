"""Column-level building blocks: time parsing, categories, money, narrowing, ranking."""

from cartlens.functions.category import category_levels
from cartlens.functions.money import cents, exact_revenue
from cartlens.functions.narrowing import float32_value, out_of_int32, wrap_int32
from cartlens.functions.ranking import global_row_number, top_n_per_group
from cartlens.functions.time import calendar_parts, parse_event_time, shift_to_local, week_start

__all__ = [
    "category_levels",
    "cents",
    "exact_revenue",
    "float32_value",
    "out_of_int32",
    "wrap_int32",
    "global_row_number",
    "top_n_per_group",
    "calendar_parts",
    "parse_event_time",
    "shift_to_local",
    "week_start",
]
