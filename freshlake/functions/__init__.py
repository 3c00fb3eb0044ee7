"""Column expressions used by the operators. All are native Spark expressions."""

from freshlake.functions.text import (
    join_address,
    normalize_category,
    normalize_title,
    parse_decimal_comma,
    reset_out_of_range,
)
from freshlake.functions.typed import (
    epoch_to_timestamp,
    flag_to_boolean,
    flag_to_long,
    nested_to_text,
    typed_field,
)
from freshlake.functions.dates import (
    fill_zero,
    landing_date,
    load_date_from_path,
    load_date_of,
    path_region,
    stamp_load_date,
)

__all__ = [
    "join_address",
    "normalize_category",
    "normalize_title",
    "parse_decimal_comma",
    "reset_out_of_range",
    "epoch_to_timestamp",
    "flag_to_boolean",
    "flag_to_long",
    "nested_to_text",
    "typed_field",
    "fill_zero",
    "landing_date",
    "load_date_from_path",
    "load_date_of",
    "path_region",
    "stamp_load_date",
]
