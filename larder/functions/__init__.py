"""Column expressions used across the feeds.

Every function here returns a ``Column`` built from Spark built-ins, so it
stays inside whole-stage code generation.
"""

from larder.functions.columns import (
    basket_schema,
    clean_header,
    date_category,
    delete_flag,
    double_text,
    folder_date,
    folder_date_text,
    is_valid_email,
    join_reasons,
    local_time,
    parse_basket,
    parse_strict_date,
    parse_strict_timestamp_utc,
    round_half_up,
    within_tolerance,
)
