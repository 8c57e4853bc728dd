"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation."""

from roadwatch.functions.text import (
    UNDEFINED, blank_to_null, double_text, falsy_default, is_filled, is_missing, not_undefined,
)
from roadwatch.functions.timefmt import hour_of_text, iso_utc_millis, parse_iso_instant
from roadwatch.functions.numbers import leading_number
from roadwatch.functions.tokens import TOKEN_PATTERN, tokens
