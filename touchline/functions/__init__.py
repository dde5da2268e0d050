"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from touchline.functions.core import (
    DRAW,
    LOSS,
    WIN,
    distance_band,
    edition_year,
    invert_result,
    lookup_code,
    mean_half_even,
    nan_to_null,
    parse_iso_instant,
    parse_strict_date,
    parse_timestamp_any,
    result_from_letter,
    result_label,
    round_half_even,
    safe_double,
    safe_long,
    score_result,
    shot_angle,
    shot_distance,
    stage_code,
    stage_rank,
    xg_band,
    zero_as_null,
)

__all__ = [
    "DRAW", "LOSS", "WIN", "distance_band", "edition_year", "invert_result",
    "lookup_code", "mean_half_even", "nan_to_null", "parse_iso_instant",
    "parse_strict_date", "parse_timestamp_any", "result_from_letter",
    "result_label", "round_half_even", "safe_double", "safe_long",
    "score_result", "shot_angle", "shot_distance", "stage_code", "stage_rank",
    "xg_band", "zero_as_null",
]
