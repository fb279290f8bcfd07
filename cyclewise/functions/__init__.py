"""Column to Column expressions for parsing raw trip text and deriving features."""

from cyclewise.functions.features import (
    AGE_BANDS,
    EARTH_RADIUS_MI,
    age_band,
    duration_minutes,
    duration_text,
    gender_label,
    haversine_miles,
    legacy_distance_miles,
    month_start,
    rider_age,
    rush_hour,
    weekday_monday0,
    weekday_name,
    weekday_name_of_number,
    weekday_sunday1,
)
from cyclewise.functions.parsing import (
    birth_year_kind,
    clean_station_id,
    file_name,
    file_stem,
    nan_to_null,
    parse_double,
    parse_trip_time,
    parse_whole_number,
    source_month,
    source_month_of_file,
    time_format,
)

__all__ = [
    "AGE_BANDS", "EARTH_RADIUS_MI", "age_band", "birth_year_kind", "clean_station_id",
    "duration_minutes", "duration_text", "file_name", "file_stem", "gender_label",
    "haversine_miles", "legacy_distance_miles", "month_start", "nan_to_null", "parse_double",
    "parse_trip_time", "parse_whole_number", "rider_age", "rush_hour", "source_month",
    "source_month_of_file", "time_format", "weekday_monday0", "weekday_name",
    "weekday_name_of_number", "weekday_sunday1",
]
