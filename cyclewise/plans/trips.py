"""Jobs over the landed trip table, each taking ``(spark, data_dir)``.

Build jobs write and register their table and return it read back;
report jobs return a lazy DataFrame over the current deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.functions import clean_station_id
from cyclewise.operators import bike_summaries, bikes, breaks, cycles, derived, quality, reports, station_lookup, trends
from cyclewise.operators import stations as station_ops
from cyclewise.operators.tables import MATCH_KEYS, labelled_trips, location_side, match_trips, rider_side
from cyclewise.plans import common as c
from cyclewise.plans.storage import register_table, write_and_register, write_bucketed, write_table


# ---- table builds -------------------------------------------------------------------------

def rider_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write (partitioned by month) and register the rider table."""
    return write_and_register(spark, c.riders(spark, data_dir), "riders", c.table_path(spark, "riders"))


def location_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write (partitioned by month) and register the location table."""
    return write_and_register(spark, c.locations(spark, data_dir), "locations",
                              c.table_path(spark, "locations"))


def wide_trip_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write (partitioned by month) and register the dashboard's wide trip table."""
    return write_and_register(spark, c.wide(spark, data_dir), "wide_trips", c.table_path(spark, "wide_trips"))


def station_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the station snapshot unchanged into a registered table, replacing any earlier copy."""
    snap = c.stations(spark, data_dir)
    path = c.table_path(spark, "stations")
    write_table(snap, path, partition_by=())
    full = register_table(spark, "stations", path, snap.schema, partition_by=())
    return spark.table(full)


def station_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and register each station's periods of unchanged name, place and size."""
    return write_and_register(spark, station_ops.station_history(c.station_snapshots(spark, data_dir)), "station_history",
                              c.table_path(spark, "station_history"), partition_by=())


def trip_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of location and rider rows on stations and times."""
    return c.joined(spark, data_dir)


def stored_trip_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the location and rider tables laid out by the columns that join them, and join them without moving a row."""
    sides = []
    for name, side in (("locations", location_side(c.locations(spark, data_dir))), ("riders", rider_side(c.riders(spark, data_dir)))):
        sides.append(write_bucketed(spark, side, f"{name}_by_trip", c.table_path(spark, f"{name}_by_trip"), MATCH_KEYS))
    return match_trips(*sides)


# ---- dashboard --------------------------------------------------------------------------------

def user_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_type_share(c.wide(spark, data_dir))


def type_day_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_day_breakdown(c.wide(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.measure_summary(c.facts(spark, data_dir))


def dashboard_calculated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_calculated_columns(c.wide(spark, data_dir))


# ---- per-trip derivations ---------------------------------------------------------------------

def duration_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.duration_texts(c.current(spark, data_dir))


def legacy_distance_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.legacy_distance_parity(c.locations(spark, data_dir))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.calendar_columns(c.current(spark, data_dir))


def rush_hour_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.rush_hour_flag(c.current(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.feature_table(c.wide(spark, data_dir)).drop("started_at")


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.impute_missing_values(c.wide(spark, data_dir))


def age_band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_trips(c.current(spark, data_dir))


# ---- profiles and trends ----------------------------------------------------------------------

def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_profile(c.wide(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_profile(c.wide(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonal_profile(c.wide(spark, data_dir))


def long_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.long_term_trend(c.wide(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trip_counts(c.wide(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.unusual_days(reports.daily_trip_counts(c.wide(spark, data_dir)))


def trip_cycle_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycles.trip_cycle_lengths(c.wide(spark, data_dir))


def station_share_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return breaks.station_share_breaks(c.all_wide(spark, data_dir))


def monthly_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_type_mix(c.wide(spark, data_dir))


def rider_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rider_mix_by_year(c.riders(spark, data_dir))


def long_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.long_trips_report(c.facts(spark, data_dir))


def duration_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_by_age_band(c.facts(spark, data_dir))


# ---- stations ---------------------------------------------------------------------------------

def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.top_start_stations(c.locations(spark, data_dir))


def station_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.station_pair_flows(c.wide(spark, data_dir))


def station_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.station_daily_net_flow(c.locations(spark, data_dir))


def station_activity_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.station_activity_with_names(c.locations(spark, data_dir), c.stations(spark, data_dir))


def hourly_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.hourly_station_departures(c.locations(spark, data_dir))


def station_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.station_location_check(c.locations(spark, data_dir), c.stations(spark, data_dir))


def unknown_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.unknown_station_trips(c.locations(spark, data_dir), c.stations(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.round_trip_share(c.wide(spark, data_dir))


def station_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.station_peak_hour(c.wide(spark, data_dir))


def station_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.station_yearly_growth(c.locations(spark, data_dir))


def heavy_hitter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.heavy_hitter_stations(c.locations(spark, data_dir))


def station_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.station_id_spellings(c.rides(spark, data_dir), clean_station_id)


def preview_stations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` snapshot rows by station id in binary string order."""
    return c.stations(spark, data_dir).orderBy("station_id").limit(n)


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    history = station_ops.station_history(c.station_snapshots(spark, data_dir))
    return station_ops.station_rebalancing_need(c.locations(spark, data_dir), history)


def trips_with_station_details(spark: SparkSession, data_dir: str) -> DataFrame:
    history = station_ops.station_history(c.station_snapshots(spark, data_dir))
    return station_lookup.trips_with_station_details(c.all_locations(spark, data_dir), history)


def fill_unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_lookup.fill_unknown_stations(c.locations(spark, data_dir), c.stations(spark, data_dir))


def station_bikes_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each station and month, then count bikes by month and year from the stored ones alone."""
    summaries = write_and_register(spark, bike_summaries.station_month_summaries(c.wide(spark, data_dir)), "station_month_bikes",
                                   c.table_path(spark, "station_month_bikes"), partition_by=())
    return bike_summaries.station_bikes_by_month(summaries)


# ---- bikes ------------------------------------------------------------------------------------

def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bike_daily_usage(c.facts(spark, data_dir))


def bike_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bike_rebalancing_moves(c.wide(spark, data_dir))


def rider_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns among customer trips of all landed months, the recent ones included."""
    return bikes.rider_return_rate(c.all_wide(spark, data_dir))


def bikes_in_use_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bikes_in_use_peak(c.wide(spark, data_dir))


def approx_distinct_bikes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.approx_distinct_bikes_per_month(c.current(spark, data_dir))


# ---- data quality -----------------------------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_shape(c.rides(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(c.rides(spark, data_dir))


def birth_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.birth_year_audit(c.rides(spark, data_dir))


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.timestamp_parse_audit(c.rides(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows_report(c.facts(spark, data_dir))


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_rows_report(c.rides(spark, data_dir))


def implausible_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.implausible_speed_trips(c.wide(spark, data_dir))


def distance_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distance_extremes(c.locations(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected current rows per month and first broken rule, with their share of the month."""
    facts = c.facts(spark, data_dir)
    return quality.quarantine_reason_counts(facts.select("source_month", "reason"))


def station_cumulative_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.station_cumulative_balance(c.locations(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_duration_quantiles(c.riders(spark, data_dir))


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_corrections(c.rides(spark, data_dir))


def pair_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pair_duration_outliers(c.facts(spark, data_dir))
