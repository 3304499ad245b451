"""Ready-to-run jobs: one function per report or table, each taking (spark, base_dir).

``base_dir`` is a folder holding the input tables as Parquet
(``ais_pings``, ``ais_csv_lines``, ``ports``, ``weather_responses``,
``load_log``).  Jobs that store tables write them into a fresh folder
under the session's shared checkpoint folder and return what they stored.
Every job uses the documented default parameters; the operators they call
take the parameters explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import clean as C
from keelson.operators import flags as FL
from keelson.operators import meetings as M
from keelson.operators import ports as PO
from keelson.operators import profile as P
from keelson.operators import reception as RC
from keelson.operators import reviews as RV
from keelson.operators import rules as R
from keelson.operators import segments as S
from keelson.operators import voyages as V
from keelson.operators import weather as W
from keelson.plans import detection, ingest
from keelson.plans.cleaning import clean_pings_build as _clean_build
from keelson.plans.ports_refresh import port_index_refresh as _port_refresh
from keelson.schemas import RULE_COLUMNS
from keelson.session import materialize, new_work_dir, stored
from keelson.sources import landing as L
from keelson.sources import tables as T


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    # Clean pings feed several rules; they are computed and stored once.
    return stored(C.clean_pings(T.ais_pings(spark, base_dir)), "clean-pings")


def _rule_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    # Clean pings for jobs that only run the anomaly rules: no other column is stored.
    return stored(C.clean_pings(T.ais_pings(spark, base_dir)).select(*RULE_COLUMNS), "rule-pings")


def _keys(spark: SparkSession, base_dir: str) -> DataFrame:
    # Vessel, time and position of the clean pings: for jobs that need no more, nothing else is read.
    return C.valid_pings(T.ais_pings(spark, base_dir)).select("MMSI", "BaseDateTime", "LAT", "LON").distinct()


def _ports(spark: SparkSession, base_dir: str) -> DataFrame:
    return PO.prepare_ports(T.ports(spark, base_dir))


def _hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(W.weather_response_load(T.weather_responses(spark, base_dir)), "hourly-weather")


def _flags(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _rule_pings(spark, base_dir)
    return stored(FL.flagged_events(clean, _ports(spark, base_dir), _hourly(spark, base_dir)), "flags")


# Profiling -----------------------------------------------------------------

def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column count of each input table."""
    names = ["ais_pings", "ais_csv_lines", "ports", "weather_responses", "load_log"]
    return P.table_shape({n: T.read_table(spark, base_dir, n) for n in names})


def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the ping and port tables in order with their types."""
    return P.schema_report(spark, {"ais_pings": T.ais_pings(spark, base_dir), "ports": T.ports(spark, base_dir)})


def sentinel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-band 'unavailable' values in loaded pings."""
    return P.sentinel_counts(T.ais_pings(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in every ping column, zeros included."""
    return P.null_counts(T.ais_pings(spark, base_dir))


def null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and percentage per column with nulls, pings and ports."""
    return P.null_rates({"ais_pings": T.ais_pings(spark, base_dir), "ports": T.ports(spark, base_dir)})


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicate rows of the ping and port tables."""
    return P.duplicate_count({"ais_pings": T.ais_pings(spark, base_dir), "ports": T.ports(spark, base_dir)})


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each exact harbor size value."""
    return P.value_counts(T.ports(spark, base_dir), "harbor_size")


def unknown_harbor_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port rows whose harbor size is not one of the four known values."""
    return P.unknown_harbor_sizes(T.ports(spark, base_dir))


def unknown_harbor_size_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrecognised harbor size values with quoted and hex forms."""
    return P.unknown_harbor_size_counts(T.ports(spark, base_dir))


def blank_harbor_size_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harbor size cells that are null or exactly empty."""
    return P.blank_harbor_size_cells(T.ports(spark, base_dir))


def value_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harbor size cells by runtime kind."""
    return P.value_type_counts(T.ports(spark, base_dir))


def first_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five loaded pings in a fixed order."""
    return P.first_pings(T.ais_pings(spark, base_dir))


def weather_request_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessel, position and date of every loaded ping."""
    return P.weather_request_params(T.ais_pings(spark, base_dir))


def ais_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How dirty each day of loaded pings is."""
    return P.ais_profile_report(T.ais_pings(spark, base_dir))


def port_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the port index."""
    return P.port_profile_report(T.ports(spark, base_dir))


# Cleaning --------------------------------------------------------------------

def drop_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pings without exact repeats."""
    return C.drop_exact_duplicates(T.ais_pings(spark, base_dir))


def dedupe_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ping per (MMSI, BaseDateTime, LAT, LON)."""
    return C.dedupe_pings(T.ais_pings(spark, base_dir))


def flag_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ping: COG, SOG and Heading sentinel flags."""
    return C.flag_sentinels(T.ais_pings(spark, base_dir))


def exclude_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ping with its sentinels masked as null."""
    return C.exclude_sentinels(T.ais_pings(spark, base_dir).select(*C.AIS_COLUMNS), mode="mask")


def drop_sentinel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pings carrying no COG, SOG or Heading sentinel."""
    return C.drop_sentinel_rows(T.ais_pings(spark, base_dir))


def flag_unreliable_imo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ping: IMO status."""
    return C.flag_unreliable_imo(T.ais_pings(spark, base_dir))


def sparse_field_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ping: missing Status, Draft and Cargo flags."""
    return C.sparse_field_flags(T.ais_pings(spark, base_dir))


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per named validation rule."""
    return C.validation_report(T.ais_pings(spark, base_dir))


def invalid_ping_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pings failing a blocking rule, with the first rule failed."""
    return C.invalid_ping_quarantine(T.ais_pings(spark, base_dir))


def cleaning_audit_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: every loaded ping accounted for through cleaning."""
    return C.cleaning_audit_by_day(T.ais_pings(spark, base_dir))


def clean_pings_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and clean loaded pings into the stored clean ping table."""
    return _clean_build(spark, T.ais_pings(spark, base_dir), new_work_dir(spark, "clean"))


# Ports -------------------------------------------------------------------------

def prepare_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The port columns used for proximity, blank sizes as unknown."""
    return _ports(spark, base_dir)


def port_proximity_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean ping: near a port within 5 km, and the nearest."""
    return PO.port_proximity_flat(_keys(spark, base_dir), _ports(spark, base_dir))


def port_proximity_tiered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean ping: near a port within its size radius, and the nearest in range."""
    return PO.port_proximity_tiered(_keys(spark, base_dir), _ports(spark, base_dir))


def harbor_size_radius_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near pings and vessels under flat and tiered radii by matched harbor size."""
    return PO.harbor_size_radius_coverage(_keys(spark, base_dir), _ports(spark, base_dir))


def port_daily_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct vessels and pings per port zone."""
    return PO.port_daily_traffic(PO.port_proximity_flat(_keys(spark, base_dir), _ports(spark, base_dir)))


def port_index_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a port index edition, report unknown sizes, replace the prepared table."""
    return _port_refresh(spark, T.ports(spark, base_dir), new_work_dir(spark, "ports"))


# Rules ---------------------------------------------------------------------------

def dark_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule 1: signal gaps over an hour."""
    return R.dark_gaps(_clean(spark, base_dir))


def dark_gap_reception(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each signal gap with the other vessels still heard nearby."""
    clean = _clean(spark, base_dir)
    return RC.dark_gap_reception(R.dark_gaps(clean), clean)


def speed_inconsistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule 3: impossible implied speed between consecutive pings."""
    return R.speed_inconsistency(_clean(spark, base_dir)).drop("VesselType")


def identity_inconsistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule 4: vessel ids with several names."""
    return R.identity_inconsistency(_clean(spark, base_dir)).drop("VesselType")


def identity_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name of each vessel id with first and last time seen."""
    return R.identity_name_history(_clean(spark, base_dir))


def vessel_identity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a vessel id's name, call sign or IMO number."""
    return R.vessel_identity_changes(_clean(spark, base_dir))


def loitering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule 2: long slow runs away from ports."""
    return R.loitering(_clean(spark, base_dir), _ports(spark, base_dir))


def port_passes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule 5: port zones entered and left without slowing."""
    return R.port_passes(_clean(spark, base_dir), _ports(spark, base_dir)).drop("VesselType")


def port_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port visits where the vessel slowed or stopped."""
    return R.port_calls(_clean(spark, base_dir), _ports(spark, base_dir))


def port_context_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loitering runs with and without the port-proximity test."""
    return R.port_context_effect(_clean(spark, base_dir), _ports(spark, base_dir))


def port_voyages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voyages from port to port with the distance sailed and the times a vessel went dark."""
    return V.port_voyages(_clean(spark, base_dir), _ports(spark, base_dir))


def track_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physically continuous tracks within each vessel id."""
    return S.track_segments(_keys(spark, base_dir))


def playback_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every vessel was at each ten-minute mark."""
    return S.playback_frames(S.track_segments(_clean(spark, base_dir), keep=["VesselName"]))


def mmsi_position_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessel ids reported more than 1 km apart in the same second."""
    return R.mmsi_position_conflicts(_keys(spark, base_dir))


def vessel_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel and day: pings, times, distance and speed statistics."""
    return R.vessel_daily_summary(_clean(spark, base_dir))


def traffic_density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pings and distinct vessels per day and 0.25-degree cell."""
    return R.traffic_density_grid(_keys(spark, base_dir))


def approx_distinct_vessels_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct vessels per day and cell."""
    return R.approx_distinct_vessels_per_cell(_keys(spark, base_dir))


def approx_speed_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate speed quantiles per vessel type."""
    return R.approx_speed_quantiles(_clean(spark, base_dir))


def ship_to_ship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of vessels loitering together at sea."""
    return M.ship_to_ship(R.loitering(_clean(spark, base_dir), _ports(spark, base_dir)))


def rendezvous_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vessels linked by chains of meetings."""
    pairs = materialize(ship_to_ship(spark, base_dir))
    return M.rendezvous_groups(pairs)


# Weather ---------------------------------------------------------------------------

def check_weather_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each stored weather response."""
    return W.check_weather_dates(T.weather_responses(spark, base_dir))


def parse_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored responses flattened to hourly (time, value, unit) rows."""
    return W.parse_weather(T.weather_responses(spark, base_dir))


def weather_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours populated per response with short samples."""
    return W.weather_coverage(T.weather_responses(spark, base_dir))


def weather_response_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly weather table, with rejected responses quarantined."""
    from keelson.plans.weather_load import weather_load
    return weather_load(spark, T.weather_responses(spark, base_dir), new_work_dir(spark, "weather"))


def weather_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (rounded hour, cell) keys of clean pings."""
    return W.weather_cells(_keys(spark, base_dir))


def join_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean ping with wind and visibility of its hour and cell."""
    return W.join_weather(_keys(spark, base_dir), _hourly(spark, base_dir))


def weather_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: clean pings with wind, visibility, both and neither."""
    return W.weather_join_coverage(W.join_weather(_keys(spark, base_dir), _hourly(spark, base_dir)))


def dark_gaps_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each signal gap rated by the weather where it began."""
    return W.dark_gaps_weather(R.dark_gaps(_clean(spark, base_dir)), _hourly(spark, base_dir))


def port_call_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each port call rated by the weather at arrival."""
    calls = R.port_calls(_clean(spark, base_dir), _ports(spark, base_dir))
    return W.port_call_weather(calls, _hourly(spark, base_dir))


def pending_weather_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather requests visited by clean pings without an accepted response."""
    return W.pending_weather_requests(_keys(spark, base_dir), T.weather_responses(spark, base_dir))


# Flags and reports ------------------------------------------------------------------

def anomaly_detection_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end run storing the clean, weather, validation and flagged-events tables."""
    return detection.anomaly_detection_run(
        spark, T.ais_pings(spark, base_dir), T.ports(spark, base_dir),
        T.weather_responses(spark, base_dir), new_work_dir(spark, "detect"),
    )


def flag_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions of flagged vessels for the map."""
    return FL.flag_map_points(_flags(spark, base_dir))


def flags_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag count per day."""
    return FL.flags_by_day(_flags(spark, base_dir))


def flags_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of flags per rule."""
    return FL.flags_by_type(_flags(spark, base_dir))


def filter_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dark gaps and loitering of vessel types 70-79 in open water."""
    return FL.filter_flags(_flags(spark, base_dir), vessel_types=list(range(70, 80)),
                           anomaly_types=["dark_gap", "loitering"], near_port=False)


def dashboard_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard fact table, with the map, daily and type extracts written beside it."""
    return detection.dashboard_extracts(spark, _flags(spark, base_dir), new_work_dir(spark, "dashboard"))


def flag_false_positive_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presumed false-positive share of each rule that the port-context test removes."""
    return FL.flag_false_positive_rates(_clean(spark, base_dir), _ports(spark, base_dir), _hourly(spark, base_dir))


def flag_false_positive_rates_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """False-positive rate of each rule by reviewers' verdicts, with and without port context."""
    clean, ports = _rule_pings(spark, base_dir), _ports(spark, base_dir)
    flags = stored(FL.flagged_events(clean, ports, _hourly(spark, base_dir)), "flags")
    anywhere = stored(R.loitering(clean, ports, use_ports=False), "loitering-anywhere")
    return RV.false_positive_rates(flags, anywhere, T.flag_reviews(spark, base_dir))


def vessel_type_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel type, the gap and loitering durations that agree best with reviewers' verdicts."""
    return RV.duration_thresholds(_flags(spark, base_dir), T.flag_reviews(spark, base_dir))


def vessel_anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel: flags of each type, total, first and last event."""
    return FL.vessel_anomaly_summary(_flags(spark, base_dir))


def flagged_vessel_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of vessels showing each anomaly type."""
    return FL.flagged_vessel_shares(_keys(spark, base_dir), _flags(spark, base_dir))


# Landing files and loading -------------------------------------------------------------

def parse_ais_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every parsable landing CSV line."""
    return L.parse_ais_csv_lines(T.ais_csv_lines(spark, base_dir))


def malformed_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing CSV lines that cannot become a ping, with the reason."""
    return L.malformed_csv_lines(T.ais_csv_lines(spark, base_dir))


def late_filed_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports filed in a later day's file than the day they were sent."""
    return L.late_filed_pings(T.ais_csv_lines(spark, base_dir))


def pending_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of 2024-01-08 to 2024-01-16 without a complete load."""
    return ingest.pending_days(T.load_log(spark, base_dir), "2024-01-08", "2024-01-16")


def daily_ais_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every pending landing day into the stored ping table."""
    return ingest.daily_ais_ingest(
        spark, T.ais_csv_lines(spark, base_dir), T.load_log(spark, base_dir), new_work_dir(spark, "ingest"))


def landing_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load 2024-01-15 unless complete, then profile its landing files."""
    return ingest.landing_day_profile(
        spark, T.ais_csv_lines(spark, base_dir), T.load_log(spark, base_dir), "2024-01-15",
        new_work_dir(spark, "dayprofile"))


def incremental_anomaly_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start from the flags over loaded pings, ingest pending landing days and upsert changed flags."""
    from keelson.plans.incremental import incremental_anomaly_update as run
    return run(
        spark, T.ais_pings(spark, base_dir), T.ais_csv_lines(spark, base_dir), T.load_log(spark, base_dir),
        T.ports(spark, base_dir), T.weather_responses(spark, base_dir), new_work_dir(spark, "incremental"),
    )
