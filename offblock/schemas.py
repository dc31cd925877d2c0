"""Schemas for the feed and warehouse tables. All timestamps are UTC, stored without a time zone."""

FLIGHT_KEY = ["flight_iata", "scheduled_departure"]
SERIES_KEY = ["airline_iata", "metric_name", "window_type"]

# Maps each feed-sourced flight column to its field path in a feed record.
FEED_FIELD_PATHS = {
    "flight_iata": "flight.iata",
    "airline_name": "airline.name",
    "dep_iata": "departure.iata",
    "arr_iata": "arrival.iata",
    "scheduled_departure": "departure.scheduled",
    "actual_departure": "departure.actual",
    "scheduled_arrival": "arrival.scheduled",
    "actual_arrival": "arrival.actual",
    "flight_status": "flight_status",
}
FEED_COLUMNS = list(FEED_FIELD_PATHS)

# Maximum stored length of each string column, in characters. All other feed columns are timestamps.
MAX_TEXT_LENGTHS = {
    "flight_iata": 20,
    "airline_name": 100,
    "dep_iata": 10,
    "arr_iata": 10,
    "flight_status": 50,
}
TIME_COLUMNS = [column for column in FEED_COLUMNS if column not in MAX_TEXT_LENGTHS]

RAW_RECORD_SCHEMA = """
    flight_status string,
    flight struct<iata: string>,
    airline struct<name: string>,
    departure struct<iata: string, scheduled: string, actual: string>,
    arrival struct<iata: string, scheduled: string, actual: string>
"""

FEED_RECORDS_SCHEMA = f"record_id bigint, poll_id bigint, polled_at timestamp_ntz, direction int, {RAW_RECORD_SCHEMA}"

FEED_PAGES_SCHEMA = """
    response_id bigint, poll_id bigint, polled_at timestamp_ntz, direction int,
    page_offset bigint, attempt int, http_status int, body string
"""

FLIGHTS_SCHEMA = """
    id bigint, flight_iata string, airline_name string, dep_iata string, arr_iata string,
    scheduled_departure timestamp_ntz, actual_departure timestamp_ntz,
    scheduled_arrival timestamp_ntz, actual_arrival timestamp_ntz,
    flight_status string, ingestion_time timestamp_ntz
"""
FLIGHT_COLUMNS = ["id", *FEED_COLUMNS, "ingestion_time"]

KPI_METRICS_SCHEMA = """
    id bigint, airline_iata string, metric_name string, metric_value decimal(12,2),
    window_type string, calculated_at timestamp_ntz
"""
KPI_COLUMNS = [
    "airline_iata",
    "metric_name",
    "metric_value",
    "window_type",
    "calculated_at",
]

SEARCH_REQUESTS_SCHEMA = (
    "request_id bigint, window_type string, airline_choice string, search_text string"
)

AIRCRAFT_ASSIGNMENTS_SCHEMA = """
    assignment_id bigint, flight_iata string, scheduled_departure timestamp_ntz,
    registration string, assigned_at timestamp_ntz
"""
