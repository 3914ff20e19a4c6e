"""Column names, table schemas and defaults shared across jobs."""

COUNT = "quake_count"
MAX_MAG = "max_mag"
LABEL = "label_quake_ge_4"
PROB = "pred_prob_ge_4"

KEY = ("area", "year", "month")
OBSERVED = (COUNT, MAX_MAG, LABEL)
MEASURES = (*OBSERVED, PROB)

# A month is labelled positive if it has a quake of at least this magnitude.
THRESHOLD = 4.0

# Inclusive range of supported years; forecasts run through HORIZON.
FIRST_YEAR = 1900
HORIZON = 2040

_KEY_FIELDS = "area string, year int, month int"
_OBSERVED_FIELDS = f"{COUNT} bigint, {MAX_MAG} double, {LABEL} int"

# Input table schemas.
US_STATES = "state string, state_name string, contiguous boolean"
AREAS = "area string, area_name string, outline array<struct<lon: double, lat: double>>"
FEED_LINES = "line_id bigint, file_name string, line string"
QUAKE_REPORTS = (
    "report_id bigint, event_id bigint, area string, event_time timestamp_ntz, mag double, "
    "latitude double, longitude double, depth_km double, status string, "
    "received_at timestamp_ntz, remark string"
)
AREA_MONTHS = f"{_KEY_FIELDS}, {COUNT} bigint, {MAX_MAG} string, {LABEL} int"
SERVING_CELLS = "seq bigint, rowkey string, cell_name string, cell_value binary, written_at timestamp_ntz"
SEARCH_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, visitor_id bigint, "
    "area string, year string, month string"
)

# Output table schemas.
PANEL = f"{_KEY_FIELDS}, {_OBSERVED_FIELDS}"
SCORED_MONTHS = f"{PANEL}, {PROB} double"
SERVING = f"rowkey string, {_OBSERVED_FIELDS}, {PROB} double"
EXPORTED_CELLS = "rowkey string, cell_name string, cell_value binary"
