"""Parse CSV lines from downloaded catalog files and map each quake to a state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.text import empty_to_null, parse_decimal, strip
from tremorcast.operators.joins import skew_join
from tremorcast.operators.rows import latest_per_key, with_parsed

RAW_FIELDS = ("time", "latitude", "longitude", "depth", "mag", "id", "place", "status")
TYPED_COLUMNS = (
    "quake_id",
    "event_time",
    "latitude",
    "longitude",
    "depth_km",
    "mag",
    "place",
    "status",
)

# Only a quote at the start of a field opens a quoted section, where quotes are escaped by doubling;
# any other quote is a literal. Possessive quantifiers keep matching linear and avoid stack overflow
# on long lines.
_QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'
_NEXT_FIELD_PATTERN = rf'\G((?:{_QUOTED_PATTERN}|(?!"))[^,]*+),'
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns; invalid lines keep their raw text and first `problem`.

    Headers and empty lines are skipped. Lines are parsed independently, so an unclosed quote
    cannot consume the next line. It is reported as malformed, whereas Spark's CSV reader accepts it.
    """
    line = F.col("line")
    records = with_parsed(
        lines.filter((line != "") & ~line.startswith(f"{RAW_FIELDS[0]},")),
        fields=F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN)
        ),
    )
    # Splitting stops at an unclosed quote, leaving the rejoined fields shorter than the line.
    is_fully_parsed = F.octet_length(F.concat_ws(",", "fields")) >= F.octet_length(line)
    raw_values = {
        name: _unquote(F.get("fields", index)) for index, name in enumerate(RAW_FIELDS)
    }
    with_required_fields = with_parsed(
        records,
        quake_id=empty_to_null(raw_values["id"]),
        event_time=_parse_time(raw_values["time"]),
        mag=_parse_number(raw_values["mag"]),
    )
    problem = (
        F.when((F.size("fields") != len(RAW_FIELDS)) | ~is_fully_parsed, "malformed")
        .when(F.isnull("quake_id"), "no_id")
        .when(F.isnull("event_time"), "bad_time")
        .when(F.isnull("mag"), "bad_mag")
    )
    parsed = with_required_fields.withColumns(
        {
            "problem": problem,
            "latitude": _parse_number(raw_values["latitude"]),
            "longitude": _parse_number(raw_values["longitude"]),
            "depth_km": _parse_number(raw_values["depth"]),
            "place": empty_to_null(raw_values["place"]),
            "status": empty_to_null(raw_values["status"]),
        }
    )
    is_valid = F.isnull("problem")
    source_columns = (
        F.when(~is_valid, F.col(name)).alias(name) for name in ("file_name", "line")
    )
    value_columns = (
        F.when(is_valid, F.col(name)).alias(name) for name in TYPED_COLUMNS
    )
    return parsed.select("line_id", *source_columns, "problem", *value_columns)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of lines that passed validation."""
    return parsed.filter(F.isnull("problem")).select("line_id", *TYPED_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, each with its `problem`."""
    return parsed.filter(F.isnotnull("problem")).select(
        "line_id", "file_name", "line", "problem"
    )


def deduplicate_quakes(valid_lines: DataFrame) -> DataFrame:
    """Keep the latest line for each quake, since overlapping downloads produce duplicates."""
    return latest_per_key(valid_lines, ["quake_id"], "line_id")


def with_state(quakes: DataFrame, states: DataFrame) -> DataFrame:
    """Add the `state` whose code or name matches the last part of `place`, or null if unmatched."""

    def build_join_key(text: Column | str) -> Column:
        return F.lower(strip(text, " ")).alias("_spelling")

    state_lookup = (
        states.select("state", F.explode(F.array("state", "state_name")).alias("text"))
        .groupBy(build_join_key("text"))
        .agg(F.min("state").alias("state"))
    )
    joined = skew_join(
        quakes.select("*", build_join_key(F.substring_index("place", ",", -1))),
        state_lookup,
        ["_spelling"],
        spread_by=["line_id"],
        table_rows=2 * states.count(),
    )
    return joined.drop("_spelling")


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, rf"(?s)\A{_QUOTED_PATTERN}(.*)", group)
        for group in (1, 2)
    )
    closes_at_end = F.locate('"', field, 2) == F.length(field)
    return (
        F.when(~field.startswith('"'), field)
        .when(closes_at_end, field.substr(F.lit(2), F.length(field) - 2))
        .otherwise(F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix))
    )


def _parse_number(field: Column) -> Column:
    return parse_decimal(F.trim(field))


def _parse_time(field: Column) -> Column:
    # The zone is always Z, so the timestamp is UTC; try_cast returns null for invalid dates.
    return F.when(
        field.rlike(_TIMESTAMP_PATTERN),
        F.rtrim(field, F.lit("Z")).try_cast("timestamp_ntz"),
    )
