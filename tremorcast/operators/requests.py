"""Parse and validate the raw string fields of a search request: `area`, `year` and `month`.

There are three parsing modes. `validate` applies every check and should be used in new code.
The *text* front end checks the state but never parses the period, and the *parsed* front end
parses the period but checks nothing else; both are kept to reproduce and audit past responses.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.keys import row_key, state_of
from tremorcast.functions.months import in_period
from tremorcast.functions.text import (
    ASCII_SPACE,
    empty_to_null,
    is_empty,
    parse_integer,
    strip,
)
from tremorcast.operators.rows import with_parsed
from tremorcast.schema import FIRST_YEAR, HORIZON

VALID = "valid"
INCOMPLETE = "incomplete"
INVALID_STATE = "invalid_state"
INVALID_PERIOD = "invalid_period"
BAD_REQUEST = "bad_request"

# The number of possible two-letter state codes.
_MAX_STATES = 26 * 26


@dataclass(frozen=True)
class SearchRules:
    """The states and years allowed in a search. If `states` is None, all states are allowed."""

    states: Sequence[str] | None = None
    first_year: int = FIRST_YEAR
    last_year: int = HORIZON

    @classmethod
    def contiguous(
        cls,
        us_states: DataFrame,
        first_year: int = FIRST_YEAR,
        last_year: int = HORIZON,
    ) -> "SearchRules":
        """Create rules that allow only the states flagged as contiguous in `us_states`."""
        rows = us_states.filter("contiguous").select("state").take(_MAX_STATES + 1)
        if len(rows) > _MAX_STATES:
            raise ValueError(
                "the state list has more rows than there are two-letter codes"
            )
        return cls(tuple(sorted(row.state for row in rows)), first_year, last_year)

    def allows_area(self, area: Column | str = "area") -> Column:
        """Return whether the area is in an allowed state."""
        return (
            F.lit(True)
            if self.states is None
            else state_of(area).isin(list(self.states))
        )

    def allows_period(self) -> Column:
        """Return whether the numeric `year` and `month` are in range; false if either is null."""
        return in_period(self.first_year, self.last_year).eqNullSafe(True)


def validate(requests: DataFrame, rules: SearchRules) -> DataFrame:
    """Normalise the fields and add a validation `status`, plus a `rowkey` for valid requests."""
    normalised_df = _normalise_fields(requests).withColumn(
        "_incomplete", _is_incomplete()
    )
    parsed_df = with_parsed(
        normalised_df,
        year=parse_integer(F.col("year")),
        month=parse_integer(F.col("month")),
    )
    error_status = (
        F.when(F.col("_incomplete"), INCOMPLETE)
        .when(~rules.allows_area(), INVALID_STATE)
        .when(~rules.allows_period(), INVALID_PERIOD)
    )
    validated_df = _with_status_and_key(parsed_df, error_status).drop("_incomplete")
    return validated_df.withColumn("area", empty_to_null(F.col("area")))


def valid_requests(requests: DataFrame, rules: SearchRules) -> DataFrame:
    """Return the requests that pass `validate`, normalised and with their `rowkey`."""
    valid_df = validate(requests, rules).filter(F.col("status") == VALID)
    return valid_df.select(*requests.columns, row_key().alias("rowkey"))


def read_as_text(requests: DataFrame, rules: SearchRules) -> DataFrame:
    """Reproduce the text front end: keys use the trimmed strings, so month `003` never matches."""
    error_status = F.when(_is_incomplete(), INCOMPLETE).when(
        ~rules.allows_area(), INVALID_STATE
    )
    return _with_status_and_key(_normalise_fields(requests), error_status)


def read_as_parsed(requests: DataFrame) -> DataFrame:
    """Reproduce the parsed front end: accept any integer year and month; don't trim the area."""
    parsed_df = with_parsed(
        requests,
        area=F.upper("area"),
        year=parse_integer(strip("year", ASCII_SPACE)),
        month=parse_integer(strip("month", ASCII_SPACE)),
    )
    has_null_field = F.isnull("area") | F.isnull("year") | F.isnull("month")
    return _with_status_and_key(parsed_df, F.when(has_null_field, BAD_REQUEST))


def _normalise_fields(requests: DataFrame) -> DataFrame:
    return with_parsed(
        requests, area=F.upper(strip("area")), year=strip("year"), month=strip("month")
    )


def _is_incomplete() -> Column:
    return is_empty(F.col("area")) | is_empty(F.col("year")) | is_empty(F.col("month"))


def _with_status_and_key(requests: DataFrame, error_status: Column) -> DataFrame:
    validated_df = requests.withColumn("status", error_status.otherwise(VALID))
    return validated_df.withColumn(
        "rowkey", F.when(F.col("status") == VALID, row_key())
    )
