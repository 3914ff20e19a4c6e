"""Conversions between typed rows and key-value store cells.

A write log has one row per cell write: `seq`, `rowkey`, `cell_name`, `cell_value` and
`written_at`. A cell's highest `seq` is its current version, and rows with equal `seq` are replays.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions import codecs
from tremorcast.operators.rows import latest_per_key
from tremorcast.schema import COUNT, LABEL, MEASURES

FAMILY = "s"


class Decoding(Enum):
    """Cell decoding modes. See `tremorcast.functions.codecs` for details."""

    DECLARED = "declared"
    LENIENT = "lenient"

    def decode(self, measure: str, cell: Column) -> Column:
        """Decode a cell's bytes as the given measure."""
        if self is Decoding.DECLARED:
            return (
                codecs.declared_count(cell)
                if measure == COUNT
                else codecs.declared_number(cell)
            )
        if measure in (COUNT, LABEL):
            return codecs.decode_integer_lenient(
                cell, "bigint" if measure == COUNT else "int"
            )
        return codecs.lenient_double(cell)


def cell_name(measure: str, family: str = FAMILY) -> str:
    """Return the `family:qualifier` cell name for a measure."""
    return f"{family}:{measure}"


def current_cells(log: DataFrame) -> DataFrame:
    """Return the latest write for each cell."""
    return latest_per_key(log, ["rowkey", "cell_name"], "seq")


def latest_cell_value(measure: str, value: Column, family: str = FAMILY) -> Column:
    """Build an aggregate returning `value` for a measure's latest write, or null if it has none."""
    return F.max_by(value, _measure_seq(measure, family))


def raw_rows(log: DataFrame, family: str = FAMILY) -> DataFrame:
    """Return each key's latest bytes per measure, with counts of `other_cells` and `writes`.

    The bytes are null for a missing cell. Distinct counts in the same aggregation would shuffle the
    bytes twice more, so replays and other cells, which are rare, are counted separately and joined.
    """
    latest_values = (
        latest_cell_value(name, F.col("cell_value"), family).alias(name)
        for name in MEASURES
    )
    is_other_cell = ~F.col("cell_name").isin(
        [cell_name(name, family) for name in MEASURES]
    )
    anomaly_counts = (
        log.groupBy(
            "rowkey", "seq", F.when(is_other_cell, F.col("cell_name")).alias("other")
        )
        .count()
        .filter((F.col("count") > 1) | F.isnotnull("other"))
        .groupBy("rowkey")
        .agg(
            F.sum(F.col("count") - 1).alias("replays"),
            F.count_distinct("other").alias("others"),
        )
    )
    return (
        log.groupBy("rowkey")
        .agg(*latest_values, F.count("*").alias("logged"))
        .join(anomaly_counts, "rowkey", "left")
        .select(
            "rowkey",
            *MEASURES,
            F.zeroifnull("others").alias("other_cells"),
            (F.col("logged") - F.zeroifnull("replays")).alias("writes"),
        )
    )


def decode_rows(
    log: DataFrame, decoding: Decoding = Decoding.DECLARED, family: str = FAMILY
) -> DataFrame:
    """Decode the log into one typed row per key. Missing cells default to 0.

    Cells are decoded before aggregation so that the aggregation buffer holds numbers rather than
    bytes, which lets Spark use a hash aggregate instead of a sort aggregate.
    """

    def decode_measure(name: str) -> Column:
        value = latest_cell_value(
            name, decoding.decode(name, F.col("cell_value")), family
        )
        return (
            F.when(F.count(_measure_seq(name, family)) > 0, value)
            .otherwise(0)
            .alias(name)
        )

    return log.groupBy("rowkey").agg(*map(decode_measure, MEASURES))


def decode_cell_value(decoding: Decoding, family: str = FAMILY) -> Column:
    """Decode a cell to a double according to its `cell_name`; non-measure cells give null."""
    cases = (
        F.when(
            F.col("cell_name") == cell_name(name, family),
            decoding.decode(name, F.col("cell_value")).cast("double"),
        )
        for name in MEASURES
    )
    return F.coalesce(*cases)


def find_ambiguous_cells(log: DataFrame, family: str = FAMILY) -> DataFrame:
    """Find current measure cells whose declared and lenient decodings differ."""
    cells = [
        F.struct(
            F.lit(cell_name(name, family)).alias("cell_name"),
            F.col(f"{name}.declared").cast("double").alias("declared_value"),
            F.col(f"{name}.lenient").cast("double").alias("lenient_value"),
        )
        for name in MEASURES
    ]
    return (
        _decode_declared_and_lenient(log, family)
        .select("rowkey", F.inline(F.array(*cells)))
        .filter(~F.col("declared_value").eqNullSafe(F.col("lenient_value")))
    )


def encode_cells(serving: DataFrame, family: str = FAMILY) -> DataFrame:
    """Encode each non-null measure as a cell that round-trips exactly under both decodings.

    Each row's cells are emitted in name order, and rows are not shuffled or reordered.
    """
    cells = [
        F.struct(
            F.lit(cell_name(name, family)).alias("cell_name"), _encode_measure(name)
        )
        for name in sorted(MEASURES)
    ]
    return serving.select("rowkey", F.inline(F.array(*cells))).filter(
        F.isnotnull("cell_value")
    )


def diff_cells(release: DataFrame, log: DataFrame, family: str = FAMILY) -> DataFrame:
    """Compute the minimal mutations that make the store's search results match the release.

    A cell's `action` is `put` if it is missing or either decoding differs from the release, and
    `delete` if its measure is null in the release. A key missing from the release gets a single
    `delete_row` with no cell name, because a key with any leftover cell would be served as zeros.
    """

    def build_mutation(
        name: str | None, action: Column, value: Column | None
    ) -> Column:
        fields = {
            "cell_name": F.lit(name),
            "action": action,
            "cell_value": F.lit(value),
        }
        return F.struct(*(column.alias(field) for field, column in fields.items()))

    def diff_measure(name: str) -> Column:
        expected = F.col(name)
        actual = F.col("stored")[name]
        is_unchanged = actual["declared"].eqNullSafe(expected) & actual[
            "lenient"
        ].eqNullSafe(expected)
        action = F.when(
            ~is_unchanged, F.when(expected.isNull(), "delete").otherwise("put")
        )
        return build_mutation(cell_name(name, family), action, _encode_measure(name))

    stored = _decode_declared_and_lenient(log, family).select(
        "rowkey", F.struct(*MEASURES).alias("stored")
    )
    row_deletion = F.array(build_mutation(None, F.lit("delete_row"), None))
    mutations = F.when(
        F.col("released"), F.array(*map(diff_measure, MEASURES))
    ).otherwise(row_deletion)
    return (
        release.withColumn("released", F.lit(True))
        .join(stored, "rowkey", "full")
        .select("rowkey", F.inline(mutations))
        .filter(F.isnotnull("action"))
    )


def _decode_declared_and_lenient(log: DataFrame, family: str) -> DataFrame:
    """Return each measure's `declared` and `lenient` value per key; both are null if missing."""

    def decode_measure(name: str, decoding: Decoding) -> Column:
        value = decoding.decode(name, F.col("cell_value"))
        return latest_cell_value(name, value, family).alias(decoding.value)

    aggregates = (
        F.struct(*(decode_measure(name, mode) for mode in Decoding)).alias(name)
        for name in MEASURES
    )
    return log.groupBy("rowkey").agg(*aggregates)


def _encode_measure(measure: str) -> Column:
    if measure == COUNT:
        return codecs.encode_count(F.col(measure)).alias("cell_value")
    data_type = "int" if measure == LABEL else "double"
    return codecs.encode_number(F.col(measure), data_type).alias("cell_value")


def _measure_seq(measure: str, family: str) -> Column:
    return F.when(F.col("cell_name") == cell_name(measure, family), F.col("seq"))
