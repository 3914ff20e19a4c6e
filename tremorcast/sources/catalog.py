"""Utilities for reading, writing and versioning Spark catalog tables."""

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorcast.session import get_shuffle_partitions
from tremorcast.sources.commits import CommitFolder, resolve_path
from tremorcast.sources.scratch import fresh_folder

# Maps each target type to the source types that can be upcast to it losslessly.
_SAFE_UPCASTS = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}
_STORAGE_PROPERTIES = (
    "Type",
    "Provider",
    "Num Buckets",
    "Bucket Columns",
    "Sort Columns",
)


@dataclass(frozen=True)
class Workspace:
    """The root directory and database that hold all of a service's output."""

    spark: SparkSession
    folder: str
    database: str

    @classmethod
    def open(cls, spark: SparkSession, root_dir: str, database: str) -> "Workspace":
        """Open the workspace at `root_dir`, creating its database there if it does not exist."""
        # The catalog would resolve a relative path against its warehouse directory.
        tables_dir = resolve_path(spark, f"{root_dir}/tables")
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [database, tables_dir],
        )
        if (location := _get_database_location(spark, database)) != tables_dir:
            raise ValueError(
                f"the database {database} belongs to another workspace, in {location}"
            )
        return cls(spark, str(root_dir), database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory."""
        return cls.open(spark, fresh_folder(spark), _generate_database_name())

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace.

        If an earlier session wrote the table but the catalog is not persistent, the table is
        first re-registered, including its bucketing.
        """
        table = f"{self.database}.{name}"
        versions = _get_versions_folder(self.spark, table)
        if versions.parts() and not self.spark.catalog.tableExists(table):
            _register_version(self.spark, table, versions)
        return table

    def path(self, name: str) -> str:
        """Return the path of a subdirectory in this workspace."""
        return f"{self.folder}/{name}"

    def reopened(self) -> "Workspace":
        """Reopen the same directory under a new database, simulating a service restart."""
        return self.open(self.spark, self.folder, _generate_database_name())


def register_table(spark: SparkSession, table: str, path: str) -> None:
    """Register existing Parquet data as an external table without copying it."""
    spark.catalog.createTable(table, path=resolve_path(spark, path), source="parquet")


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, in case another session has replaced it since the last read."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_table(
    df: DataFrame,
    table: str,
    bucketed_by: str | None = None,
    num_buckets: int | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Create or replace a Parquet table, optionally bucketed with one sorted file per bucket.

    The table points to the new files only after they are complete, so an interrupted write leaves
    the previous version intact and `df` may read from the table being replaced. Unless the schema
    or storage layout changes, the swap is atomic and readers never find the table missing.
    """
    spark, writer = df.sparkSession, df.write
    if bucketed_by:
        num_buckets = num_buckets or get_shuffle_partitions(spark)
        writer = df.repartition(num_buckets, bucketed_by).write
        writer = writer.bucketBy(num_buckets, bucketed_by).sortBy(bucketed_by)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    staging_table = f"{table}_staged_{uuid.uuid4().hex[:12]}"
    versions = _get_versions_folder(spark, table)

    def write_version(path: str) -> None:
        writer.saveAsTable(staging_table, "parquet", path=path)
        ddl = df.schema.toNullable().toDDL()
        versions.write_note(
            path, {"columns": ddl, "key": bucketed_by, "buckets": num_buckets}
        )

    path = versions.replace(write_version)
    if spark.catalog.tableExists(table) and _get_table_layout(
        spark, table
    ) == _get_table_layout(spark, staging_table):
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table, path])
        spark.sql("DROP TABLE IDENTIFIER(?)", [staging_table])
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table])
        spark.sql(
            "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)", [staging_table, table]
        )


def get_current_version(spark: SparkSession, table: str) -> str | None:
    """Return the path last written by `replace_table`, or None if the table points elsewhere."""
    versions = _get_versions_folder(spark, table)
    location = dict(_describe_table(spark, table)).get("Location")
    is_current = (
        location
        and versions.parts()
        and resolve_path(spark, location) == versions.current()
    )
    return versions.current() if is_current else None


def list_superseded_versions(spark: SparkSession, table: str) -> list[str]:
    """List the directories of a table's previous versions, for a retention policy to expire."""
    return _get_versions_folder(spark, table).superseded()


def get_bucket_count(spark: SparkSession, table: str) -> int:
    """Return a table's bucket count, or 0 if it is not bucketed."""
    return int(dict(_get_table_layout(spark, table)).get("Num Buckets", 0))


def conform(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `target_schema`, raising if they are incompatible.

    Inserts match columns by position and would otherwise silently load swapped measures.
    """
    validate_schema(df, target_schema)
    return df.to(target_schema)


def validate_schema(df: DataFrame, target_schema: StructType) -> None:
    """Raise ValueError unless `df` has exactly the target columns, in losslessly castable types."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in target_schema}
    is_compatible = actual.keys() == expected.keys() and all(
        actual[name] == dtype or actual[name] in _SAFE_UPCASTS.get(dtype, ())
        for name, dtype in expected.items()
    )
    if not is_compatible:
        raise ValueError(
            f"the columns {actual} do not fit the target's columns {expected}"
        )


def _generate_database_name() -> str:
    return f"tremorcast_{uuid.uuid4().hex}"


def _register_version(spark: SparkSession, table: str, versions: CommitFolder) -> None:
    path = versions.current()
    metadata = versions.read_note(path)
    ddl = "({columns}) USING parquet"
    if metadata["key"]:
        ddl += " CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(?) {ddl.format(**metadata)} LOCATION ?", [table, path]
    )


def _describe_table(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    rows = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [table]).collect()
    return [(row.col_name, row.data_type) for row in rows]


def _get_table_layout(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """Return a table's columns and partitioning, followed by its storage properties."""
    rows = _describe_table(spark, table)
    schema_end = rows.index(("", ""))
    return rows[:schema_end] + [
        row for row in rows[schema_end:] if row[0] in _STORAGE_PROPERTIES
    ]


def _get_database_location(spark: SparkSession, database: str) -> str:
    return resolve_path(spark, unquote(spark.catalog.getDatabase(database).locationUri))


def _get_versions_folder(spark: SparkSession, table: str) -> CommitFolder:
    database, _, name = table.rpartition(".")
    database_dir = _get_database_location(
        spark, database or spark.catalog.currentDatabase()
    )
    return CommitFolder(spark, f"{database_dir}/{name.lower()}.versions")
