"""Writing marts and check failures, publishing views and catalogued tables.

Marts are rebuilt in full on every run. Two layouts:

* large tables (the customer fact) are rebalanced on the partition column, so
  adaptive execution sizes the files: an oversized month is split over several
  tasks and small months are merged into one;
* small tables with many months (the cohort and monthly marts) are hashed on
  the partition column into ``writers`` tasks, one file per month, so that
  thousands of tiny month folders are created in parallel instead of by the
  single task adaptive execution would merge them into.

Within files rows are sorted by the clustering columns, so Parquet min/max
statistics let readers skip row groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from cohortflow.sources.storage import StoredTable, path_exists

#: Most rows of one file. A fact row takes only a few bytes in a file, so a task that reads a
#: usual share of bytes would otherwise get more rows than it can hold when it deals them out.
ROWS_PER_FILE = 250_000


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def _conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_partitioned(
    df: DataFrame,
    target: str,
    month_col: str,
    *,
    name: str | None = None,
    schema: T.StructType | None = None,
    writers: int | None = None,
) -> StoredTable:
    """Replace the table at ``target`` with ``df`` partitioned by ``month_col``."""
    return write_clustered(df, target, month_col, (), name=name, schema=schema, writers=writers)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, the cluster's sizing of parallel work."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    return int(value) if value and value.isdigit() else spark.sparkContext.defaultParallelism


def layout(
    df: DataFrame, month_col: str, cluster_by: Sequence[str], writers: int | None, derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Rows arranged for a month-partitioned write (see the module notes).

    ``derived`` columns follow from the others and are computed after the rows have moved.
    """
    moved = df.drop(*derived) if derived else df
    moved = moved.hint("rebalance", month_col) if writers is None else moved.repartition(writers, month_col)
    if derived:
        moved = moved.withColumns({name: column.cast(df.schema[name].dataType) for name, column in derived.items()}).select(*df.columns)
    return moved.sortWithinPartitions(month_col, *cluster_by)


def write_clustered(
    df: DataFrame,
    target: str,
    month_col: str,
    cluster_by: Sequence[str],
    *,
    name: str | None = None,
    schema: T.StructType | None = None,
    writers: int | None = None,
    derived: Mapping[str, Column] | None = None,
) -> StoredTable:
    """Replace the table at ``target``: partitioned by month, sorted by ``cluster_by`` in files.

    ``writers`` None rebalances by size (large tables); a number hashes months
    over that many tasks (small tables with many months). ``derived`` gives columns that
    follow from the others, which then need not be moved.
    """
    df = _conform(df, schema)
    writer = layout(df, month_col, cluster_by, writers, derived).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.partitionBy(month_col).parquet(target)
    return StoredTable(name or target.rsplit("/", 1)[-1], target, schema or df.schema, (month_col,), True)


def write_table(df: DataFrame, target: str, *, name: str | None = None, schema: T.StructType | None = None) -> StoredTable:
    """Replace the unpartitioned table at ``target``."""
    df = _conform(df, schema)
    df.write.mode("overwrite").parquet(target)
    return StoredTable(name or target.rsplit("/", 1)[-1], target, schema or df.schema, (), True)


def store_failures(violations: DataFrame, root: str, check: str) -> StoredTable:
    """Save one check's violating rows in its own folder under ``root``."""
    return write_table(violations, f"{root.rstrip('/')}/{check}", name=check)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    *,
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    column_comments: Mapping[str, str] | None = None,
    table_comment: str | None = None,
    writers: int | None = None,
    built_from: str = "",
) -> StoredTable:
    """Write ``df`` as catalogued table ``name`` at ``path``, with descriptions.

    Column descriptions travel as field metadata and become catalog comments;
    the table description is a table property.
    """
    df = _conform(df, schema)
    for col, text in (column_comments or {}).items():
        df = df.withMetadata(col, {"comment": text})
    if len(partition_by) == 1:
        df = layout(df, partition_by[0], sort_by, writers)
    elif partition_by:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = StoredTable(name, path, schema or df.schema, tuple(partition_by), True)
    register_table(spark, stored, column_comments, table_comment, built_from)
    return stored


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties of a catalogued table; none if there is no such table."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _described(spark: SparkSession, name: str) -> tuple:
    """What the catalogue says about a table besides where its files are."""
    columns = {(c.name, c.dataType, c.description or "", c.isPartition) for c in spark.catalog.listColumns(name)}
    return columns, spark.catalog.getTable(name).description or ""


def register_table(
    spark: SparkSession,
    stored: StoredTable,
    column_comments: Mapping[str, str] | None = None,
    table_comment: str | None = None,
    built_from: str = "",
) -> None:
    """Let the catalogued table ``stored.name`` show a table that is completely written.

    An earlier version with the same columns and descriptions is repointed in one step, so
    readers always find a complete table; its files stay. A table whose files belong to the
    catalogue is refused, since replacing it would delete them. ``built_from`` identifies the
    source files, so that readers can tell whether the table is up to date.

    Partitions are found by listing folders, not kept in the catalogue: registering thousands
    of months would take longer than writing them, and could not be done in one step.
    """
    comments = column_comments or {}
    if spark.catalog.tableExists(stored.name):
        if spark.catalog.getTable(stored.name).tableType != "EXTERNAL":
            raise ValueError(f"{stored.name} exists and owns its files; it is not replaced")
        wanted = {
            (f.name, f.dataType.simpleString(), comments.get(f.name, ""), f.name in stored.partition_by) for f in stored.schema.fields
        }
        if _described(spark, stored.name) == (wanted, table_comment or ""):
            spark.sql(f"ALTER TABLE {stored.name} SET LOCATION {_quoted(stored.path)}")
            _set_origin(spark, stored, built_from)
            return
        spark.sql(f"DROP TABLE {stored.name}")
    columns = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT {_quoted(comments[f.name])}" if f.name in comments else "")
        for f in stored.schema.fields
    )
    parts = f"PARTITIONED BY ({', '.join(stored.partition_by)})" if stored.partition_by else ""
    about = f"COMMENT {_quoted(table_comment)}" if table_comment else ""
    # The setting belongs to a session of its own; both sessions share the catalogue.
    session = spark.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    session.sql(f"CREATE TABLE {stored.name} ({columns}) USING parquet {parts} LOCATION {_quoted(stored.path)} {about}")
    _set_origin(spark, stored, built_from)


def _set_origin(spark: SparkSession, stored: StoredTable, built_from: str) -> None:
    properties = f"'built_from' = {_quoted(built_from)}, 'stored_at' = {_quoted(stored.path)}"
    spark.sql(f"ALTER TABLE {stored.name} SET TBLPROPERTIES ({properties})")


def is_built_from(spark: SparkSession, name: str, version: str) -> bool:
    """Whether a catalogued table was built from these source files and still has its own."""
    found = table_properties(spark, name)
    return bool(version) and found.get("built_from") == version and path_exists(spark, found["stored_at"])
