"""Writers for the warehouse tables and the read-back check.

Partitioned tables are written with dynamic partition overwrite: a write
replaces the partitions present in the DataFrame and keeps the others,
so rebuilding a date is idempotent and a backfill equals daily builds.  Rows are
rebalanced by the partition column first, so a small partition value is written by
one task as one file, and a large one by several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _by_partition(df: DataFrame, partition_cols) -> DataFrame:
    """Bring the rows of each output partition together before a write.

    A rebalance lets adaptive execution split a partition value that is larger
    than the advisory size over several tasks, and join small ones into one task
    each per core.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def replace_partitions(df: DataFrame, path: str, *partition_cols: str, dates: list | None = None, in_place: DataFrame | None = None, compression: str = "snappy") -> None:
    """Replace the partitions present in ``df`` and keep every other partition.

    ``dates`` names values of the first partition column to replace even where ``df``
    has no row for them: each gets a row of nulls, so an emptied date loses its old
    rows.  Read such tables with :func:`drop_markers`.  ``in_place`` has more rows that are
    read from a table partitioned in the same way, so they are written without a shuffle.
    """
    if dates:
        columns = [F.col("_date").cast(f.dataType).alias(f.name) if f.name == partition_cols[0] else F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema]
        marks = df.sparkSession.createDataFrame([(d,) for d in dates], "_date date").select(*columns)
        df = df.unionByName(marks)
    rows = _by_partition(df, partition_cols)
    (
        (rows if in_place is None else rows.unionByName(in_place))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def drop_markers(df: DataFrame, filled: str) -> DataFrame:
    """The rows of a table without the markers of emptied dates; real rows have ``filled``."""
    return df.where(F.col(filled).isNotNull())


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet under the shared storage root and read it back.

    This cuts the lineage like ``checkpoint()`` but stores columnar files: later
    plans scan them (with column pruning) instead of recomputing the input.
    """
    from coinsight.session import fresh_folder

    path = fresh_folder(df.sparkSession, f"_{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table or file is stored at ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def store_partitions(df: DataFrame, path: str, *partition_cols: str, dates: list | None = None) -> DataFrame:
    """Materialise ``df`` once, replace its partitions and ``dates`` at ``path``, return the rows.

    The rows are written once unpartitioned (cheap to list and read), then by
    partition into the table; later steps read the materialised copy instead of
    recomputing the input or listing every partition folder.
    """
    rows = materialize(df)
    replace_partitions(rows, path, *partition_cols, dates=dates)
    return rows


def store_new(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write ``df`` once as a new partitioned table, replacing what is there, and read it back."""
    overwrite_partitioned(df, path, partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Append rows with no key check (the legacy history's behaviour)."""
    _by_partition(df, [partition_col]).write.mode("append").partitionBy(partition_col).parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace the whole table, partitioned by the given columns."""
    _by_partition(df, partition_cols).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_cols).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole table."""
    df.write.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by this module with its declared column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, run_date, partition_col: str = "run_date") -> DataFrame:
    """One day of a date-partitioned table; the filter prunes to that partition."""
    return read_partitioned(spark, path, schema).where(F.col(partition_col) == F.lit(run_date).cast("date"))


def write_sequence(df: DataFrame, path: str, order: list[str]) -> None:
    """Write rows in ascending order, nulls first: files read by name give one sorted sequence.

    Ranges of rows are sorted side by side.  Rows equal in all of ``order`` stay in one file.
    """
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def read_sequence(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of :func:`write_sequence` with ``position``, their place in the sequence from 1.

    A row's place is its place in its file, after the rows of all earlier files; only the
    files' sizes are summed up in one task.
    """
    files = spark.read.schema(schema).parquet(path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # Spark numbers files with at least five digits, so longer numbers come later.
    number = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("bigint")
    sizes = files.groupBy("_file").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    position = (F.col("_start") + F.col("_row") + 1).alias("position")
    return files.join(starts, "_file").select(position, *schema.fieldNames())


def _checksums(df: DataFrame, partition_col: str, columns: list[str]) -> DataFrame:
    """Number of rows and two sums of row hashes per partition value; the order of rows doesn't matter."""
    # Hashes skip nulls, so the null columns are hashed with the values.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return df.groupBy(partition_col).agg(F.struct(F.count("*"), *sums).alias("sums"))


def missing_and_extra(expected: DataFrame, stored: DataFrame, partition_col: str) -> DataFrame:
    """Per partition value of ``expected``: rows missing from and extra in storage.

    Partition values with equal checksums are equal.  Only the rows of the others are
    compared, as multisets (EXCEPT ALL) over all columns; nulls compare equal.
    """
    cols = expected.columns
    stored = stored.select(*cols)
    written = _checksums(expected, partition_col, cols)
    found = _checksums(stored, partition_col, cols).withColumnRenamed("sums", "_found")
    written = materialize(written.join(found, partition_col, "left").select(partition_col, (F.col("sums").eqNullSafe(F.col("_found"))).alias("_same")), "checksums")
    differ = F.broadcast(written.where(~F.col("_same")).select(partition_col))
    expected, stored = (rows.join(differ, partition_col, "left_semi").select(*cols) for rows in (expected, stored))
    missing = expected.exceptAll(stored).groupBy(partition_col).agg(F.count("*").alias("missing"))
    extra = stored.exceptAll(expected).groupBy(partition_col).agg(F.count("*").alias("extra"))
    zero = F.lit(0).cast("bigint")
    return (
        written.join(missing, partition_col, "left")
        .join(extra, partition_col, "left")
        .select(partition_col, F.coalesce("missing", zero).alias("missing"), F.coalesce("extra", zero).alias("extra"))
    )
