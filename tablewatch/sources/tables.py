"""Monitored tables addressed by name.

Rules name tables and columns as a person typed them. A ``TableSet`` binds
those names to DataFrames and to their live columns: names match after
trimming surrounding white space and ignoring case, and the bound names are
always the stored ones, quoted, so a rule can never inject an expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def normalize_name(name: str | None) -> str | None:
    """The form used to match names: trimmed and lower-cased."""
    if name is None:
        return None
    return name.strip().lower()


def quote(name: str) -> str:
    """Quote a column name for use in a column expression."""
    return "`" + name.replace("`", "``") + "`"


def parquet_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables stored as ``<path>/<name>.parquet``, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [file.getPath().getName() for file in files]
    return sorted(name.removesuffix(".parquet") for name in names if name.endswith(".parquet"))


class TableSet:
    """A mapping from table names to DataFrames with forgiving name lookup."""

    def __init__(self, tables: Mapping[str, DataFrame], spark: SparkSession | None = None):
        self._tables = dict(tables)
        if spark is None and self._tables:
            spark = next(iter(self._tables.values())).sparkSession
        self.spark = spark
        self._schemas: dict[str, T.StructType] = {}
        self._index: dict[str, str] = {}
        for name in self._tables:
            self._index.setdefault(normalize_name(name), name)

    @classmethod
    def from_parquet_dir(cls, spark: SparkSession, path: str, names: Iterable[str]) -> "TableSet":
        """Tables stored as ``<path>/<name>.parquet``, read lazily."""
        base = path.rstrip("/")
        return cls({name: spark.read.parquet(f"{base}/{name}.parquet") for name in names}, spark)

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: Iterable[str],
                     database: str | None = None) -> "TableSet":
        """Catalog tables, optionally of one database, read lazily."""
        prefix = f"`{database}`." if database else ""
        return cls({name: spark.table(f"{prefix}`{name}`") for name in names}, spark)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, names: Iterable[str],
                  properties: dict | None = None) -> "TableSet":
        """Tables of a database reached over JDBC, read lazily."""
        return cls({name: read_jdbc_table(spark, url, name, properties=properties) for name in names},
                   spark)

    def names(self) -> list[str]:
        return list(self._tables)

    def resolve(self, name: str | None) -> str | None:
        """The stored name of a table, or None when no table matches."""
        if name is None:
            return None
        return self._index.get(normalize_name(name))

    def table(self, name: str) -> DataFrame:
        """The DataFrame of a table; an unknown name is an error."""
        stored = self.resolve(name)
        if stored is None:
            raise KeyError(f"unknown table: {name!r}")
        return self._tables[stored]

    def schema(self, name: str) -> T.StructType:
        """The table's schema, fetched once."""
        stored = self.resolve(name)
        if stored is None:
            raise KeyError(f"unknown table: {name!r}")
        if stored not in self._schemas:
            self._schemas[stored] = self._tables[stored].schema
        return self._schemas[stored]

    def fields(self, name: str) -> list[T.StructField]:
        return list(self.schema(name).fields)

    def resolve_column(self, table: str | None, column: str | None) -> str | None:
        """The stored name of a column of a table, or None."""
        if table is None or column is None or self.resolve(table) is None:
            return None
        wanted = normalize_name(column)
        for field in self.fields(table):
            if normalize_name(field.name) == wanted:
                return field.name
        return None

    def column_type(self, table: str, column: str) -> T.DataType:
        stored = self.resolve_column(table, column)
        for field in self.fields(table):
            if field.name == stored:
                return field.dataType
        raise KeyError(f"unknown column {column!r} of {table!r}")

    def subset(self, names: Iterable[str]) -> "TableSet":
        return TableSet({n: self.table(n) for n in names}, self.spark)


def scan_table(tables: TableSet, name: str) -> DataFrame:
    """Read a monitored table by name, exactly as stored.

    The name matches trimmed and ignoring case; an unknown name raises
    ``KeyError`` rather than returning an empty result.
    """
    return tables.table(name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table over JDBC, split into parallel range reads when a numeric
    partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


def query_table(spark: SparkSession, query: str, tables: Mapping[str, DataFrame],
                params: Mapping | None = None, *, first: bool = False) -> DataFrame:
    """Run a parameterized SELECT over monitored tables.

    Tables are referenced in the query as ``{name}``; values are bound as named
    parameters (``:name``), never pasted into the text. With ``first`` only the
    first row is returned.
    """
    df = spark.sql(query, args=dict(params or {}), **dict(tables))
    return df.limit(1) if first else df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                *, batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC in batches, with at most
    ``num_partitions`` concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
