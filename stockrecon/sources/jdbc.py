"""Read a source table or a caller-supplied query from a relational database.

Spark's JDBC source does the connection and result-set handling.  A table
read can be split on a numeric, date or timestamp column into
``num_partitions`` range reads, so a large extract is fetched in parallel;
a caller-supplied query runs as one read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

DEFAULT_PORTS = {"sqlserver": 1433, "mysql": 3306, "postgresql": 5432}
TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class Database:
    """Connection settings of one source database."""

    kind: str
    host: str
    database: str
    user: str | None = None
    password: str | None = None
    port: int | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def url(self) -> str:
        if self.kind not in DEFAULT_PORTS:
            raise ValueError(f"unsupported database type: {self.kind!r}")
        port = self.port or DEFAULT_PORTS[self.kind]
        if self.kind == "sqlserver":
            return (f"jdbc:sqlserver://{self.host}:{port};databaseName={self.database};"
                    f"loginTimeout={TIMEOUT_SECONDS}")
        if self.kind == "mysql":
            return (f"jdbc:mysql://{self.host}:{port}/{self.database}"
                    f"?connectTimeout={TIMEOUT_SECONDS * 1000}")
        return (f"jdbc:postgresql://{self.host}:{port}/{self.database}"
                f"?connectTimeout={TIMEOUT_SECONDS}")

    def options(self) -> dict[str, str]:
        opts = {"url": self.url(), "queryTimeout": str(TIMEOUT_SECONDS), **self.extra}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts


@dataclass(frozen=True)
class Split:
    """Range split of a table read: column, bounds and number of partitions."""

    column: str
    lower: str
    upper: str
    num_partitions: int


def jdbc_options(db: Database | str, table: str | None = None, query: str | None = None,
                 split: Split | None = None, fetch_size: int = 10_000) -> dict[str, str]:
    """Reader options for a table (optionally split) or a caller-supplied query.

    ``db`` may also be a ready JDBC URL.  Exactly one of ``table`` and
    ``query`` is required; a query cannot be split.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    opts = db.options() if isinstance(db, Database) else {
        "url": db, "queryTimeout": str(TIMEOUT_SECONDS)}
    opts["fetchsize"] = str(fetch_size)
    if query is not None:
        if split is not None:
            raise ValueError("a caller-supplied query is read as one partition")
        opts["query"] = query
        return opts
    opts["dbtable"] = table
    if split is not None:
        opts.update({
            "partitionColumn": split.column, "lowerBound": split.lower,
            "upperBound": split.upper, "numPartitions": str(split.num_partitions),
        })
    return opts


def read_jdbc(spark: SparkSession, db: Database | str, table: str | None = None,
              query: str | None = None, split: Split | None = None,
              schema: str | None = None) -> DataFrame:
    """Read through Spark's JDBC source; ``schema`` overrides column types (customSchema)."""
    opts = jdbc_options(db, table, query, split)
    if schema:
        opts["customSchema"] = schema
    return spark.read.format("jdbc").options(**opts).load()
