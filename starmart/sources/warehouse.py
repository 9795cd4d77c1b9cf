"""A warehouse database in the session catalog, with table metadata stored alongside the data.

Each table version is written to a new directory under ``<table>.versions``. It is recorded in the
table's commit log and registered in the catalog only after the write completes. A failed write
therefore leaves the previous version in place, and any later session can rediscover the tables.
"""

import logging
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.runtime import PARQUET_COMPRESSION_OPTIONS, run_concurrently
from starmart.sources.files import Folder
from starmart.sources.journal import CommitLog

logger = logging.getLogger(__name__)

_VERSIONS_DIR = ".versions"


class Warehouse:
    """Versioned tables in one database. ``location`` defaults to the database location."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        table_format: str = "parquet",
    ):
        self._spark = spark
        self._database = database
        self._location = location and Folder(spark, location).address
        self._format = table_format

    @property
    def location(self) -> str:
        """The root directory of the tables."""
        catalog = self._spark.catalog
        return self._location or unquote(
            catalog.getDatabase(self._database).locationUri
        )

    def create(self) -> None:
        """Create the database if it doesn't exist, and warn if the catalog is not persistent."""
        self._create_database()
        if self._spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            logger.warning(
                "The catalog is in memory; a later session must attach %s from %s",
                self._database,
                self.location,
            )

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's data and schema. A failed write leaves the table unchanged."""
        versions_dir = f"{self.location}/{name}{_VERSIONS_DIR}"
        commit_log = CommitLog(self._spark, versions_dir)
        latest_version, _ = commit_log.latest()
        metadata = {
            "folder": f"{latest_version + 1:010d}-{uuid.uuid4().hex[:8]}",
            "format": self._format,
            "schema": df.schema.jsonValue(),
        }
        options = PARQUET_COMPRESSION_OPTIONS if self._format == "parquet" else {}
        df.write.save(f"{versions_dir}/{metadata['folder']}", self._format, **options)
        commit_log.write(latest_version + 1, metadata)
        self._register(name, versions_dir, metadata)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Create the database if needed and replace the given tables, leaving others unchanged."""
        self.create()
        run_concurrently(
            self._spark, lambda name: self.replace(name, tables[name]), tables
        )

    def attach(self) -> list[str]:
        """Register the latest committed version of each stored table and return the table names."""
        location, tables = self.location, {}
        for entry in Folder(self._spark, location).names():
            versions_dir = f"{location}/{entry}"
            if entry.endswith(_VERSIONS_DIR) and (
                metadata := CommitLog(self._spark, versions_dir).latest()[1]
            ):
                tables[entry.removesuffix(_VERSIONS_DIR)] = versions_dir, metadata
        if not tables:
            raise FileNotFoundError(f"{location} holds no warehouse")
        self._create_database()
        for name, (versions_dir, metadata) in tables.items():
            self._register(name, versions_dir, metadata)
        return list(tables)

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return self._spark.table(f"{self._database}.{name}")

    def _create_database(self) -> None:
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
        arguments = {"database": self._database}
        if self._location:
            statement += " LOCATION :location"
            arguments["location"] = self._location
        self._spark.sql(statement, args=arguments)

    def _register(self, name: str, versions_dir: str, metadata: dict) -> None:
        """Register a version in the catalog. Tables are external, so DROP TABLE keeps the files."""
        table = f"{self._database}.{name}"
        schema = StructType.fromJson(metadata["schema"])
        self._spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:table)", args={"table": table}
        )
        path = f"{versions_dir}/{metadata['folder']}"
        self._spark.catalog.createTable(table, path, metadata["format"], schema)
