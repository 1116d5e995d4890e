"""Tables under fixed names, refreshed together and only when the whole run succeeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TableRefresh:
    """One run that replaces tables of ``database``, used as a context manager.

    ``write`` stores a new version in a fresh folder under ``root`` and ``table``
    reads it back by name, so later stages see this run's tables while everyone
    else still sees the previous ones. When the block ends without an error, every
    name is pointed at its new version, which moves no data. After an error no name
    changes. Folders of earlier versions are kept, since readers may still use them;
    storage rules can expire them.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database = spark, database
        self.run = uuid.uuid4().hex
        self.root = f"{root.rstrip('/')}/{self.run}"
        self.written: list[str] = []

    def _new_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}__{self.run}`"

    def _location(self, name: str) -> str:
        """Where the table called ``name`` keeps its files."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        return rows[-1]["data_type"]

    def __enter__(self) -> TableRefresh:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        return self

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the new version of the table ``name`` and return the stored table.

        Earlier versions are kept, so the files are packed tightly.
        """
        (df.write.format("parquet").options(path=f"{self.root}/{name}", compression="zstd")
         .saveAsTable(self._new_name(name)))
        self.written.append(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """This run's version of ``name``."""
        return self.spark.table(self._new_name(name))

    def _point(self, name: str, location: str) -> None:
        self.spark.sql(f"ALTER TABLE `{self.database}`.`{name}` SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(f"`{self.database}`.`{name}`")

    def _publish(self) -> None:
        """Point every name at its new version; if one fails, point those before it back."""
        moved: list[tuple[str, str | None]] = []
        try:
            for name in self.written:
                location = f"{self.root}/{name}"
                if not self.spark.catalog.tableExists(f"`{self.database}`.`{name}`"):
                    moved.append((name, None))
                    self.spark.catalog.createTable(f"`{self.database}`.`{name}`", location, "parquet",
                                                   self.table(name).schema)
                    continue
                before = self._location(f"`{self.database}`.`{name}`")
                if self.spark.table(f"`{self.database}`.`{name}`").schema != self.table(name).schema:
                    raise ValueError(f"the new version of {name} has other columns or types")
                moved.append((name, before))
                self._point(name, location)
        except BaseException:
            for name, before in moved:
                if before:
                    self._point(name, before)
                else:  # did not exist before this run
                    self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{name}`")
            raise

    def __exit__(self, kind: type | None, error: BaseException | None, trace: object) -> None:
        try:
            if kind is None:
                self._publish()
        finally:
            for name in self.written:  # drops the run's own names; the files stay
                self.spark.sql(f"DROP TABLE IF EXISTS {self._new_name(name)}")
