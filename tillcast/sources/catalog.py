"""External tables and views over raw file directories in Spark's catalog. Registration never modifies the files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillcast.sources import storage
from tillcast.sources.database import checked_name


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def register_view(
    spark: SparkSession,
    name: str,
    columns: Sequence[tuple[StructField, str]],
    source: str,
) -> None:
    """Create or replace a view over ``source``. Each column pairs a field (name and comment) with a SQL expression."""
    column_list = ", ".join(
        quote_identifier(field.name)
        + (
            f" COMMENT {quote_literal(field.metadata['comment'])}"
            if field.metadata
            else ""
        )
        for field, _ in columns
    )
    select_list = ", ".join(
        f"{expr} AS {quote_identifier(field.name)}" for field, expr in columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {checked_name(name)} ({column_list}) AS SELECT {select_list} {source}"
    )


def _field_signatures(fields: Sequence[StructField]) -> list[tuple]:
    return [
        (field.name, field.dataType, field.metadata.get("comment")) for field in fields
    ]


@dataclass(frozen=True)
class ExternalTable:
    """An external catalog table over the files at ``location``. Partition columns are typed as strings."""

    spark: SparkSession
    name: str
    location: str
    file_format: str
    partition_columns: Sequence[str]
    options: Mapping[str, str]

    def __post_init__(self) -> None:
        checked_name(self.name)

    def register(self, schema: StructType, deprecated_days: Sequence[str]) -> None:
        """Create the table or update its schema, then add any missing partitions.

        Partitions have no properties of their own, so ``deprecated_days`` is stored in the ``deprecated_partitions``
        table property.
        """
        target_fields = [
            field
            for field in schema
            if field.name.lower() not in self.partition_columns
        ]
        if not self.spark.catalog.tableExists(self.name):
            self._create(target_fields)
        else:
            self._update(target_fields, deprecated_days)
        if self.partition_columns and storage.exists(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self.name)
        days_literal = quote_literal(",".join(deprecated_days))
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES (deprecated_partitions = {days_literal})"
        )
        self.spark.catalog.refreshTable(self.name)

    def _create(self, fields: list[StructField]) -> None:
        schema = StructType(
            [
                *fields,
                *(StructField(name, StringType()) for name in self.partition_columns),
            ]
        )
        options = {
            **self.options,
            "path": storage.qualify_path(self.spark, self.location),
        }
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toDDL()}) USING {self.file_format}"
            f" OPTIONS ({', '.join(f'{quote_literal(key)} {quote_literal(value)}' for key, value in options.items())})"
            + (
                f" PARTITIONED BY ({', '.join(self.partition_columns)})"
                if self.partition_columns
                else ""
            )
        )

    def _update(
        self, target_fields: list[StructField], deprecated_days: Sequence[str]
    ) -> None:
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        current_location = (
            storage.qualify_path(self.spark, details["Location"])
            if details.get("Type") == "EXTERNAL"
            else None
        )
        if current_location != storage.qualify_path(self.spark, self.location):
            raise ValueError(
                f"{self.name} exists and is not an external table over {self.location}."
            )
        current_fields = [
            field
            for field in self.spark.table(self.name).schema
            if field.name not in self.partition_columns
        ]
        if _field_signatures(current_fields) != _field_signatures(
            target_fields[: len(current_fields)]
        ):
            # Spark cannot alter column types in a file-based table. Dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {self.name}")
            self._create(target_fields)
            if deprecated_days and len(self.partition_columns) == 1:
                partition_specs = (
                    f"PARTITION ({self.partition_columns[0]} = {quote_literal(day)})"
                    for day in deprecated_days
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD {' '.join(partition_specs)}"
                )
        elif new_fields := target_fields[len(current_fields) :]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
