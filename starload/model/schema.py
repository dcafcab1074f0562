"""Building blocks for declaring table schemas and source feeds."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. Spark's StringType has no length limit, so `max_length` is stored separately."""

    name: str
    dtype: DataType
    max_length: int | None = None


def text(name: str, max_length: int | None = None) -> Field:
    return Field(name, StringType(), max_length)


def integer(name: str) -> Field:
    return Field(name, IntegerType())


def bigint(name: str) -> Field:
    return Field(name, LongType())


def money(name: str, precision: int = 9) -> Field:
    return Field(name, DecimalType(precision, 2))


def day(name: str) -> Field:
    return Field(name, DateType())


def timestamp(name: str) -> Field:
    return Field(name, TimestampNTZType())


def boolean(name: str) -> Field:
    return Field(name, BooleanType())


def binary(name: str) -> Field:
    return Field(name, BinaryType())


LANDING_LAYER = "load_schema"
LOAD_DATE = day("load_date")


@dataclass(frozen=True)
class Table:
    """A named, typed table in one layer of the warehouse."""

    layer: str
    name: str
    fields: tuple[Field, ...]

    @classmethod
    def from_schema(cls, qualified_name: str, schema: StructType) -> Table:
        layer, name = qualified_name.split(".")
        return cls(
            layer, name, tuple(Field(field.name, field.dataType) for field in schema)
        )

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the given order, for reuse in another table definition."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def select_list(self, source_columns: Iterable[str]) -> list[str]:
        """Return SQL expressions that cast to the table's schema, using null for columns not in `source_columns`."""
        quoted_columns = {name: f"`{name}`" for name in source_columns}
        return [
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dtype.simpleString()}) AS `{field.name}`"
            for field in self.fields
        ]


@dataclass(frozen=True)
class Feed:
    """A dataset that a source system delivers as CSV files.

    `fields` are in CSV order. `key` is the business key, empty if the feed has none. Rules whose id starts with
    `rule_prefix` apply to the feed. `fingerprint` names the hash column added during ingestion, if any.
    """

    subject: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    rule_prefix: str
    fingerprint: str | None = None

    @property
    def name(self) -> str:
        return f"{self.subject}_load"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def delivered(self) -> Table:
        """The projection of the landing table that downstream jobs use: the feed's columns and the load date."""
        return Table(LANDING_LAYER, self.name, (*self.fields, LOAD_DATE))

    @property
    def landing(self) -> Table:
        """The full landing table, including each row's source file."""
        hash_fields = (text(self.fingerprint),) if self.fingerprint else ()
        return Table(
            LANDING_LAYER,
            self.name,
            (*self.fields, *hash_fields, LOAD_DATE, text("source_file")),
        )

    @property
    def working_copy(self) -> Table:
        """The work table that cleaning steps overwrite. `copies` is the number of source rows each row represents."""
        return Table(
            LANDING_LAYER,
            f"{self.name}_work",
            (*self.fields, LOAD_DATE, bigint("copies")),
        )
