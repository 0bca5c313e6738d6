"""Table specifications: the single source for a table's DDL, typing rules and message schema."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Field:
    """A column definition: name, Spark SQL type and, for strings, an optional maximum length."""

    name: str
    type: str = "string"
    max_length: int | None = None

    @property
    def ddl(self) -> str:
        return f"{quoted(self.name)} {self.type}"


def text_fields(names: Iterable[str]) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


def to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(field.ddl for field in fields)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, including its key, version and identity columns.

    Attributes:
        fields: the columns visible to readers, in order.
        key: the primary key of a keyed table.
        version: the columns that resolve key conflicts: the highest version wins, regardless of write order.
            Version columns not in `fields` are stored but hidden from readers. Without
            a version, the last write wins.
        identity: a bigint column populated with consecutive numbers on load.
    """

    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    version: tuple[Field, ...] = ()
    identity: str | None = None

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"column names repeat: {self.names}")
        required_columns = [*self.key, *([self.identity] if self.identity else [])]
        if unknown := [name for name in required_columns if name not in self.names]:
            raise ValueError(f"not columns of the table: {unknown}")

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + tuple(
            field for field in self.version if field.name not in self.names
        )

    def with_fields(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with `fields` appended."""
        return replace(self, fields=self.fields + fields)
