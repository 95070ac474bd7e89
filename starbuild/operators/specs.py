"""Declarative specs that drive the generic dimension and fact operators."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

VALIDITY_COLUMNS = ["eff_start_date", "eff_end_date", "is_current"]


@dataclass(frozen=True)
class ParentLink:
    """How a member names its parent, and where the parent's key is stored."""

    dimension: str  # parent dimension name
    name_column: str  # member column holding the parent's natural key value
    key_column: str  # column of the child that stores the parent's surrogate key


@dataclass(frozen=True)
class DimensionSpec:
    """One SCD Type 2 dimension.

    ``members`` maps dimension columns to feed columns; the natural key, the
    stored attributes and (when there is a parent) the parent's name are all
    members. ``guard`` is the feed column that must be non-NULL, tested before
    trimming. An empty tracked list makes the dimension insert-only.
    """

    name: str
    key: str
    natural_key: str
    members: tuple[tuple[str, str], ...]
    guard: str
    attributes: tuple[str, ...] = ()
    parent: ParentLink | None = None
    max_length: dict = field(default_factory=dict)
    not_null: tuple[str, ...] = ()

    @property
    def tracked(self) -> list[str]:
        cols = list(self.attributes)
        if self.parent is not None:
            cols.append(self.parent.key_column)
        return cols

    @property
    def insert_only(self) -> bool:
        return not self.tracked

    @property
    def value_columns(self) -> list[str]:
        """Columns stored per version besides key and validity, in table order."""
        out = []
        for dim_col, _ in self.members:
            if self.parent is not None and dim_col == self.parent.name_column:
                continue
            out.append(dim_col)
        if self.parent is not None:
            out.append(self.parent.key_column)
        return out

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.value_columns, *VALIDITY_COLUMNS]

    @property
    def schema(self) -> StructType:
        fields = [StructField(self.key, LongType(), False)]
        for c in self.value_columns:
            is_key = self.parent is not None and c == self.parent.key_column
            fields.append(StructField(c, LongType() if is_key else StringType(), True))
        fields += [
            StructField("eff_start_date", DateType(), False),
            StructField("eff_end_date", DateType(), False),
            StructField("is_current", BooleanType(), False),
        ]
        return StructType(fields)


@dataclass(frozen=True)
class Lookup:
    """A fact lookup: staged columns matched against current dimension columns."""

    name: str
    dimension: str
    on: tuple[tuple[str, str], ...]  # (staged column, dimension column)
    key: str
