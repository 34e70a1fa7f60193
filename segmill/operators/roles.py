"""Select a table's feature columns based only on their data types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from segmill.functions import sql
from segmill.runtime import create_local_df

UNKNOWN = "unknown"

# Numeric features are ordered by type as listed here, then by schema order within each type.
DEFAULT_NUMBER_TYPES = (DoubleType, IntegerType)
ALL_NUMBER_TYPES = (
    *DEFAULT_NUMBER_TYPES,
    LongType,
    ShortType,
    ByteType,
    FloatType,
    DecimalType,
)


@dataclass(frozen=True)
class ColumnRoles:
    """A table's ordered candidate feature columns, plus its target and passthrough columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    target: str | None = None
    passthrough: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        schema: StructType,
        target: str | None = None,
        passthrough: Sequence[str] = (),
        number_types: Sequence[type[DataType]] = DEFAULT_NUMBER_TYPES,
    ) -> "ColumnRoles":
        """Infer roles from ``schema``. Raise ``ValueError`` if a given column name has no exact match in it."""
        excluded_cols = {*passthrough, target} if target else set(passthrough)
        if missing_cols := sorted(excluded_cols - set(schema.names)):
            raise ValueError(
                f"the table has no column named {', '.join(map(repr, missing_cols))}"
            )

        def get_columns_of_type(data_type: type[DataType]) -> list[str]:
            return [
                field.name
                for field in schema
                if isinstance(field.dataType, data_type)
                and field.name not in excluded_cols
            ]

        return cls(
            numeric=tuple(
                name
                for data_type in number_types
                for name in get_columns_of_type(data_type)
            ),
            categorical=tuple(get_columns_of_type(StringType)),
            target=target or None,
            passthrough=tuple(
                name for name in dict.fromkeys(passthrough) if name != target
            ),
        )

    @classmethod
    def from_document(cls, document: dict) -> "ColumnRoles":
        """Deserialize column roles from a JSON document."""
        return cls(
            tuple(document["numeric"]),
            tuple(document["categorical"]),
            document["target"],
            tuple(document["passthrough"]),
        )

    @property
    def result_columns(self) -> list[str]:
        """The human-readable output columns: passthrough, numeric, categorical (encoded or not), target."""
        return [
            *self.passthrough,
            *self.numeric,
            *self.categorical,
            *([self.target] if self.target else []),
        ]


def cast_ints_to_double(df: DataFrame, exempt: Sequence[str] = ()) -> DataFrame:
    """Cast all 32-bit integer columns not in ``exempt`` to double, preserving column order."""
    int_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegerType)
    ]
    return sql.replace_columns(
        df,
        {
            name: f"CAST({sql.quoted(name)} AS DOUBLE)"
            for name in int_cols
            if name not in exempt
        },
    )


def fill_missing_strings(
    df: DataFrame, columns: Sequence[str], fill_value: str = UNKNOWN
) -> DataFrame:
    """Replace null and empty strings in ``columns`` with ``fill_value``, preserving column order."""
    return sql.replace_columns(
        df, {name: sql.fill_missing_level(name, fill_value) for name in columns}
    )


def role_report(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Report each column's role, position within that role, and count of null, NaN or empty values."""
    missing_flags = sql.array(map(_is_missing, df.schema))
    missing_df = (
        df.selectExpr(f"{missing_flags} AS flags")
        .select(posexplode_outer("flags"))
        .filter("col")
    )
    missing_counts = dict(missing_df.groupBy("pos").count().collect())
    role_by_column = {name: ("numeric", i) for i, name in enumerate(roles.numeric)}
    role_by_column |= {
        name: ("categorical", i) for i, name in enumerate(roles.categorical)
    }
    role_by_column[roles.target] = ("target", None)
    return create_local_df(
        df.sparkSession,
        [
            (
                name,
                *role_by_column.get(name, ("ignored", None)),
                missing_counts.get(i, 0),
            )
            for i, name in enumerate(df.columns)
        ],
        "column_name string, column_role string, role_position int, missing_rows bigint",
    )


def _is_missing(field: StructField) -> str:
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"{sql.present_number(field.name)} IS NULL"
    if isinstance(field.dataType, StringType):
        return f"coalesce(octet_length({sql.quoted(field.name)}), 0) = 0"
    return f"{sql.quoted(field.name)} IS NULL"
