"""Helpers for building SQL expression strings.

Expressions generated per column or per cluster are built as strings: a string reaches the JVM in
one Py4J call, whereas the equivalent tree of ``Column`` objects takes several calls per node.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_MAX_CODEGEN_TERMS = 16
_CODEGEN_FALLBACK_NAN = "aggregate(array(0), DOUBLE('NaN'), (kept, unused) -> kept)"


def quoted(name: str) -> str:
    """Quote a column name with backticks, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quoted(name))


def double(value: float) -> str:
    """Format a finite value as a SQL double literal without loss of precision."""
    return f"({float(value)!r}D)"


def string(value: str) -> str:
    """Build a hex-encoded string literal, so data values are never parsed as SQL."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def computed_array(items: Sequence[str], terms_per_item: int = 1) -> str:
    """Build an array of non-null doubles, each computed from about ``terms_per_item`` terms.

    Whole-stage codegen puts all terms in one method, and the JVM JIT-compiles long methods late or
    never. Beyond a few terms, a no-op lambda excludes the projection from whole-stage codegen.
    Spark then compiles it separately into short methods, which runs about twice as fast.
    """
    if len(items) * terms_per_item > _MAX_CODEGEN_TERMS:
        items = [f"nanvl({items[0]}, {_CODEGEN_FALLBACK_NAN})", *items[1:]]
    return array(items) if items else "array_repeat(0D, 0)"


def present_number(name: str) -> str:
    """Cast a column to double, converting NaN to null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def fill_missing_level(name: str, fill_value: str) -> str:
    """Replace nulls and empty strings in a string column with ``fill_value``."""
    return f"IF(octet_length({quoted(name)}) > 0, {quoted(name)}, {string(fill_value)})"


def name_at(names: Iterable[str], index_expr: str) -> str:
    """Look up a name in ``names`` by a zero-based index expression."""
    return f"CAST(get({array(map(string, names))}, {index_expr}) AS STRING)"


def replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace columns with expressions in a single projection, so the plan is analysed only once."""
    if not replacements:
        return df
    aliased = {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in replacements.items()
    }
    return df.selectExpr(*(aliased.get(name, quoted(name)) for name in df.columns))


def make_unique_names(
    base_names: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Append underscores to each base name until it is unique among existing and new names, ignoring case."""
    used = {name.lower() for name in existing_names}
    names = []
    for name in base_names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names


def make_unique_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a name that does not collide with any of ``existing_names``."""
    return make_unique_names([base_name], existing_names)[0]
