"""The feature table manifest, stored in the metadata of the vector column.

Parquet stores the metadata in the same files as the data, so a table's column lists cannot
be separated from it or overwritten by those of another table.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from segmill.operators.roles import ColumnRoles

_MANIFEST_KEY = "segmill.manifest"


@dataclass(frozen=True)
class Manifest:
    """A feature vector's column name, width, number of leading one-hot slots, and source columns."""

    vector: str
    width: int
    level_slots: int
    roles: ColumnRoles

    @classmethod
    def of(cls, features: DataFrame) -> "Manifest":
        """Read the manifest of the most recently added vector column in ``features``."""
        for field in reversed(features.schema.fields):
            if _MANIFEST_KEY in field.metadata:
                document = json.loads(field.metadata[_MANIFEST_KEY])
                roles = ColumnRoles.from_document(document["roles"])
                return cls(
                    field.name, document["width"], document["level_slots"], roles
                )
        raise ValueError(
            "not a feature table: no column carries the lists of feature columns"
        )

    def metadata(self, slot_names: Iterable[tuple[int, str]] = ()) -> dict:
        """Build the column metadata, storing the width and any slot names as MLlib attributes."""
        ml_attr = {"num_attrs": self.width}
        for slot, name in slot_names:
            attr_type = "binary" if slot < self.level_slots else "numeric"
            ml_attr.setdefault("attrs", {}).setdefault(attr_type, []).append(
                {"idx": slot, "name": name}
            )
        return {_MANIFEST_KEY: json.dumps(asdict(self)), "ml_attr": ml_attr}
