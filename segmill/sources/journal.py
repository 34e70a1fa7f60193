"""A commit log of sequentially numbered JSON files, where the latest entry is the current version."""

from bisect import bisect_left

from pyspark.sql import SparkSession

from segmill.sources.files import Folder, generate_folder_name


class Journal:
    """Single-writer commit log that atomically replaces a document and the data files it references.

    Data is written to a new subfolder first and becomes visible only once an entry references it.
    An interrupted writer therefore always leaves the previous entry and its data intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._length = self._count_entries()

    def latest(self) -> dict | None:
        """Return the latest entry as of opening or this instance's last append, or ``None`` if empty."""
        return (
            self.folder.read_json(_entry_name(self._length - 1))
            if self._length
            else None
        )

    def append(self, document: dict) -> None:
        """Commit ``document`` as the latest entry. Fails if another writer has appended since opening."""
        self.folder.create_json(_entry_name(self._length), document)
        self._length += 1

    @staticmethod
    def new_data_name() -> str:
        """Generate a unique subfolder name for the next entry's data files."""
        return generate_folder_name("data")

    def _count_entries(self) -> int:
        """Count entries by binary search to avoid a directory listing. Relies on contiguous numbering."""
        upper_bound = 1
        while self.folder.has(_entry_name(upper_bound - 1)):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda index: not self.folder.has(_entry_name(index)),
        )


def _entry_name(index: int) -> str:
    return f"entry-{index:010d}.json"
