"""Stage receipts, which mark an output as complete and record the input and settings that produced it."""

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from segmill.sources.files import COMMIT_MARKER, Folder

log = logging.getLogger(__name__)

# Spark readers ignore files whose names start with an underscore.
RECEIPT_FILE = "_receipt.json"


class UnfinishedError(FileNotFoundError):
    """Raised when a folder is missing or the stage that writes it has not finished."""


@dataclass(frozen=True)
class StageReport:
    """Whether a stage ran or reused up-to-date output, and the metadata it recorded."""

    ran: bool
    facts: dict


def run_stage(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    settings: dict,
    write: Callable[[], dict],
    reuse: bool,
) -> StageReport:
    """Call ``write`` to overwrite the output folder, then add a receipt to the folder once it succeeds.

    With ``reuse``, the stage is skipped if its output is complete and its input and settings are unchanged.
    An input that no longer exists counts as unchanged, so uploads can be archived once ingested.
    """
    source = Folder(spark, source_path)
    output = Folder(spark, output_path)
    require_disjoint_paths(spark, source_path, output_path)
    config = {
        "source": source.qualified(),
        "settings": json.dumps(settings, sort_keys=True, default=repr),
    }
    version = _fingerprint_source(spark, source)
    previous_receipt = read_receipt(output) if reuse else None
    if (
        previous_receipt
        and previous_receipt["recipe"] == config
        and version in (None, previous_receipt["source_version"])
    ):
        log.info("%s is complete and current", output_path)
        return StageReport(False, previous_receipt["facts"])
    start_time = time.monotonic()
    metadata = write()
    receipt = {
        "recipe": config,
        "source_version": version,
        "has_marker": output.has(COMMIT_MARKER),
        "facts": metadata,
    }
    output.create_json(RECEIPT_FILE, receipt | {"run_id": uuid.uuid4().hex})
    log.info("wrote %s in %.1f s", output_path, time.monotonic() - start_time)
    return StageReport(True, metadata)


def read_receipt(folder: Folder) -> dict | None:
    """Return a folder's receipt, or None if incomplete. Deleting Spark's commit marker forces a rerun."""
    receipt = folder.read_json(RECEIPT_FILE) if folder.has(RECEIPT_FILE) else None
    return (
        receipt
        if receipt and receipt["has_marker"] == folder.has(COMMIT_MARKER)
        else None
    )


def require_receipt(spark: SparkSession, path: str) -> dict:
    """Return a stage's receipt, raising :class:`UnfinishedError` if its output is incomplete."""
    receipt = read_receipt(Folder(spark, path))
    if receipt is None:
        raise UnfinishedError(
            f"{path} holds no finished output; run the stage that writes it"
        )
    return receipt


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths are equal or nested, since overwriting one would destroy the other."""
    folders = sorted(
        Folder(spark, path).qualified().rstrip("/") + "/" for path in paths
    )
    for outer, inner in zip(folders, folders[1:]):
        if inner.startswith(outer):
            raise ValueError(f"the folders {outer} and {inner} overlap")


def _fingerprint_source(spark: SparkSession, source: Folder) -> str | None:
    """Return the input's version: the upstream run ID, or a hash of every file's path, size and modification time."""
    if receipt := read_receipt(source):
        return receipt["run_id"]
    try:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(source.path)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count} files, {digest}" if count else None
