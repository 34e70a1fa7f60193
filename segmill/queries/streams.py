"""Streaming queries that replay stored rows in arrival order, restarting the stream for each batch."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmill.plans.statistics import FeatureStatistics
from segmill.queries.common import SETTINGS, load_contacts_and_personas
from segmill.queries.uploads import MARKETING_FIELDS
from segmill.runtime import create_local_df
from segmill.sources import uploads
from segmill.sources.saved import load_segmenter, save_segmenter
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import load_table, read_table
from segmill.streaming.drifting_centres import StreamingCentres
from segmill.streaming.ingest import start_csv_ingest, start_statistics
from segmill.streaming.replay import split_by_arrival_time, replay
from segmill.streaming.scoring import CurrentSegments, DailySegmentCounts, start_scoring


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the marketing files as they arrive in a watched folder and return the final staged table."""
    lines = uploads.filter_by_dataset(
        load_table(spark, sf_dir, "csv_lines"), "marketing"
    )
    input_path = create_scratch_folder(spark, "inbox")
    staged_path = create_scratch_folder(spark, "staged")
    header = uploads.first_header(lines)
    schema = StructType.fromDDL(MARKETING_FIELDS)
    for batch_df in split_by_arrival_time(lines, "arrived_at"):
        uploads.append_csv_files(batch_df, input_path, header)
        start_csv_ingest(spark, input_path, schema, staged_path).awaitTermination()
    return read_table(spark, staged_path)


def stream_feature_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update feature statistics incrementally from the contact stream and return the resulting slot layout."""
    path = create_scratch_folder(spark, "statistics")
    settings = SETTINGS["campaign_contacts"]
    contacts = load_table(spark, sf_dir, "campaign_contacts")
    replay(
        contacts, "received_at", partial(start_statistics, path=path, settings=settings)
    )
    return FeatureStatistics(spark, path, settings).coding().layout(spark)


def stream_assign_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each new contact to its nearest persona on arrival and return the result table."""
    model_path = _save_persona_model(spark, sf_dir)
    result_path = create_scratch_folder(spark, "result")
    start_query = partial(
        start_scoring,
        model_path=model_path,
        result_path=result_path,
        keep=["contact_id"],
    )
    replay(load_table(spark, sf_dir, "new_contacts"), "received_at", start_query)
    return read_table(spark, result_path)


def stream_daily_segment_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the new contact count and mean squared distance per day and segment, handling late and duplicate rows."""
    daily_counts = DailySegmentCounts(
        create_scratch_folder(spark, "daily"), "contact_id", "contacted_at"
    )
    start_query = partial(
        daily_counts.start, model_path=_save_persona_model(spark, sf_dir)
    )
    replay(load_table(spark, sf_dir, "new_contacts"), "received_at", start_query)
    return daily_counts.read(spark).withColumnsRenamed(
        {"day": "contact_day", "row_count": "contact_count"}
    )


def stream_current_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each prospect's latest new contact and its segment, handling out-of-order arrivals."""
    current_segments = CurrentSegments(
        create_scratch_folder(spark, "current"),
        "prospect_id",
        "contact_id",
        "contacted_at",
    )
    start_query = partial(
        current_segments.start, model_path=_save_persona_model(spark, sf_dir)
    )
    replay(load_table(spark, sf_dir, "new_contacts"), "received_at", start_query)
    return current_segments.read(spark).drop("contacted_at")


def stream_kmeans_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the centres with old, then new contacts, and return initial and final values per segment and slot.

    ``weight`` is a centre's decayed row count; each batch halves the weight of all earlier rows.
    """
    centres = StreamingCentres(
        create_scratch_folder(spark, "centres"), _save_persona_model(spark, sf_dir)
    )
    centres.prime(load_table(spark, sf_dir, "campaign_contacts"))
    replay(load_table(spark, sf_dir, "new_contacts"), "received_at", centres.start)
    personas = load_segmenter(spark, centres.model_path)
    state = centres.read(spark)
    rows = [
        (
            personas.centres.ids[i],
            slot,
            personas.centres.points[i, slot],
            value,
            state.weights[i],
        )
        for (i, slot), value in np.ndenumerate(state.segmenter.centres.points)
    ]
    centres_df = create_local_df(
        spark,
        rows,
        "segment_id bigint, slot int, persona double, centre double, weight double",
    )
    labelled_df = centres_df.join(personas.coding.layout(spark), "slot")
    return labelled_df.select(
        "segment_id", "slot", "column_name", "level_text", "persona", "centre", "weight"
    )


def _save_persona_model(spark: SparkSession, sf_dir: str) -> str:
    path = create_scratch_folder(spark, "model")
    save_segmenter(spark, load_contacts_and_personas(spark, sf_dir)[1], path)
    return path
