"""Reader for the malformed CSV feed files of the legacy row-by-row exporter.

These files quote every field but do not escape embedded quotes, end with an extra line feed, and
have an extra empty field in some merchant records. Records are split on a quote followed by CRLF,
and fields on quote-comma-quote. A value containing either delimiter corrupts its record, which
then has the wrong field count and is quarantined.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import materialize
from orderloom.functions.text import null_if_empty
from orderloom.operators.joins import splittable_join
from orderloom.profiles import MERCHANT, StoreProfile
from orderloom.sources.feed_files import RECORD_END, format_header
from orderloom.sources.versioned import publish_table

QUOTE = '"'
FIELD_END = '","'
FILE_END = "\n"


def import_legacy_feeds(
    folder: Location, profile: StoreProfile, output: Location
) -> DataFrame:
    """Publish a table per feed and a ``quarantine`` table under ``output``; return all records."""
    records = materialize(read_legacy_records(folder, profile))
    lineage_cols = ("file", "position")
    tables = {
        "quarantine": records.where(~F.col("accepted")).select(
            *lineage_cols, "reason", "text"
        )
    }
    for feed, layout in profile.layouts.items():
        field_cols = [
            F.col("fields")[index].alias(field.name)
            for index, field in enumerate(layout)
        ]
        accepted_df = records.where(F.col("accepted") & (F.col("feed") == feed))
        tables[feed] = accepted_df.select(*lineage_cols, *field_cols)
    writes = [partial(publish_table, df, output / name) for name, df in tables.items()]
    run_in_parallel(folder.spark, *writes)
    return records


def read_legacy_records(folder: Location, profile: StoreProfile) -> DataFrame:
    """Read and validate the data records of all files under ``folder``, recursively.

    Each row has ``file``, ``feed``, a 1-based ``position`` and the raw ``text``, and is either
    ``accepted`` with its ``fields`` or rejected with a ``reason``. A file's feed comes from a
    ``feed=<name>`` directory in its path, or else from its header. If the header does not match
    the feed, the whole file is rejected and its first record is also returned, at position 0.
    """

    def to_map_literal(mapping: dict) -> Column:
        return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))

    feed_by_header = {
        format_header(layout): feed for feed, layout in profile.layouts.items()
    }
    path_feed = null_if_empty(F.regexp_extract("file", r".*/feed=([^/]+)/", 1))
    num_fields = to_map_literal(
        {feed: len(layout) for feed, layout in profile.layouts.items()}
    )[F.col("feed")]
    records = _read_numbered_records(
        folder, to_map_literal(feed_by_header)
    ).withColumns(
        {
            "feed": F.coalesce(path_feed, "header_of"),
            "fields": F.split(F.substr("value", F.lit(2)), FIELD_END),
        }
    )
    has_extra_field = (F.size("fields") == num_fields + 1) & (
        F.element_at("fields", -1) == ""
    )
    has_valid_header = F.coalesce(F.col("feed") == F.col("header_of"), F.lit(False))
    reason = (
        F.when(~has_valid_header, "wrong_header")
        .when(F.col("is_cut_off"), "cut_off")
        .when(~F.col("value").startswith(QUOTE), "no_opening_quote")
        .when(
            (F.size("fields") != num_fields)
            & ~(has_extra_field & (F.col("feed") == MERCHANT)),
            "fields",
        )
    )
    validated_df = records.where(
        (F.col("position") > 0) | ~has_valid_header
    ).withColumn("reason", reason)
    return validated_df.select(
        *("file", "feed", "position", F.isnull("reason").alias("accepted"), "reason"),
        F.when(F.isnull("reason"), F.slice("fields", 1, num_fields)).alias("fields"),
        F.concat("value", F.when(F.col("is_cut_off"), "").otherwise(QUOTE)).alias(
            "text"
        ),
    )


def _read_numbered_records(folder: Location, feed_by_header: Column) -> DataFrame:
    """Read each record's ``value``, without terminator, and its 0-based ``position`` in its file.

    Large files are read in blocks. Records are numbered within each block, then offset by the
    record count of the preceding blocks.
    """
    terminator = QUOTE + RECORD_END
    raw_df = folder.spark.read.text(
        folder.path, lineSep=terminator, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        *("_metadata.file_size", "value"),
    )
    raw_df = materialize(raw_df)
    header_feed = feed_by_header[F.concat("value", F.lit(QUOTE))]
    blocks = raw_df.groupBy("file", "block", "file_size").agg(
        F.count("*").alias("records"),
        F.sum(F.octet_length("value") + len(terminator)).alias("bytes"),
        F.min(F.struct("number", header_feed.alias("header_of"))).alias("first"),
    )
    running_window = Window.partitionBy("file").orderBy("block")
    running_count = F.sum("records").over(running_window)
    # The byte total can only exceed the file size if the last record has no terminator.
    is_truncated = F.sum("bytes").over(running_window) > F.col("file_size")
    block_offsets = blocks.select(
        *(
            "file",
            "block",
            F.first("first.header_of").over(running_window).alias("header_of"),
        ),
        (running_count - F.col("records") - F.col("first.number")).alias("shift"),
        F.when(is_truncated, running_count - 1).alias("cut_off_at"),
    )
    position = F.col("number") + F.col("shift")
    numbered_df = splittable_join(raw_df, block_offsets, ["file", "block"]).withColumns(
        {"position": position, "is_cut_off": position.eqNullSafe(F.col("cut_off_at"))}
    )
    return numbered_df.where(~(F.col("is_cut_off") & (F.col("value") == FILE_END)))
