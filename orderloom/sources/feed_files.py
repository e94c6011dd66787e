"""Feed files: UTF-8 CSV with a header in every file, all fields quoted and CRLF after each record.

Spark's CSV writer cannot produce this format: with CRLF as the line separator, it also converts
every line feed inside a value to CRLF. Records are therefore built with a column expression and
written as text. Spark's CSV reader reads them back unchanged.
"""

import posixpath
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.cluster.concurrency import run_in_parallel
from orderloom.cluster.locations import Location
from orderloom.layouts import Layout
from orderloom.profiles import StoreProfile
from orderloom.sources.manifests import (
    COMPLETE_MARKER,
    FeedFile,
    read_manifest,
    verify_integrity,
    read_binary_files,
    write_manifest,
)

RECORD_END = "\r\n"
# A quoted field. An escaped (doubled) quote matches as two adjacent quoted segments.
FIELD_PATTERN = '(?:"[^"]*+")++'
# Lower and upper bounds on the target size of the text that a task sorts and writes.
MIN_TASK_BYTES = 8 << 20
MAX_TASK_BYTES = 32 << 20
# Order lines sorted per task. Files stay within 64 MB unless a line takes over 2 KB in a feed.
LINES_PER_TASK = 1 << 15
# A file is read by a single task if it is within both limits: bytes and number of input splits.
WHOLE_FILE_BYTES = 64 << 20
WHOLE_FILE_BLOCKS = 4

_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_FIELDS_PATTERN = '(?:"[^"]*+",?)++'
_RECORD_PATTERN = f"{_FIELDS_PATTERN}({RECORD_END})"


class OrderedFeeds(dict):
    """Feeds by name, each derived row by row from lines materialized after ``in_item_order``."""


def in_item_order(lines: DataFrame, count: int) -> DataFrame:
    """Range-partition lines by ``order_item_id``, given their approximate ``count``."""
    num_partitions = _apply_min_partitions(
        count // LINES_PER_TASK + 1, lines.sparkSession
    )
    return lines.repartitionByRange(num_partitions, "order_item_id")


def format_header(layout: Layout) -> str:
    """Return the CSV header for a layout."""
    return ",".join('"' + field.header.replace('"', '""') + '"' for field in layout)


def format_record(layout: Layout) -> Column:
    """Format a feed row as a CSV record, without the line terminator."""
    fields = ", ".join(f"""replace(`{field.name}`, '"', '""')""" for field in layout)
    return F.expr(f"""concat('"', concat_ws('","', {fields}), '"')""")


def extract_partition_value(path: Column | str, name: str) -> Column:
    """Extract the value of the last ``name=value`` directory in a path."""
    return F.substring_index(F.substring_index(path, f"/{name}=", -1), "/", 1)


def decode_path(uri: str) -> Column:
    """Decode a percent-encoded path from Spark's file metadata."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def stage_feeds(
    feeds: Mapping[str, DataFrame],
    profile: StoreProfile,
    staging_dir: Location,
    partition_values: DataFrame | None = None,
) -> None:
    """Write each feed to ``feed=<name>`` under the new directory ``staging_dir``.

    Records are ordered by ``order_item_id``, then by ``slot`` where a feed has one, and file names
    sort in the same order. Each row of ``partition_values`` defines a partition directory, using
    columns that the feeds also have. Every feed and partition gets a file, even if header-only, and
    a manifest lists them all. The feeds are read more than once, so their input should be
    materialized. Without ``partition_values``, ``OrderedFeeds`` are written without a shuffle;
    in all other cases the formatted records are shuffled.
    """
    with staging_dir.temporary("raw") as temp_dir:
        if isinstance(feeds, OrderedFeeds) and partition_values is None:
            _write_in_place(feeds, profile, temp_dir / "tasks")
        else:
            _write_shuffled(feeds, profile, temp_dir / "tasks", partition_values)
        counts = Counter()
        files_by_name = {}
        root = (temp_dir / "tasks").uri
        for source_path, file in _enforce_file_size_limit(
            temp_dir / "tasks", temp_dir / "pieces", profile.max_file_bytes
        ):
            folder = posixpath.dirname(source_path).removeprefix(f"{root}/")
            files_by_name[f"{folder}/part-{counts[folder]:08d}.csv"] = file
            counts[folder] += 1
        _finalize_staged_files(staging_dir, files_by_name)


def stage_files(
    records: DataFrame, replacements: DataFrame, staging_dir: Location
) -> None:
    """Stage each record, headers included, in its ``file``, ordered by ``number``.

    A row in ``replacements`` overrides the record with the same file and number. Replacements are
    applied in the same shuffle that groups the records by file.
    """
    old = records.withColumn("new", F.lit(False))
    new = replacements.withColumn("new", F.lit(True))
    grouped = old.unionByName(new).repartition("file").groupBy("file", "number")
    merged_df = grouped.agg(F.max_by("record", "new").alias("record"))
    with staging_dir.temporary("raw") as temp_dir:
        sorted_df = merged_df.sortWithinPartitions("file", "number")
        _write_text(sorted_df.select("file", "record"), ["file"], temp_dir / "files")
        files = _collect_file_stats(read_binary_files([temp_dir / "files"]))
        _finalize_staged_files(
            staging_dir,
            {_parse_partition_values(file.path, 1)[0]: file for file in files},
        )


def publish_feeds(staging_dir: Location, target: Location) -> None:
    """Move staged feeds and their manifest to ``target``, unless already published there."""
    if not (target / COMPLETE_MARKER).exists():
        staging_dir.move_to(target)


def read_feed(root: Location, folders: Sequence[str], layout: Layout) -> DataFrame:
    """Verify subdirectories of ``root`` against their manifests and read them with ``parse_feed``.

    Directory names have the form ``column=value`` and become partition columns.
    """
    locations = [root / folder for folder in folders]
    verify_integrity(locations)
    return parse_feed(
        locations,
        layout,
        [segment.partition("=")[0] for segment in folders[0].split("/")],
    )


def parse_feed(
    folders: Sequence[Location], layout: Layout, partition_cols: Sequence[str]
) -> DataFrame:
    """Parse the CSV files in ``folders``, adding ``partition_cols`` from their paths.

    All fields are non-null strings. A wrong header or field count fails the read.
    """
    reader = folders[0].spark.read.schema(
        ", ".join(f"`{f.header}` string" for f in layout)
    )
    df = reader.csv(
        [folder.path for folder in folders],
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep=RECORD_END,
        escape='"',
        # Defaults to the NUL character, which would then be dropped from some values.
        charToEscapeQuoteEscaping='"',
    )
    with_partitions = df.select(
        "*",
        *[
            extract_partition_value("_metadata.file_path", name)
            for name in partition_cols
        ],
    )
    return with_partitions.toDF(
        *[field.name for field in layout], *partition_cols
    ).fillna("")


def read_records(delivery: Location) -> DataFrame:
    """Verify a delivery and read its raw data records as ``feed``, ``position`` and ``record``."""
    verify_integrity([delivery])
    totals, offsets = Counter(), []
    for file in read_manifest(delivery):
        feed = file.path.rpartition("/feed=")[2].partition("/")[0]
        offsets.append({"file": file.path, "feed": feed, "offset": totals[feed]})
        totals[feed] += file.records
    offsets_df = delivery.spark.createDataFrame(pa.Table.from_pylist(offsets))
    records = read_records_by_file(delivery.spark, [delivery.path]).where(
        F.col("number") > 0
    )
    position = (F.col("offset") + F.col("number")).alias("position")
    return records.join(F.broadcast(offsets_df), "file").select(
        "feed", position, "record"
    )


def read_records_by_file(
    spark: SparkSession, paths: Sequence[str], names: str = "*.csv"
) -> DataFrame:
    """Read each ``record`` under ``paths`` with its ``file`` and ``number`` (0 for the header).

    A CRLF ends a record only after an even number of quotes; any other is part of a value. Files
    within the size limit are parsed by one task, without a shuffle. Larger ones are read in splits.
    """
    options = {"pathGlobFilter": names, "recursiveFileLookup": True}
    limit = min(WHOLE_FILE_BYTES, WHOLE_FILE_BLOCKS * _get_split_bytes(spark))
    files = spark.read.load(list(paths), "binaryFile", **options)
    pattern = F.lit(f"({_FIELDS_PATTERN}){RECORD_END}")
    matches = F.regexp_extract_all(F.col("content").cast("string"), pattern)
    records = files.where(F.col("length") <= limit).select(
        F.col("path").alias("file"), F.posexplode(matches).alias("number", "record")
    )
    records = records.withColumn("number", F.col("number").cast("bigint"))
    if not files.where(F.col("length") > limit).count():
        return records
    text = spark.read.text(list(paths), lineSep=RECORD_END, **options)
    return records.unionByName(
        _parse_split_records(text.where(F.col("_metadata.file_size") > limit))
    )


def _get_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.match(r"(\d+)(.?)", setting).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def _parse_split_records(text: DataFrame) -> DataFrame:
    """Reassemble lines from files of any size into records, as ``read_records_by_file`` returns.

    Each block (input split) counts record terminators as if it started outside a quoted value.
    Per-block quote counts then identify the blocks that started inside one, where the parity flips.
    """
    lines = text.selectExpr(
        *("_metadata.file_path", "_metadata.file_block_start AS block", "value"),
        "monotonically_increasing_id() AS place",
        """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
    )
    block_window = Window.partitionBy("file_path", "block").orderBy("place")
    file_window = Window.partitionBy("file_path").orderBy("block")

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    def count_record_ends(even_count: Column, lines: Column) -> Column:
        return F.when(F.col("inside"), lines - even_count).otherwise(even_count)

    quotes = F.col("quotes")
    even_count = F.col("even")
    lines = lines.withColumn(
        "even", 1 - (sum_preceding(quotes, block_window) + quotes) % 2
    )
    blocks = (
        lines.groupBy("file_path", "block")
        .agg(
            F.sum(quotes).alias("quotes"),
            F.sum(even_count).alias("even"),
            F.count("*").alias("lines"),
        )
        .withColumn("inside", sum_preceding(quotes, file_window) % 2 == 1)
        .withColumn(
            "earlier",
            sum_preceding(count_record_ends(even_count, F.col("lines")), file_window),
        )
        .select(
            "file_path",
            "block",
            "inside",
            "earlier",
            decode_path("file_path").alias("file"),
        )
    )
    with_counts = lines.withColumns(
        {
            "even": sum_preceding(even_count, block_window),
            "lines": F.row_number().over(block_window) - 1,
        }
    )
    record_number = (
        F.col("earlier") + count_record_ends(even_count, F.col("lines"))
    ).alias("number")
    fragments = F.sort_array(F.collect_list(F.struct("block", "place", "value")))
    grouped = with_counts.join(blocks, ["file_path", "block"]).groupBy(
        "file", record_number
    )
    return grouped.agg(F.array_join(fragments["value"], RECORD_END).alias("record"))


def _write_in_place(
    feeds: OrderedFeeds, profile: StoreProfile, target: Location
) -> None:
    def write_feed(name: str, feed: DataFrame) -> None:
        layout = profile.layouts[name]
        header = F.lit(format_header(layout))
        if feed.isEmpty():
            text = target.spark.range(0, 1, numPartitions=1).select(header)
        else:
            sort_cols = [
                key for key in ("order_item_id", "slot") if key in feed.columns
            ]
            records = feed.select(*sort_cols, format_record(layout).alias("record"))
            value = F.concat_ws(
                RECORD_END, F.when(_is_first_row_in_partition(), header), "record"
            )
            text = records.sortWithinPartitions(*sort_cols).select(value)
        _write_text(text.toDF("value"), [], target / f"feed={name}")

    run_in_parallel(
        target.spark, *[partial(write_feed, *item) for item in feeds.items()]
    )


def _write_shuffled(
    feeds: Mapping[str, DataFrame],
    profile: StoreProfile,
    target: Location,
    partition_values: DataFrame | None,
) -> None:
    if partition_values is None:
        partition_values = target.spark.range(0, 1, numPartitions=1).select()
    partition_cols = ["feed", *partition_values.columns]
    layouts = profile.layouts
    sort_cols = [*partition_cols, "order_item_id", "slot"]
    records = [
        _build_feed_records(name, feed, layouts[name], partition_values)
        for name, feed in feeds.items()
    ]
    df = reduce(DataFrame.unionByName, records)
    num_partitions = _estimate_num_partitions(feeds, profile)
    sorted_df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )

    # Emit a header on each directory's placeholder row and on each task's first row.
    headers = F.create_map(
        *[
            F.lit(text)
            for name in feeds
            for text in (name, format_header(layouts[name]))
        ]
    )
    header = F.when(
        _is_first_row_in_partition() | F.col("record").isNull(), headers[F.col("feed")]
    )
    text = sorted_df.select(
        *partition_cols, F.concat_ws(RECORD_END, header, "record").alias("value")
    )
    _write_text(text, partition_cols, target)


def _is_first_row_in_partition() -> Column:
    first_row_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return F.monotonically_increasing_id() == first_row_id


def _build_feed_records(
    name: str, feed: DataFrame, layout: Layout, partition_values: DataFrame
) -> DataFrame:
    """Format a feed's records and add a null placeholder that sorts first in each directory."""
    slot = "slot" if "slot" in feed.columns else F.lit(0).alias("slot")
    record = format_record(layout).alias("record")
    records = feed.select(*partition_values.columns, "order_item_id", slot, record)
    return records.unionByName(partition_values, allowMissingColumns=True).withColumn(
        "feed", F.lit(name)
    )


def _estimate_num_partitions(
    feeds: Mapping[str, DataFrame], profile: StoreProfile
) -> int:
    """Estimate a partition count at which files rarely need splitting, even with uneven sizes.

    Spark would size partitions by compressed bytes, which are a fraction of the text size.
    """
    size_dfs = []
    for name, feed in feeds.items():
        fields = [f"`{field.name}`" for field in profile.layouts[name]]
        size_expr = (
            f"octet_length(concat_ws('', {', '.join(fields)})) + {3 * len(fields) + 1}"
        )
        size_dfs.append(feed.selectExpr(f"{size_expr} AS size"))
    df = reduce(DataFrame.union, size_dfs)
    total_bytes = df.agg(F.sum("size")).first()[0] or 0
    num_partitions = (
        total_bytes
        // min(max(profile.max_file_bytes // 3, MIN_TASK_BYTES), MAX_TASK_BYTES)
        + 1
    )
    return _apply_min_partitions(num_partitions, df.sparkSession)


def _apply_min_partitions(tasks: int, spark: SparkSession) -> int:
    """Use at least ``spark.sql.shuffle.partitions`` unless AQE partition coalescing is enabled."""
    conf = spark.conf
    if all(conf.get(name).lower() == "true" for name in _AQE_COALESCE_SETTINGS):
        return tasks
    return max(tasks, int(conf.get("spark.sql.shuffle.partitions")))


def _write_text(df: DataFrame, folders: Sequence[str], target: Location) -> None:
    writer = df.write.partitionBy(*folders).option("maxRecordsPerFile", 0)
    writer.text(target.path, compression="none", lineSep=RECORD_END)


def _enforce_file_size_limit(
    source_dir: Location, spare: Location, limit: int
) -> list[tuple[str, FeedFile]]:
    """Return ``(source path, file)`` pairs for the output of a sorted write, in record order.

    Files over ``limit`` bytes are replaced by smaller chunks, which are written to ``spare``.
    """
    files = read_binary_files([source_dir])
    within_limit = F.col("length") <= limit
    task_files = _collect_file_stats(
        files.where(within_limit), files.where(~within_limit)
    )
    task_files.sort(key=lambda file: int(posixpath.basename(file.path).split("-")[1]))
    chunks = _split_files(
        [file.path for file in task_files if file.size > limit], spare, limit
    )
    return [
        (file.path, chunk)
        for file in task_files
        for chunk in chunks.get(file.path, [file])
    ]


def _split_files(
    paths: Sequence[str], target: Location, limit: int
) -> dict[str, list[FeedFile]]:
    """Split files into chunks by cumulative byte offset.

    A chunk's capacity is ``limit`` minus the header. Up to half of it is reserved for the file's
    longest record, and the chunk takes the records that start within the remaining byte range. A
    record longer than the reserve gets its own chunk, so a chunk's last record always fits. Each
    file was written by one task, so one task can split it, and its records are shuffled once.
    """
    if not paths:
        return {}
    source_files = target.spark.createDataFrame(
        pa.table({"file": paths, "origin": range(len(paths))})
    )
    df = (
        read_records_by_file(target.spark, paths, "*")
        .join(F.broadcast(source_files), "file")
        .drop("file")
    )
    file_window = Window.partitionBy("origin").orderBy("number")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    size = F.octet_length("record") + len(RECORD_END)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizing_cols = {
        "header": F.first("record").over(running_window),
        "size": size,
        "reach": F.sum(size).over(running_window),
        "longest": F.max(size).over(full_window),
    }
    capacity = f"greatest({limit - len(RECORD_END)} - octet_length(header), 1)"
    reserve = f"least(longest, {capacity} DIV 2)"
    chunk_id = F.expr(
        f"(reach - size) DIV ({capacity} - {reserve}) * 2 + int(size > {reserve})"
    )
    body_df = (
        df.withColumns(sizing_cols).where("number > 0").withColumn("piece", chunk_id)
    )
    header = F.when(
        ~F.col("piece").eqNullSafe(F.lag("piece").over(file_window)), F.col("header")
    )
    text = F.concat_ws(RECORD_END, header, "record").alias("value")
    sort_cols = ["origin", "piece", "number"]
    sorted_df = body_df.select(*sort_cols, text).sortWithinPartitions(*sort_cols)
    _write_text(sorted_df.drop("number"), ["origin", "piece"], target)
    files = _collect_file_stats(read_binary_files([target]))
    chunks = {path: [] for path in paths}
    for source_index, _, file in sorted(
        (*map(int, _parse_partition_values(f.path, 2)), f) for f in files
    ):
        chunks[paths[source_index]].append(file)
    return chunks


def _collect_file_stats(files: DataFrame, *size_only_dfs: DataFrame) -> list[FeedFile]:
    """Compute file stats on the executors. Files in ``size_only_dfs`` are sized but not read."""
    text = F.col("content").cast("string")
    header_bytes = F.octet_length(F.substring_index(text, RECORD_END, 1)) + len(
        RECORD_END
    )
    stats_df = files.select(
        *("path", "length"),
        (F.size(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN))) - 1).alias(
            "records"
        ),
        (F.col("length") - header_bytes).alias("record_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    for df in size_only_dfs:
        stats_df = stats_df.unionByName(
            df.select("path", "length"), allowMissingColumns=True
        )
    return [FeedFile(*row) for row in stats_df.collect()]


def _parse_partition_values(path: str, count: int) -> list[str]:
    """Return the values of the last ``count`` partition directories in a file path."""
    return [
        unquote(folder.partition("=")[2]) for folder in path.split("/")[-count - 1 : -1]
    ]


def _finalize_staged_files(
    staging_dir: Location, files_by_name: Mapping[str, FeedFile]
) -> None:
    """Rename the files, since Spark names all text output ``.txt``, and write the manifest."""
    moves = [
        partial(Location(staging_dir.spark, f.path).move_to, staging_dir / n)
        for n, f in files_by_name.items()
    ]
    run_in_parallel(staging_dir.spark, *moves)
    write_manifest(
        staging_dir, [file._replace(path=name) for name, file in files_by_name.items()]
    )
