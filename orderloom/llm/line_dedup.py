"""Incremental line-level deduplication, backed by an LSM-style index of line hashes.

Each sorted run stores line hashes with their document frequencies. All runs are bucketed
identically and sorted within buckets, so Spark merges them bucket by bucket without a shuffle.

Each batch writes a new run and anti-joins it against the existing runs to find unseen hashes. An
unseen line is kept in the batch's largest ``doc_id`` that contains it. All other occurrences are
duplicates, and are dropped once the line's document frequency reaches the threshold.

New runs accumulate in level 0. Each higher level is a single run with capacity for ``FANOUT`` times
as many batches as the level below, and a full level is compacted into the next. The number of runs
a batch is joined against is therefore logarithmic in the number of preceding batches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.buckets import BucketSpec, default_bucket_count
from orderloom.cluster.locations import Location
from orderloom.cluster.scratch import stage, workspace
from orderloom.llm.arrays import chunk_slices, iter_chunks
from orderloom.llm.corpus import deduplicate_by_id
from orderloom.operators.joins import IdFilter, id_salt, salted_join
from orderloom.sources.journal import Journal

FANOUT = 4
# Default number of batches used to index a full corpus.
NUM_BATCHES = 5
# For 10**13 distinct lines, the probability of any hash collision is below 1 in 10**12.
HASH_BYTES = 16

_RUN_SCHEMA = "hash binary, documents bigint, keeper bigint"
_OCCURRENCE_SCHEMA = "doc_id bigint, hash binary, lines array<int>"


@dataclass(frozen=True)
class LineRule:
    """Thresholds that determine which lines are deduplicated.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line is
    deduplicated if it has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents.
    """

    min_chars: int = 40
    min_documents: int = 5


@dataclass(frozen=True)
class IndexRun:
    """Metadata for a sorted run: its directory name, level and number of batches covered."""

    name: str
    level: int
    batches: int


def drop_repeated_lines(
    docs: DataFrame, rule: LineRule = LineRule(), batches: int = NUM_BATCHES
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns one row per ``doc_id`` with the remaining ``text``, the original ``n_lines`` and
    ``n_dropped``. Texts are split on line feeds. A line that matches ``rule`` is kept only in the
    largest ``doc_id`` containing it, with all its occurrences there, regardless of ``batches``.

    Null or empty text counts as one empty line, and very long texts are read in full. Rows with a
    null id are dropped, duplicate ids resolve to the greatest text, and other columns are ignored.
    Empty input returns no rows.
    """
    texts = _prepare_texts(docs)
    with workspace(docs.sparkSession) as scratch:
        index = LineIndex(scratch.folder / "index", rule)
        occurrences = scratch.stage(_find_line_occurrences(texts, rule))
        for batch_number, batch in enumerate(
            _split_by_descending_id(occurrences, batches)
        ):
            index.add_occurrences(batch, str(batch_number))
        return _remove_lines(texts, stage(index.dropped_lines()))


@dataclass(frozen=True)
class LineIndex:
    """Line hash index for a corpus ingested in batches, persisted in ``folder`` across jobs.

    A line is kept in the largest ``doc_id`` of the first batch that contains it. Ids must not
    repeat across batches. Edge cases are handled as in ``drop_repeated_lines``. The bucket count is
    fixed to the session's shuffle partition count when the first batch is added.
    """

    folder: Location
    rule: LineRule = LineRule()

    def add(self, docs: DataFrame, label: str) -> DataFrame:
        """Index a batch and return it with lines deduplicated against all batches so far.

        The batch takes effect only once fully committed, and indexing is idempotent per ``label``.
        """
        texts = _prepare_texts(docs)
        if self._journal.find(label) is None:
            with workspace(docs.sparkSession) as scratch:
                self.add_occurrences(
                    scratch.stage(_find_line_occurrences(texts, self.rule)), label
                )
        return _remove_lines(texts, stage(self.dropped_lines(label)))

    def add_occurrences(self, occurrences: DataFrame, label: str) -> None:
        """Index a materialized batch of ``doc_id``, ``hash`` and ``lines`` (line numbers) rows."""
        batch_number = len(self._journal)
        existing_runs = self.runs()
        bucket_spec = self._buckets()
        new_run = IndexRun(self.folder.fresh("run").name, 0, 1)
        duplicates_dir = self.folder.fresh("repeats")
        hash_counts = _merged([occurrences.select("hash", F.lit(1), "doc_id")])
        new_hashes = bucket_spec.write(hash_counts, self.folder / new_run.name)
        for run in existing_runs:
            new_hashes = new_hashes.join(
                self._rows(run).hint("merge"), "hash", "left_anti"
            )
        canonical = new_hashes.select("hash", F.col("keeper").alias("doc_id"))
        occurrences.join(canonical, ["doc_id", "hash"], "left_anti").write.parquet(
            duplicates_dir.path
        )
        runs = [asdict(run) for run in self._compacted([*existing_runs, new_run])]
        entry = {
            "buckets": bucket_spec.count,
            "runs": runs,
            "repeats": duplicates_dir.name,
        }
        self._journal.append(batch_number, label, entry)

    def runs(self) -> list[IndexRun]:
        """Return the active runs, which together cover all committed batches."""
        return (
            [IndexRun(**run) for run in self._journal[-1]["runs"]]
            if self._journal
            else []
        )

    def dropped_lines(self, label: str | None = None) -> DataFrame:
        """Return the ``dropped`` line numbers per ``doc_id`` for one batch, or all by default."""
        journal = self._journal
        batches = journal if label is None else [journal[journal.find(label)]]
        paths = [(self.folder / batch["repeats"]).path for batch in batches]
        duplicates = self.folder.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(*paths)
        if runs := [self._rows(run) for run in self.runs()]:
            frequent = _merged(runs).where(
                F.col("documents") >= self.rule.min_documents
            )
            duplicates = salted_join(
                duplicates, frequent.select("hash"), ["hash"], id_salt("doc_id")
            )
        return duplicates.groupBy("doc_id").agg(
            F.flatten(F.collect_list("lines")).alias("dropped")
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "batches")

    def _buckets(self) -> BucketSpec:
        journal = self._journal
        n_buckets = (
            journal[0]["buckets"]
            if journal
            else default_bucket_count(self.folder.spark)
        )
        return BucketSpec("hash", n_buckets)

    def _rows(self, run: IndexRun) -> DataFrame:
        return self._buckets().read(self.folder / run.name, _RUN_SCHEMA)

    def _compacted(self, runs: list[IndexRun]) -> list[IndexRun]:
        """Compact all full levels, in one pass, into the first higher level with capacity."""
        level = 0
        while sum(run.batches for run in runs if run.level <= level) >= FANOUT ** (
            level + 1
        ):
            level += 1
        if not level:
            return runs
        input_runs = [run for run in runs if run.level <= level]
        merged_run = IndexRun(
            self.folder.fresh("run").name, level, sum(run.batches for run in input_runs)
        )
        self._buckets().write(
            _merged([*map(self._rows, input_runs)]), self.folder / merged_run.name
        )
        return [*(run for run in runs if run.level > level), merged_run]


def _merged(runs: Sequence[DataFrame]) -> DataFrame:
    combined = reduce(DataFrame.union, runs).toDF("hash", "documents", "keeper")
    return combined.groupBy("hash").agg(
        F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )


def _split_by_descending_id(occurrences: DataFrame, batches: int) -> list[DataFrame]:
    """Split into roughly equal batches, ordered so a line's largest ``doc_id`` is indexed first."""
    quantiles = [i / batches for i in range(batches)]
    split_points = (
        occurrences.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    )
    bounds = sorted({-(2**63), *split_points[1:], 2**63}, reverse=True)
    return [
        occurrences.where(F.col("doc_id").between(lo, hi - 1))
        for hi, lo in pairwise(bounds)
    ]


def _find_line_occurrences(texts: DataFrame, rule: LineRule) -> DataFrame:
    return texts.mapInArrow(
        partial(_hash_lines, min_chars=rule.min_chars), _OCCURRENCE_SCHEMA
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {"doc_id": pa.int64(), "hash": pa.binary(), "lines": pa.list_(pa.int32())}
    )
    for chunk in iter_chunks(batches):
        occurrences = defaultdict(list)
        for doc_id, text in zip(*chunk.to_pydict().values(), strict=True):
            for line_number, line in enumerate(text.lower().split(b"\n")):
                normalized = line.strip()
                if (
                    len(normalized) >= min_chars
                    and len(normalized.decode(errors="replace")) >= min_chars
                ):
                    occurrences[
                        doc_id, blake2b(normalized, digest_size=HASH_BYTES).digest()
                    ].append(line_number)
        rows = pa.array(
            [(*key, line_numbers) for key, line_numbers in occurrences.items()],
            row_type,
        )
        yield pa.RecordBatch.from_struct_array(rows)


def _remove_lines(texts: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    """Remove the given lines from each text, shuffling only the affected documents.

    Line number arrays are never broadcast, as their on-disk size is a poor estimate of their length.
    """
    result_type = pa.struct(
        {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
    )

    def filter_lines(
        text: bytes, line_numbers: list[int] | None
    ) -> tuple[bytes, int, int]:
        lines = text.split(b"\n")
        to_drop = set(line_numbers or ())
        remaining = (
            line for line_number, line in enumerate(lines) if line_number not in to_drop
        )
        return b"\n".join(remaining), len(lines), len(to_drop)

    @F.arrow_udf("struct<text: binary, n_lines: bigint, n_dropped: bigint>")
    def filter_lines_udf(text: pa.Array, line_numbers: pa.Array) -> pa.Array:
        chunks = (
            map(
                filter_lines,
                text[row_slice].to_pylist(),
                line_numbers[row_slice].to_pylist(),
            )
            for row_slice in chunk_slices(text)
        )
        return pa.concat_arrays([pa.array(chunk, result_type) for chunk in chunks])

    affected_ids = IdFilter.of(dropped_lines, "doc_id")
    affected_texts = texts.where(affected_ids.may_hold("doc_id")).join(
        dropped_lines.hint("merge"), "doc_id"
    )
    joined = affected_texts.unionByName(
        affected_ids.rows_without(texts, "doc_id"), allowMissingColumns=True
    )
    result = joined.select(
        "doc_id", filter_lines_udf("text", "dropped").alias("result")
    )
    return result.select("doc_id", "result.*").withColumn(
        "text", F.col("text").cast("string")
    )
