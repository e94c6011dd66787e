"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.llm import chat, decontamination, jaccard, mixing, quality, sharding
from orderloom.llm.corpus import read_table
from orderloom.llm.embeddings import embedding_components
from orderloom.llm.extraction import extract_text
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.passages import remove_repeated_passages
from orderloom.llm.periodic import summarize_runs, with_periodic_runs
from orderloom.llm.prefix_trie import build_prefix_trie, summarize_trie
from orderloom.llm.repeats import remove_repeats

NUM_SHARDS = 8
# One fold is held out to evaluate the quality model.
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> quality.QualityModel:
    """Train the quality model on the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, source, "labels")
    return quality.fit_quality_model(docs, labels.where(~is_held_out()))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Sample sources evenly up to the corpus token count, with at most four epochs per source."""
    return mixing.mix_sources(read_table(spark, source, "documents"))


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word passages that have a near duplicate in an earlier document."""
    return remove_repeated_passages(read_table(spark, source, "documents"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and flag those held out from training."""
    docs = read_table(spark, source, "documents")
    scored = quality.with_quality(docs, train_quality_model(spark, docs, source))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def jaccard_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    docs = read_table(spark, source, "documents")
    return jaccard.jaccard_components(docs, jaccard.Similarity(width=4, percent=85))


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Render completed conversation turns as training text with loss spans."""
    turns = read_table(spark, source, "conversations")
    return chat.format_conversations(chat.turns_to_events(turns))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    docs, items = (
        read_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, items)


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of 0.98 or more."""
    return embedding_components(read_table(spark, source, "embeddings"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title and the visible text of every page."""
    return extract_text(read_table(spark, source, "pages"))


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 100-byte substrings and summarize the result for each document."""
    return remove_repeats(read_table(spark, source, "documents")).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Drop long lines shared by five documents and summarize the result for each document."""
    deduped = drop_repeated_lines(read_table(spark, source, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def periodic_runs(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document's runs of a word sequence repeated four or more times."""
    return summarize_runs(with_periodic_runs(read_table(spark, source, "documents")))


def shared_prefixes(spark: SparkSession, source: str) -> DataFrame:
    """List conversation prefixes and the number of tokens that caching each would save."""
    return summarize_trie(build_prefix_trie(read_table(spark, source, "conversations")))


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to one of eight shards and report its shard after scaling to nine.

    ``size`` is the text's byte length plus one separator. ``law`` records that assignment depends
    only on the key. Rows with the same id, including null, go to the same shard and are
    distributed across its slots by text.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    metadata = read_table(spark, source, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        stage(metadata), NUM_SHARDS, tie_break=("text_crc32", "size")
    )
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )
