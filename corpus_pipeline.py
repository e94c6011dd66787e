"""Corpus pipeline that filters, deduplicates, decontaminates, mixes and shards raw documents.

Each stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.
Every stage processes long texts without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.cluster.scratch import stage, workspace
from orderloom.llm.corpus import read_table
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.jaccard import drop_near_duplicates
from orderloom.llm.jobs import NUM_SHARDS, train_quality_model
from orderloom.llm.mixing import MixTarget, sample_documents
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.sharding import assign_shards

# Balance the mix by downsampling large sources, so that it does not reintroduce duplicates.
MIX = MixTarget(budget=None, entropy=0.98, max_epochs=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labelled documents.

    Null text is treated as empty. Rows are scored independently on their text, including
    duplicates and rows with a null id. If there are no labelled documents, all rows are kept.
    """
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (0.8 Jaccard on five-word shingles).

    Texts with no words are kept. Rows with a null id are dropped, and ids are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Texts with no words are kept. Rows with a null id are dropped, and ids are deduplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger sources to reach the target entropy, unless the mix already meets it.

    Small sources are kept in full, negligible ones do not cause others to be downsampled, and at
    least half of the words are retained. Null counts as a source. Texts with no words and rows
    with a null id are never sampled, and ids are deduplicated.
    """
    return sample_documents(docs, MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, overwriting those columns if present.

    No rows are dropped. Rows with the same id, including null, share a shard in distinct slots.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    *upstream_steps, final_step = (step for _, step in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for step in upstream_steps:
            docs = scratch.stage(step(spark, docs, sf_dir))
        return stage(final_step(spark, docs, sf_dir))
