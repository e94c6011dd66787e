"""Document id handling and exact deduplication shared by the document comparison operators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cluster.scratch import Workspace
from orderloom.functions.text import quoted
from orderloom.operators.joins import IdFilter, id_salt, salted_join
from orderloom.sources.store import get_table_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``."""
    return spark.read.parquet(get_table_path(folder, table))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose content sorts last.

    Only the ids are shuffled unless duplicates are found.
    """
    valid_df = df.where(F.col(id_column).isNotNull())
    if (
        valid_df.groupBy(id_column)
        .agg(F.count("*").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return valid_df
    row_struct = F.struct(*map(quoted, df.columns))
    sort_key = F.struct(content_column, F.to_json(row_struct))
    return (
        valid_df.groupBy(id_column)
        .agg(F.max_by(row_struct, sort_key).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class Corpus:
    """Documents as ``doc_id`` and UTF-8 ``text``, with exact duplicates tracked separately.

    This lets downstream steps process each distinct text only once.
    """

    texts: DataFrame
    # The document with the lowest doc_id for each distinct text, and their total size in bytes.
    originals: DataFrame
    n_bytes: int
    # Exact duplicates of the originals, as doc_id and original_id.
    copies: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, workspace: Workspace) -> "Corpus":
        """Hash the documents, treating null text as empty. See ``deduplicate_by_id`` for ids."""
        texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        )
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        fingerprints = workspace.stage(
            texts.select("doc_id", digest, F.length("text").alias("n_bytes"))
        )
        groups = fingerprints.groupBy("digest").agg(
            F.min("doc_id").alias("original_id"), F.count("*").alias("members")
        )
        members = salted_join(
            fingerprints, groups.where("members > 1"), ["digest"], id_salt("doc_id")
        )
        duplicates = members.where(F.col("doc_id") != F.col("original_id"))
        copies = workspace.stage(duplicates.select("doc_id", "original_id", "n_bytes"))
        sizes = fingerprints.select("n_bytes").union(copies.select(-F.col("n_bytes")))
        return cls(
            texts,
            IdFilter.of(copies, "doc_id").rows_without(texts, "doc_id"),
            sizes.agg(F.sum("n_bytes")).first()[0] or 0,
            copies.drop("n_bytes"),
        )

    def texts_of(self, df: DataFrame, column: str = "doc_id") -> DataFrame:
        """Return the texts whose id appears in ``column`` of the materialized ``df``."""
        return IdFilter.of(df, column).rows_of(self.texts, "doc_id")
