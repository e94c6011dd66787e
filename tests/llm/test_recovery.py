"""Test that results are unchanged when half of each shuffle's output is lost and recomputed.

Combining the surviving output with rows from retried tasks exposes any step that depends on the
order or batching of a task's input rows. All texts are synthetic.
"""

from random import Random

import pytest

from orderloom.cluster import scratch
from orderloom.llm.chat import format_conversations, turns_to_events
from orderloom.llm.decontamination import contamination_report
from orderloom.llm.embeddings import embedding_components
from orderloom.llm.jaccard import jaccard_components
from orderloom.llm.line_dedup import LineRule, drop_repeated_lines
from orderloom.llm.mixing import mix_sources
from orderloom.llm.passages import remove_repeated_passages
from orderloom.llm.prefix_trie import build_prefix_trie
from orderloom.llm.quality import fit_quality_model, with_quality
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.sharding import assign_shards
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    SCHEMA,
    replace_random_words,
    assign_random_ids,
    make_random_text,
)

TURN_EXPRS = (
    "doc_id % 9 AS conv_id",
    "doc_id AS turn",
    "source AS role",
    "source AS text",
)
ITEM_EXPRS = ("doc_id AS item_id", "substring(text, 1, 200) AS text")
VECTOR_EXPRS = (
    "doc_id AS vec_id",
    "transform(sequence(1, 16), n -> float(hash(n, doc_id % 9) + hash(n, text) / 50)) AS embedding",
    "0 AS label",
)


def quality_scores(docs):
    labels_df = docs.selectExpr("doc_id", "int(source = 'a') AS quality").hint("merge")
    scored_df = with_quality(docs, fit_quality_model(docs, labels_df))
    return scored_df.selectExpr("doc_id", "round(score, 6) AS score")


OPERATORS = {
    "quality": quality_scores,
    "chat": lambda docs: format_conversations(
        turns_to_events(docs.selectExpr(*TURN_EXPRS))
    ),
    "benchmark": lambda docs: contamination_report(docs, docs.selectExpr(*ITEM_EXPRS)),
    "vectors": lambda docs: embedding_components(docs.selectExpr(*VECTOR_EXPRS)),
    "jaccard": jaccard_components,
    "passages": remove_repeated_passages,
    "repeats": remove_repeats,
    "lines": lambda docs: drop_repeated_lines(
        docs, LineRule(min_documents=2), batches=2
    ),
    "trie": lambda docs: build_prefix_trie(docs.selectExpr(*TURN_EXPRS)).nodes,
    "mixing": mix_sources,
    "sharding": lambda docs: assign_shards(docs, 3),
}


class ShuffleLossSimulator:
    """Simulate executor failure by unregistering shuffle map outputs."""

    def __init__(self, spark):
        self.context = spark.sparkContext._jsc.sc()
        self.lost = 0

    def strike(self, df):
        """Run the DataFrame's shuffles and unregister every other map output before it is read."""
        tracker = self.context.env().mapOutputTracker()
        block_manager_id = self.context.env().blockManager().blockManagerId()
        first_shuffle_id = self.context.newShuffleId()
        shuffled_df = df.checkpoint(eager=False)
        for shuffle_id in range(first_shuffle_id, self.context.newShuffleId()):
            for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
                self.lost += 1
        return shuffled_df


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    originals = [make_random_text(rng, 120) for _ in range(12)]
    texts = [
        replace_random_words(rng, text, num_edits)
        for text in originals
        for num_edits in (0, 0, 1, 1, 4)
    ]
    rows = [
        (*row, rng.choice("aaab")) for row in assign_random_ids(rng, [*texts, None, ""])
    ]
    return scratch.stage(
        spark.createDataFrame(rows, f"{SCHEMA}, source string").repartition(4)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, docs, monkeypatch, name
):
    expected = collect_sorted_tuples(OPERATORS[name](docs))
    simulator = ShuffleLossSimulator(spark)
    original_store = scratch._stored
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, target: original_store(simulator.strike(df), target),
    )
    assert collect_sorted_tuples(simulator.strike(OPERATORS[name](docs))) == expected
    assert simulator.lost
