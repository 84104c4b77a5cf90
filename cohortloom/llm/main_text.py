"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

No manual labels are needed. The model trains on synthetic pages with varied layouts and on weakly
labelled nodes from the corpus whose markup is unambiguous. Pages are then parsed, scored and decoded
within each partition, without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cohortloom.functions.vectors import chunks, to_arrow_array, to_matrix
from cohortloom.llm.batches import Batches, to_list_array, blocks
from cohortloom.llm.boosting import BoostedTrees, fit_boosted_trees
from cohortloom.llm.documents import sanitize_text
from cohortloom.llm.dom import Nodes, parse_pages
from cohortloom.llm.dom_features import decode_tree, node_features, subtree_sums
from cohortloom.llm.gathering import is_sampled
from cohortloom.llm.page_layouts import MAIN_LETTER, composed_page

BLOCK_BYTES = 1 << 20
_EXAMPLE_SCHEMA = "features array<float>, label boolean"


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack(list(features.values()), axis=1, dtype=np.float32)


def _label_nodes(
    nodes: Nodes,
    features: dict[str, np.ndarray],
    is_main: np.ndarray,
    is_ambiguous: np.ndarray,
) -> pa.RecordBatch:
    """Label each node by whether it contains main text, skipping nodes whose label depends on ambiguous blocks."""
    label = subtree_sums(nodes, is_main) > 0
    has_label = label | (subtree_sums(nodes, is_ambiguous) == 0)
    return pa.record_batch(
        {
            "features": to_arrow_array(_to_feature_matrix(features)[has_label]),
            "label": label[has_label],
        }
    )


def _synthetic_examples(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunks(len(batch), 100):
            nodes = parse_pages(map(composed_page, batch["id"][chunk].to_pylist()))
            is_main = np.array([text.startswith(MAIN_LETTER) for text in nodes.text])
            yield _label_nodes(
                nodes, node_features(nodes), is_main, np.zeros_like(is_main)
            )


def _weakly_labelled_examples(batches: Batches) -> Batches:
    for block in blocks(batches, BLOCK_BYTES, "html"):
        nodes = parse_pages(block["html"].to_pylist())
        features = node_features(nodes)
        in_boilerplate = (
            features["in_furniture"] + features["in_clutter"] + features["in_form"] > 0
        )
        is_prose = (features["parent_paragraph"] | features["parent_headline"]) & (
            features["link_density"] < 0.5
        )
        in_core = (features["steps_up_from_core"] == 0) & (
            features["steps_down_from_core"] <= 2
        )
        is_main = (
            features["text"]
            & is_prose
            & in_core
            & (features["in_content"] > 0)
            & ~in_boilerplate
        )
        is_negative = (
            in_boilerplate
            & (features["in_content"] == 0)
            & (features["page_has_content"] > 0)
        )
        yield _label_nodes(
            nodes, features, is_main, features["text"] & ~is_main & ~is_negative
        )


def fit_extractor(
    pages: DataFrame,
    composed_pages: int = 1200,
    sample_pages: int = 300,
    sample_nodes: int = 10_000,
) -> BoostedTrees:
    """Train on synthetic pages plus at most ``sample_nodes`` nodes from about ``sample_pages`` real pages."""
    real_examples = (
        pages.filter(is_sampled(sample_pages, pages.count(), "page_id"))
        .select(sanitize_text("html").alias("html"))
        .mapInArrow(_weakly_labelled_examples, _EXAMPLE_SCHEMA)
        .orderBy(xxhash64("features"), "label")
        .limit(sample_nodes)
    )
    synthetic_examples = pages.sparkSession.range(composed_pages).mapInArrow(
        _synthetic_examples, _EXAMPLE_SCHEMA
    )
    examples = synthetic_examples.union(real_examples).toArrow()
    return fit_boosted_trees(
        to_matrix(examples["features"]), examples["label"].to_numpy()
    )


def predict_main_texts(pages: list[str], model: BoostedTrees) -> pa.Array:
    """Return each page's main text blocks in document order, one per line. ``pages`` must not be empty."""
    nodes = parse_pages(pages)
    features = node_features(nodes)
    main_nodes = np.flatnonzero(
        decode_tree(nodes, model.log_odds(_to_feature_matrix(features)))
        & features["text"]
    )
    offsets = np.searchsorted(nodes.page[main_nodes], np.arange(len(pages) + 1))
    return pc.binary_join(
        to_list_array(
            offsets, pa.array([nodes.text[i] for i in main_nodes], pa.string())
        ),
        "\n",
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``; other columns are ignored.

    If no model is given, one is fitted on these pages. Blocks are separated by newlines. Null or empty
    pages and pages without main text give an empty text; long or malformed pages are parsed in full.
    Null ids and URLs stay null, and duplicate rows are preserved. Empty input gives an empty result.
    """
    model = model or fit_extractor(pages)

    def extract_partition(batches: Batches) -> Batches:
        for block in blocks(batches, BLOCK_BYTES, "html"):
            yield block.drop_columns("html").append_column(
                "text", predict_main_texts(block["html"].to_pylist(), model)
            )

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return input_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
