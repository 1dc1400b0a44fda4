"""Extract the main text of web pages with a tree-structured graphical model.

Each DOM node is either content or boilerplate. A pairwise potential links each node to its parent:
``exp(features @ weights[parent's state])`` if the node is content, and 1 otherwise. Sum-product belief propagation
computes exact marginals in one upward and one downward pass. This lets the model keep a short line surrounded by
prose, and drop fluent prose inside a comment section. The weights are trained on labelled pages as a conditional
random field. Extraction takes a single scan with no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tieout.llm.fitting import bounded_sample, minimize_adam, sigmoid, softplus
from tieout.llm.page_features import PageNodes, group_nodes_by_depth
from tieout.llm.texts import group_by_row, make_text_udf
from tieout.schema import InputError

MAX_TRAINING_PAGES = 1000

_L2_PENALTY = 0.3
_STEPS, _RATE = 200, 0.15
_CONTEXT_CHARS = 40


class Beliefs(NamedTuple):
    """Joint probabilities that each node is content and its parent is not (``alone``) or is (``with_parent``)."""

    alone: np.ndarray
    with_parent: np.ndarray

    @property
    def content(self) -> np.ndarray:
        return self.alone + self.with_parent


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``text`` column with the main text of each page's ``html``, preserving all rows and other columns.

    Blocks with a content probability of at least 0.5 are joined by a space in document order, with character
    references decoded and whitespace collapsed. Null, empty and contentless pages give empty text. Duplicate rows
    are preserved, an existing ``text`` column is replaced, and empty input gives an empty result.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        nodes = PageNodes(htmls.to_pylist())
        beliefs = sum_product(
            nodes.features() @ weights, nodes.parent, group_nodes_by_depth(nodes.depth)
        )
        content_idx = np.flatnonzero(nodes.is_text & (beliefs.content >= 0.5))
        blocks = pa.array([nodes.text[node] for node in content_idx], pa.string())
        return pc.binary_join(
            group_by_row(nodes.page[content_idx], blocks, nodes.n_pages), " "
        )

    return pages.withColumn("text", make_text_udf(extract, "string")("html"))


def fit_content_model(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> np.ndarray:
    """Fit the model weights on at most ``max_pages`` pages with ``html`` and ``main_text`` columns.

    Rows where either column is null are skipped. Raises ``InputError`` if no rows remain.
    """
    sample_df = bounded_sample(
        labelled.select("html", "main_text").dropna(), "html", max_pages
    )
    nodes = sample_df.mapInArrow(
        _extract_labelled_nodes, "up long, depth long, features binary, content boolean"
    ).toArrow()
    if not len(nodes):
        raise InputError("There are no labelled pages to learn from")
    features = np.frombuffer(
        b"".join(nodes["features"].to_pylist()), np.float32
    ).reshape(len(nodes), -1)
    depth = nodes["depth"].to_numpy()
    is_content = nodes["content"].to_numpy()
    parent = np.arange(len(nodes)) - nodes["up"].to_numpy()
    tree_levels = group_nodes_by_depth(depth)
    parent_is_content = is_content[parent] | (depth == 0)
    observed = np.column_stack(
        [is_content & ~parent_is_content, is_content & parent_is_content]
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        expected = np.column_stack(sum_product(features @ weights, parent, tree_levels))
        return (
            features.T @ (expected - observed).astype(np.float32)
            + _L2_PENALTY * weights
        )

    return minimize_adam(
        compute_gradient, np.zeros((features.shape[1], 2), np.float32), _STEPS, _RATE
    )


def sum_product(
    log_potentials: np.ndarray, parent: np.ndarray, tree_levels: list[np.ndarray]
) -> Beliefs:
    """Run exact belief propagation on a forest, one level at a time, vectorized across all trees.

    ``log_potentials[node, state]`` is the log potential of the node being content given its parent's state. Roots
    are treated as having a content parent.
    """
    child_messages = np.zeros(len(parent))
    for level in reversed(tree_levels[1:]):
        message = softplus(log_potentials[level] + child_messages[level, None])
        np.add.at(child_messages, parent[level], message[:, 1] - message[:, 0])

    conditional = sigmoid(log_potentials + child_messages[:, None])
    parent_marginal = np.ones(len(parent))
    marginal = conditional[:, 1].copy()
    for level in tree_levels[1:]:
        p_parent = parent_marginal[level] = marginal[parent[level]]
        marginal[level] = (1 - p_parent) * conditional[
            level, 0
        ] + p_parent * conditional[level, 1]
    return Beliefs(
        (1 - parent_marginal) * conditional[:, 0], parent_marginal * conditional[:, 1]
    )


def label_blocks(blocks: list[str], main_text: str) -> list[bool]:
    """Return whether each of a page's blocks is part of ``main_text``.

    A short block such as "Home" may match by chance, so it must start exactly where the previous match ended.
    """
    target = " ".join(main_text.split()) + " "
    offset = 0
    labels = []
    for block in blocks:
        start = target.find(
            block + " ",
            offset,
            None if len(block) >= _CONTEXT_CHARS else offset + len(block) + 1,
        )
        labels.append(start >= 0)
        offset = start + len(block) + 1 if start >= 0 else offset
    return labels


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield labelled nodes per page. An element is content if any block in it is; ``up`` is the parent offset."""
    for batch in batches:
        for page in batch.to_pylist():
            nodes = PageNodes([page["html"]])
            is_content = np.zeros(len(nodes.text), bool)
            is_content[nodes.is_text] = label_blocks(
                [text for text in nodes.text if text], page["main_text"]
            )
            yield pa.record_batch(
                {
                    "up": np.arange(len(is_content)) - nodes.parent,
                    "depth": nodes.depth,
                    "features": [row.tobytes() for row in nodes.features()],
                    "content": nodes.sum_below(is_content) > 0,
                }
            )
