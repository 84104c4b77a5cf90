"""Feature extraction for DOM nodes, and decoding of node scores into a tree-consistent selection."""

import numpy as np

from cohortloom.llm.batches import sizes_to_offsets
from cohortloom.llm.dom import TEXT, Nodes
from cohortloom.llm.dom_names import extract_name_features

# Tags grouped by their typical role on a page.
TAG_GROUPS = {
    "text": {TEXT},
    "paragraph": {"p", "pre", "blockquote"},
    "headline": {"h1"},
    "heading": {"h2", "h3", "h4", "h5", "h6"},
    "list": {"ul", "ol", "li", "dl", "dt", "dd"},
    "table": {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    "figure": {"figure", "figcaption"},
    "content": {"article", "main"},
    "furniture": {"nav", "aside", "footer", "menu", "dialog", "search", "address"},
    "header": {"header"},
    "form": {"form", "fieldset"},
}

_GRANDPARENT_FEATURES = ("box", "link_density", "prose_share", "controls")
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS.values()) for tag in tags
}


def subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node and its descendants."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def _count_marked_on_path(nodes: Nodes, marked: np.ndarray) -> np.ndarray:
    """Count the marked nodes on the path from the root to each node, inclusive."""
    return np.cumsum(
        marked - np.bincount(nodes.end[marked], minlength=len(marked) + 1)[:-1]
    )


def _argmax_per_page(nodes: Nodes, scores: np.ndarray) -> np.ndarray:
    """Return, for each node, the index of the highest-scoring node on its page. Ties go to the first."""
    return np.lexsort((-scores, nodes.page))[nodes.depth == 0][nodes.page]


def _anchor_features(
    nodes: Nodes, name: str, anchor: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each node's position relative to the anchor node of its page."""
    node_ids = np.arange(len(anchor))
    contains_anchor = (node_ids <= anchor) & (anchor < nodes.end)
    common_ancestor_depth = _count_marked_on_path(nodes, contains_anchor) - 1
    return {
        f"steps_up_from_{name}": nodes.depth[anchor] - common_ancestor_depth,
        f"steps_down_from_{name}": nodes.depth - common_ancestor_depth,
        f"after_{name}": np.sign(node_ids - anchor),
    }


def node_features(nodes: Nodes) -> dict[str, np.ndarray]:
    """Compute language-independent tag, attribute, density, depth, sibling and position features."""
    node_ids = np.arange(len(nodes.page))
    parent = nodes.parent
    root = np.flatnonzero(nodes.depth == 0)[nodes.page]
    tag_group = np.array([_TAG_TO_GROUP.get(tag, len(TAG_GROUPS)) for tag in nodes.tag])
    tag_masks = {
        name: tag_group == group_id
        for group_id, name in enumerate([*TAG_GROUPS, "box"])
    }
    has_content_name, has_boilerplate_name, name_hash = extract_name_features(
        nodes.names
    )

    own_chars = np.fromiter(map(len, nodes.text), np.int64, len(node_ids))
    chars = subtree_sums(nodes, own_chars)
    link_chars = subtree_sums(nodes, nodes.link_chars)
    prose_chars = chars - link_chars
    n_blocks = subtree_sums(nodes, tag_masks["text"])
    has_headline = subtree_sums(nodes, tag_masks["headline"]) > 0
    prose_share = prose_chars / np.maximum(prose_chars[root], 1)

    _, sibling_group, sibling_group_sizes = np.unique(
        parent << 36 | tag_group << 32 | name_hash,
        return_inverse=True,
        return_counts=True,
    )
    n_children = np.bincount(parent[nodes.depth > 0], minlength=len(node_ids))
    is_record = (
        (sibling_group_sizes[sibling_group] > 1)
        & (n_blocks > 1)
        & (tag_masks["box"] | tag_masks["list"] | tag_masks["content"])
    )
    previous_sibling_chars = np.zeros(len(node_ids) + 1, np.int64)
    has_next_sibling = nodes.end < nodes.end[parent]
    previous_sibling_chars[nodes.end[has_next_sibling]] = chars[has_next_sibling]
    n_blocks_before = sizes_to_offsets(tag_masks["text"])
    first_block = np.append(np.flatnonzero(tag_masks["text"]), 0)[n_blocks_before[:-1]]

    # A node containing a headline and much of the non-excluded prose is not boilerplate, regardless of its name.
    is_excluded = (
        _count_marked_on_path(
            nodes, (has_boilerplate_name > 0) & ~has_headline | tag_masks["furniture"]
        )
        > 0
    )
    included_chars = subtree_sums(
        nodes,
        (own_chars - nodes.link_chars) * ~is_excluded * ~tag_masks["headline"][parent],
    )
    is_boilerplate = (has_boilerplate_name > 0) & ~(
        has_headline & (included_chars > 0.4 * included_chars[root])
    )
    in_boilerplate = _count_marked_on_path(nodes, is_boilerplate)
    in_furniture = _count_marked_on_path(nodes, tag_masks["furniture"])
    is_content_candidate = (in_boilerplate == 0) & (in_furniture == 0)
    # The core anchor is the node with the most prose in single-block children. The lead anchor is the
    # deepest node that contains the headline plus a minimum amount of other prose.
    core = _argmax_per_page(
        nodes,
        np.bincount(
            parent,
            np.sqrt(prose_chars) * (n_blocks == 1) * is_content_candidate,
            len(node_ids),
        ),
    )
    matches_core = (
        (tag_group == tag_group[core])
        & (name_hash == name_hash[core])
        & (name_hash != 0)
    )
    headline = _argmax_per_page(
        nodes, tag_masks["headline"] * (in_furniture == 0) * (1 + prose_chars)
    )
    contains_main_headline = (node_ids <= headline) & (headline < nodes.end)
    is_lead_candidate = (
        contains_main_headline
        & (prose_chars - prose_chars[headline] >= np.minimum(60, prose_chars[headline]))
        & ~tag_masks["header"]
    )
    lead = _argmax_per_page(nodes, is_lead_candidate * nodes.depth)

    local_features = {
        **tag_masks,
        "named_content": has_content_name,
        "named_clutter": is_boilerplate,
        "chars": chars,
        "n_blocks": n_blocks,
        "link_density": link_chars / np.maximum(chars, 1),
        "prose_per_node": prose_chars / (nodes.end - node_ids),
        "prose_share": prose_share,
        "controls": subtree_sums(nodes, nodes.controls),
        "has_headline": contains_main_headline,
        "n_alike": sibling_group_sizes[sibling_group],
        "alike_share": np.bincount(sibling_group, chars)[sibling_group]
        / np.maximum(chars[parent], 1),
        "named": name_hash != 0,
    }
    return {
        **local_features,
        **{
            f"parent_{name}": values[parent]
            for name, values in local_features.items()
            if name != "text"
        },
        **{
            f"grandparent_{name}": local_features[name][parent[parent]]
            for name in _GRANDPARENT_FEATURES
        },
        "depth": nodes.depth,
        "n_siblings": n_children[parent],
        "previous_sibling_chars": previous_sibling_chars[:-1],
        "next_sibling_chars": np.where(
            has_next_sibling, chars.take(nodes.end, mode="clip"), -1
        ),
        "first_block_chars": own_chars[first_block] * (n_blocks > 0),
        "position": (n_blocks_before[:-1] - n_blocks_before[root])
        / np.maximum(n_blocks[root], 1),
        "in_clutter": in_boilerplate,
        "in_furniture": in_furniture,
        "in_header": _count_marked_on_path(nodes, tag_masks["header"]),
        "in_form": _count_marked_on_path(
            nodes,
            tag_masks["form"]
            & ~((node_ids <= core) & (core < nodes.end) & has_headline),
        ),
        "in_content": _count_marked_on_path(nodes, tag_masks["content"]),
        "in_named_content": _count_marked_on_path(nodes, has_content_name > 0),
        "in_record": _count_marked_on_path(nodes, is_record),
        "in_twin_of_core": _count_marked_on_path(nodes, matches_core),
        "records_within": subtree_sums(nodes, is_record),
        "content_within": subtree_sums(nodes, tag_masks["content"]),
        "page_has_content": subtree_sums(
            nodes, tag_masks["content"] & is_content_candidate
        )[root],
        "page_has_headline": has_headline[root],
        **_anchor_features(nodes, "core", core),
        **_anchor_features(nodes, "headline", headline),
        **_anchor_features(nodes, "lead", lead),
    }


def decode_tree(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most probable node selection that is consistent with the tree.

    ``log_odds`` scores whether each node contains main text. A selected node's parent must be selected,
    and a selected element must have a selected child. A bottom-up pass computes the best score of each
    subtree under these constraints, and a top-down pass recovers the selection.
    """
    parents = nodes.parent.tolist()
    node_scores = log_odds.tolist()
    subtree_scores = [0.0] * len(node_scores)
    child_gains = [0.0] * len(node_scores)
    best_child = [-1] * len(node_scores)
    for node in reversed(range(len(node_scores))):
        if nodes.tag[node] == TEXT:
            subtree_scores[node] = node_scores[node]
        else:
            subtree_scores[node] = node_scores[node] + (
                child_gains[node]
                or (
                    subtree_scores[best_child[node]]
                    if best_child[node] >= 0
                    else -np.inf
                )
            )
        if (parent := parents[node]) != node:
            child_gains[parent] += max(subtree_scores[node], 0)
            if (
                best_child[parent] < 0
                or subtree_scores[node] >= subtree_scores[best_child[parent]]
            ):
                best_child[parent] = node
    selected = [False] * len(node_scores)
    for node, parent in enumerate(parents):
        if parent == node:
            selected[node] = subtree_scores[node] > 0
        else:
            selected[node] = selected[parent] and (
                subtree_scores[node] > 0 or best_child[parent] == node
            )
    return np.array(selected)
