"""Extract language-independent features from page nodes for the content model."""

import re
from bisect import bisect
from functools import lru_cache
from zlib import crc32

from lakesteward.llm.page_tree import HEADINGS, Node

FEATURE_BUCKETS = 1 << 15

PROSE_TAGS = HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td th thead tr"
    " ul".split()
)

# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert aside banner bio breadcrumb breadcrumbs byline comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion foot footer gdpr legal login masthead menu meta modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond"
    " search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser"
    " toolbar topbar trending widget".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

_DISCOUNTS = {"around": 0.01, "post": 0.2}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SENTENCE_ENDS = tuple('.!?…:"”»)。！？')


def extract_node_features(nodes: list[Node]) -> list[list[int]]:
    """Return hashed features for each node's markup, text, links and position."""
    hints = [
        _classify_markup(node.tag, node.names) if not node.text else "text"
        for node in nodes
    ]
    char_counts = _subtree_sums(nodes, [len(node.text) for node in nodes])
    link_char_counts = _subtree_sums(nodes, [node.link_chars for node in nodes])
    title_counts = _subtree_sums(
        nodes, [node.tag == "h1" and not node.text for node in nodes]
    )
    control_counts = _subtree_sums(nodes, [node.has_controls for node in nodes])
    for idx in _find_comment_nodes(nodes):
        if hints[idx] != "around" and not title_counts[idx]:
            hints[idx] = "post"
    is_prose = [
        chars >= 80 and 3 * link_chars < chars
        for chars, link_chars in zip(char_counts, link_char_counts)
    ]
    positions = _classify_node_positions(nodes, hints, is_prose, title_counts)
    total_non_link_chars = max(char_counts[0] - link_char_counts[0], 1)
    return [
        _hashed(
            node.tag,
            node.names,
            hints[idx],
            positions[idx],
            bisect((1, 25, 80, 250, 1000), char_counts[idx]),
            bisect(
                (0.01, 0.3, 0.6, 0.9), link_char_counts[idx] / max(char_counts[idx], 1)
            ),
            bisect(
                (0.03, 0.15, 0.5, 0.9),
                (char_counts[idx] - link_char_counts[idx]) / total_non_link_chars,
            ),
            title_counts[idx] > 0,
            control_counts[idx] > 0,
            node.text.endswith(_SENTENCE_ENDS),
            "©" in node.text,
        )
        for idx, node in enumerate(nodes)
    ]


@lru_cache(maxsize=1 << 15)
def _hashed(
    tag, names, hint, place, size, linked, share, title, controls, sentence, legal
):
    node_type = "text" if hint == "text" else "prose" if tag in PROSE_TAGS else "box"
    features = [
        f"{node_type} tag {tag}",
        f"{node_type} place {place}",
        f"{node_type} place {place} tag {tag}",
        f"{node_type} place {place} size {size}",
        f"{node_type} place {place} linked {linked}",
        f"hint {hint}",
        f"hint {hint} place {place}",
        f"{node_type} place {place} share {share}",
        f"linked {linked}",
        f"share {share}",
        f"title {title} place {place}",
        f"controls {controls} place {place}",
        f"{node_type} sentence {sentence} legal {legal}",
        *(f"name {word}" for word in sorted(_words(names))),
    ]
    return [crc32(feature.encode()) % FEATURE_BUCKETS for feature in features]


def _words(names: str) -> set[str]:
    return {word.lower() for word in _WORD.findall(names)}


@lru_cache(maxsize=1 << 12)
def _classify_markup(tag: str, names: str) -> str:
    words = _words(names)
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return "around"
    return "article" if tag in ("article", "main") or words & ARTICLE_WORDS else "none"


def _subtree_sums(nodes: list[Node], values: list) -> list:
    for idx in range(len(nodes) - 1, 0, -1):
        values[nodes[idx].parent] += values[idx]
    return values


def _find_comment_nodes(nodes: list[Node]) -> list[int]:
    """Find likely comments: elements of two or three text blocks that start with a short byline."""
    block_counts = _subtree_sums(nodes, [int(bool(node.text)) for node in nodes])
    comment_indices, has_byline = [], False
    for idx in range(len(nodes) - 1, 0, -1):
        if nodes[idx].text:
            has_byline = len(nodes[idx].text) < 30 and nodes[idx].tag not in PROSE_TAGS
        elif has_byline and 2 <= block_counts[idx] <= 3:
            comment_indices.append(idx)
    return comment_indices


def _classify_node_positions(
    nodes: list[Node], hints: list[str], is_prose: list[bool], title_counts: list[int]
) -> list[str]:
    """Label each node's position relative to the core, the container with the most direct prose.

    Prose is down-weighted under boilerplate markup, and boosted next to a title or under article
    markup. A sibling of the core or of one of its ancestors is labelled ``twin`` if it is prose
    with the same markup, as with the sections of an article.
    """
    containers = [0]
    weights = [1.0]
    prose_scores = [0.0] * len(nodes)
    element_parents = {node.parent for node in nodes if not node.text}
    for idx, node in enumerate(nodes[1:], 1):
        is_layout_cell = node.tag == "td" and idx in element_parents
        is_container = is_layout_cell or not (node.text or node.tag in PROSE_TAGS)
        containers.append(idx if is_container else containers[node.parent])
        weights.append(weights[node.parent] * _DISCOUNTS.get(hints[idx], 1))
        prose_scores[containers[idx]] += weights[idx] * (
            len(node.text) - node.link_chars
        )
    follows_title = False
    for idx, node in enumerate(nodes):
        is_lead_paragraph = (
            follows_title and bool(node.text) and is_prose[idx] and node.tag != "h1"
        )
        follows_title = node.tag == "h1" or (
            follows_title and not (is_lead_paragraph or node.link_chars)
        )
        if (
            is_lead_paragraph
            or (node.tag == "h1" and not node.text)
            or hints[idx] == "article"
        ):
            prose_scores[containers[idx]] *= 4
    core_idx = max(range(len(nodes)), key=prose_scores.__getitem__)

    path_to_core, idx = {}, core_idx
    while idx:
        path_to_core[nodes[idx].parent], idx = idx, nodes[idx].parent
    positions = ["above" if core_idx else "core"]
    in_article = [False]
    for idx, node in enumerate(nodes[1:], 1):
        in_article.append(in_article[node.parent] or hints[idx] == "article")
        if idx == core_idx or idx in path_to_core:
            positions.append("core" if idx == core_idx else "above")
        elif node.parent in path_to_core:
            sibling_idx = path_to_core[node.parent]
            if idx < core_idx and title_counts[sibling_idx]:
                relation = "ahead of the title"
            elif is_prose[idx] and (node.tag, node.names) == (
                nodes[sibling_idx].tag,
                nodes[sibling_idx].names,
            ):
                relation = "twin"
            else:
                relation = "before" if idx < core_idx else "after"
            scope = (
                "article"
                if in_article[node.parent]
                else "box" if node.parent else "page"
            )
            positions.append(f"{relation} in {scope}")
        else:
            positions.append(
                "inside" if node.parent == core_idx else positions[node.parent]
            )
    return positions
