"""Extract the main text of web pages by composite text density.

The metric is from Sun, Song and Liao, "DOM based content extraction via text density", 2011.
Density alone cannot distinguish an article from a long notice or from user comments, so elements
that the markup identifies as boilerplate are removed first.
"""

import math
import re
from collections import Counter, defaultdict
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptide.llm.expressions import sanitize_utf8
from shoptide.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, TEXT_TAG, Node, parse
from shoptide.llm.tasks import Columns, map_slices

ARTICLE_SCHEMA = "page_id bigint, url string, text string"

# Tags, ARIA roles and class/id words that identify non-article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
COMMENT_WORDS = frozenset("comment comments discussion replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright"
    " disclaimer foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)

_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar", "tag-cookies" or "comments-open" describe an element's context, topic or state.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
    r"|(?<!\S)\S*\d[a-z]\S*"
    r"|comments[-_](?:closed|disabled|enabled|open)"
)
_SENTENCE_ENDS = tuple(".!?…。！？")
_MAX_BYLINE_CHARS = 60
_MIN_OPENING_CHARS = 100
_MAX_LINK_DENSITY = 0.5
# An element with all headings and this fraction of the characters is a page wrapper, regardless of its name.
_WRAPPER_RATIO = 0.9
# A classless sibling of the densest subtree continues the article if it reaches this fraction of its density sum.
_SIBLING_RATIO = 0.5


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, joining blocks with ``separator``.

    Pages are parsed in full, in one scan and without a shuffle, even if long, deeply nested or malformed.
    The text is empty if the page is null, empty or has no article. Rows are processed independently,
    so duplicates are preserved and null ids and urls pass through. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            separator.join(extract_main_blocks(html or ""))
            for html in batch["html"].to_pylist()
        ]
        return [batch["page_id"], batch["url"], texts]

    return map_slices(
        pages.select("page_id", "url", sanitize_utf8("html")),
        extract_batch,
        ARTICLE_SCHEMA,
    )


def extract_main_blocks(html: str) -> list[str]:
    """Return the article's text blocks in document order, with entities decoded and whitespace collapsed.

    The content root is the node whose children have the highest density sum. The threshold is the
    minimum density on the path from that node to the body: siblings along the path must reach it
    to be included, and link-heavy elements inside the article are dropped if they fall below it.
    """
    body = parse(html, is_box=_has_boilerplate_attributes)
    nodes = _remove_boilerplate(body)
    if not body.chars:
        return []
    density = {node: composite_density(node, body) for node in nodes}
    density_sum = {
        node: sum(density[child] for child in node.children) for node in nodes
    }
    content_root = _find_content_root(nodes, density_sum)
    threshold = min(density[node] for node in content_root.lineage())

    sections = {_find_enclosing_article(content_root)}
    for ancestor in content_root.lineage()[:-1]:
        for sibling in ancestor.parent.children:
            is_substantial = (
                density_sum[sibling] >= _SIBLING_RATIO * density_sum[content_root]
            )
            if (
                sibling is not ancestor
                and density[sibling] >= threshold
                and _is_continuation(ancestor, sibling, is_substantial)
            ):
                sections.add(sibling)
    link_lists = {
        node for node in nodes if density[node] < threshold and _is_link_list(node)
    }
    selected = {
        node for section in sections for node in section.walk(skipping=link_lists)
    }
    text_nodes = [node for node in nodes if node.tag == TEXT_TAG]
    selected.update(_find_lead_in(text_nodes, selected))
    return [node.text for node in text_nodes if node in selected]


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted up for nodes with few link characters and tags relative to the page."""
    chars = max(node.chars, 1)
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_tags = max(node.link_tags, 1)
    link_penalty = (
        chars / max(node.chars - node.link_chars, 1) * link_chars
        + body.link_chars / body.chars * chars
    )
    return (
        node.chars
        / tags
        * math.log(
            chars / link_chars * tags / link_tags, math.log(link_penalty + math.e)
        )
    )


def _remove_boilerplate(body: Node) -> list[Node]:
    """Prune menus, notices, comments and similar in place, and return the remaining nodes with updated counts."""
    nodes = _aggregate_counts(body)
    wrappers = _find_wrappers(nodes)
    article_nodes = set()
    for node in nodes:
        if node.tag in ("article", "main") or node.parent in article_nodes:
            article_nodes.add(node)
    h1_main_counts = _count_descendants(nodes, {"h1", "main"})
    for node in nodes:
        posts = (
            {post for post in _find_comment_posts(node) if not h1_main_counts[post]}
            if len(node.children) > 1
            else ()
        )
        node.children = [
            child
            for child in node.children
            if child in wrappers
            or not (
                child in posts
                or _is_boilerplate(
                    child, node in article_nodes or _is_title_only(child)
                )
            )
        ]
    return _aggregate_counts(body)


def _find_wrappers(nodes: list[Node]) -> set[Node]:
    """Find elements that may wrap the article despite having a misleading name or a missing end tag."""
    body = nodes[0]
    h1_main_counts = _count_descendants(nodes, {"h1", "main"})
    content_tag_counts = _count_descendants(nodes, HEADING_TAGS | {"article", "main"})
    first_h1_main_path = set(
        next((node for node in nodes if node.tag in ("h1", "main")), body).lineage()
    )

    def is_wrapper(node: Node) -> bool:
        if _extract_class_id_words(node.attributes) & COMMENT_WORDS:
            return node in first_h1_main_path
        spans_page = (
            content_tag_counts[node] == content_tag_counts[body] > 0
            and node.chars >= _WRAPPER_RATIO * body.chars
        )
        return h1_main_counts[node] > 0 or (
            spans_page and (node.tag == "form" or node.tag in CONTAINER_TAGS)
        )

    return {node for node in nodes if 2 * node.chars > body.chars and is_wrapper(node)}


def _count_descendants(
    nodes: list[Node], tags: set[str] | frozenset[str]
) -> Counter[Node]:
    """Count the elements matching ``tags`` below each node."""
    counts: Counter[Node] = Counter()
    for node in reversed(nodes):
        if node.tag in tags or node in counts:
            counts[node.parent] += counts[node] + (node.tag in tags)
    return counts


def _aggregate_counts(body: Node) -> list[Node]:
    """Roll text node counts up into their ancestors and return all nodes in document order."""
    nodes = body.walk()
    for node in reversed(nodes):
        if node.tag != TEXT_TAG:
            node.chars = node.link_chars = node.tags = node.link_tags = 0
            for child in node.children:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.tags += child.tags + (child.tag != TEXT_TAG)
                node.link_tags += child.link_tags
    return nodes


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    if node.tag in BOILERPLATE_TAGS:
        return node.tag != "header" or not in_article
    if (
        not node.attributes
        or node.tag in HEADING_TAGS
        or "main" in (node.tag, node.attributes.get("role"))
    ):
        return False
    return _has_boilerplate_attributes(node.attributes, in_article)


def _has_boilerplate_attributes(
    attributes: dict[str, str], in_article: bool = True
) -> bool:
    words = _extract_class_id_words(attributes)
    is_site_header = (
        "header" in words
        and not in_article
        and words.isdisjoint(("article", "entry", "post"))
    )
    return (
        is_site_header
        or attributes.get("role") in BOILERPLATE_ROLES
        or not words.isdisjoint(BOILERPLATE_WORDS)
    )


def _extract_class_id_words(attributes: dict[str, str]) -> set[str]:
    """Split an element's class and id into lowercase words, ignoring context, topic and state classes."""
    names = _DESCRIPTIVE_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {word.lower() for word in _CLASS_WORD.findall(names)}


def _is_title_only(node: Node) -> bool:
    """Check for an article header: an ``h1`` parent that, unlike a site header, is nested and has no links."""
    return (
        node.parent.tag != "body"
        and not node.link_tags
        and any(child.tag == "h1" for child in node.children)
    )


def _find_comment_posts(node: Node) -> set[Node]:
    """Find children forming a comment thread: two or more with one signature, each starting with a short byline.

    Excludes text-only items of an article's own list, and blocks that make up all the text under a headline.
    """

    def has_byline(post: Node) -> bool:
        if len(post.children) < 2 or post.children[1].tag in ("ol", "ul"):
            return False
        if (
            post.tag == "li"
            and in_article
            and all(child.tag == TEXT_TAG for child in post.children)
        ):
            return False
        return (
            post.children[0].tag in (TEXT_TAG, "div")
            and 0 < post.children[0].chars <= _MAX_BYLINE_CHARS
        )

    by_signature = defaultdict(list)
    in_article = node.parent is not None and node.parent.tag == "article"
    for child in node.children:
        if child.tag in ("article", "div", "li"):
            by_signature[_node_signature(child)].append(child)
    thread = {
        post
        for posts in by_signature.values()
        if len(posts) > 1 and all(map(has_byline, posts))
        for post in posts
    }
    if thread and 0 < _count_child_chars(node, ("h1",)) == node.chars - sum(
        post.chars for post in thread
    ):
        return set()
    return thread


def _find_content_root(nodes: list[Node], density_sum: dict[Node, float]) -> Node:
    """Find the node with the highest density sum in the headline's article, falling back to main, then body.

    Paragraphs next to the headline take precedence over a series of blocks elsewhere, such as teasers or comments.
    """
    headline = next((node for node in reversed(nodes) if node.tag == "h1"), None)
    headline_path = headline.lineage() if headline else []
    regions = [node for node in headline_path if node.tag == "article"]
    regions += [
        node
        for node in nodes
        if node.tag == "main" or node.attributes.get("role") == "main"
    ]
    densest = max(
        next((region for region in regions if region.chars), nodes[0]).walk(),
        key=density_sum.get,
    )
    if (
        headline
        and densest not in headline_path
        and _count_child_chars(headline.parent, ("p",)) >= _MIN_OPENING_CHARS
    ):
        container = (
            densest
            if len(densest.children) > 1 or densest.parent in headline_path
            else densest.parent
        )
        if (
            2 * _count_child_chars(container, ("article", "div", "li"))
            > container.chars
        ):
            return headline.parent
    return densest


def _count_child_chars(node: Node, tags: tuple[str, ...]) -> int:
    return sum(child.chars for child in node.children if child.tag in tags)


def _find_enclosing_article(content_root: Node) -> Node:
    """Find the nearest enclosing article, falling back to an element with headline and paragraphs, then a container."""
    ancestors = content_root.lineage()
    articles = (node for node in ancestors if node.tag == "article")
    with_headline = (
        node
        for node in ancestors[:-1]
        if _count_child_chars(node, ("h1",)) and _count_child_chars(node, ("p",))
    )
    containers = (node for node in ancestors if node.tag in CONTAINER_TAGS)
    return next(chain(articles, with_headline, containers))


def _is_continuation(node: Node, sibling: Node, is_substantial: bool) -> bool:
    """Check whether ``sibling`` continues the article content in ``node``."""
    if node.tag == "section" and sibling.tag == "p":
        return True
    if _node_signature(node) != _node_signature(sibling) or node.tag in (
        "article",
        "td",
        "tr",
    ):
        return False
    return is_substantial or node.tag == "section" or "class" in node.attributes


def _is_link_list(node: Node) -> bool:
    """Whether an element is mostly links, unless it is a heading or a sentence around a link."""
    if (
        node.link_chars <= _MAX_LINK_DENSITY * node.chars
        or node.tag == TEXT_TAG
        or node.tag in HEADING_TAGS
    ):
        return False
    has_non_link_text = (
        node.tag == "p" and node.chars - node.link_chars > 3 * node.link_tags
    )
    return not (has_non_link_text and node.children[-1].text.endswith(_SENTENCE_ENDS))


def _find_lead_in(text_nodes: list[Node], selected: set[Node]) -> list[Node]:
    """Find a headline just before the selected text nodes, along with the lead paragraphs that follow it."""
    first_index = next((i for i, node in enumerate(text_nodes) if node in selected), 0)
    candidates = text_nodes[max(0, first_index - 4) : first_index + 1]
    h1_indices = [
        i
        for i, node in enumerate(candidates)
        if node.parent.tag == "h1" and not node.link_chars
    ]
    if not h1_indices:
        return []
    return [
        node
        for node in candidates[h1_indices[-1] :]
        if node.parent.tag == "p" or node.parent.tag in HEADING_TAGS
    ]


def _node_signature(node: Node) -> tuple:
    return node.tag, node.attributes.get("class")
