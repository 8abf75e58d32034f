"""Extract a page's main text using its site's wrapper.

The article is the region whose wrapper slots contain the most non-link text. Static text belongs to
the template, and a repeated group of multi-field records is a listing, such as reader comments.
Tags and class names that mark boilerplate resolve cases where the structure is ambiguous.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

from salesflow.llm.html_tree import TEXT_TAG, Element
from salesflow.llm.html_wrappers import SLOT, Branch, Node, alignment_key, build_wrapper

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disqus footer hidden login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the boilerplate itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\S*(?<![a-z])(?:has|no|with|without)[-_]\S*")
_CONTAINER_TAGS = frozenset(
    "article body center div form main section table tbody td tr".split()
)
_RECORD_TAGS = frozenset({"article", "div", "li"})
_PROSE_TAGS = frozenset("blockquote h2 h3 h4 h5 h6 ol p pre table ul".split())
# Text is treated as part of the template after this many identical occurrences.
_MIN_STATIC_OCCURRENCES = 3
# A region with this much non-link text of its own is too long to be just a menu or a notice.
_ARTICLE_CHARS = 300
_LINK_DENSITY_THRESHOLD = 0.7
_PROSE_OVERRIDE_RATIO = 20
_ARTICLE_BONUS = 4.0
_LISTING_PENALTY = 0.1
# Static text keeps a small weight to handle sites where every page has the same article.
_STATIC_PENALTY = 0.001


class RegionTotals(NamedTuple):
    """Statistics that a region contributes to its parent, summed field by field across siblings."""

    chars: float = 0
    link_chars: float = 0
    texts: float = 0
    titles: float = 0
    articles: float = 0
    slots: float = 0
    weight: float = 0


class Region:
    """A wrapper node with features derived from its totals. ``weight`` estimates its amount of article text."""

    def __init__(
        self, node: Node, in_article: bool = False, in_prose_loop: bool = False
    ):
        self.tag, *self._words = re.findall(
            r"[#a-z0-9]+", _LAYOUT_CLASS_PATTERN.sub("", node.key.partition("/")[0])
        )
        self.is_container = self.tag in _CONTAINER_TAGS
        is_article = self.tag in ("article", "main") or "main" in self._words
        self._in_article = in_article or is_article
        in_prose_loop |= (
            node.loop is not None and node.key == self.tag and not self.is_container
        )
        self._in_prose_loop = in_prose_loop
        self._children = {
            child.key: Region(child, self._in_article, in_prose_loop)
            for child in node.children
        }
        child_totals = (child.totals() for child in self._children.values())
        descendant_totals = RegionTotals(
            *map(
                sum,
                zip(node.branch_totals or RegionTotals(), *child_totals, strict=True),
            )
        )

        self.count = node.count
        self.chars = node.chars + descendant_totals.chars
        self.link_chars = node.link_chars + descendant_totals.link_chars
        self.n_texts = (self.tag == TEXT_TAG) + descendant_totals.texts
        self.has_title = self.tag == "h1" or descendant_totals.titles > 0
        self.has_article = is_article or descendant_totals.articles > 0
        self.has_slot = (
            self.tag == TEXT_TAG and node.digest == SLOT
        ) or descendant_totals.slots > 0
        self.is_fixed = (
            node.digest != SLOT
            and node.count >= _MIN_STATIC_OCCURRENCES
            and not in_prose_loop
        )
        self.is_listing = (
            node.repeats
            and self.tag in _RECORD_TAGS
            and self.n_texts > 1
            and not self.has_title
        )

        node_weight = (node.chars - node.link_chars) * (
            _STATIC_PENALTY if self.is_fixed else 1
        )
        total_weight = node_weight + descendant_totals.weight
        self.weight = (
            total_weight / node.count * (_LISTING_PENALTY if self.is_listing else 1)
        )
        self.is_furniture = (
            self._is_site_header() or self._is_marked() or self._is_link_list()
        )

    def totals(self) -> RegionTotals:
        if self.is_furniture:
            return RegionTotals()
        flags = self.has_title, self.has_article, self.has_slot
        return RegionTotals(
            self.chars, self.link_chars, self.n_texts, *flags, self.weight * self.count
        )

    def region_of(self, path: list[str], branch: Node) -> "Region":
        """Build the region for a branch whose parent is at ``path``."""
        if path:
            return self._children[path[0]].region_of(path[1:], branch)
        return Region(branch, self._in_article, self._in_prose_loop)

    def with_branches(self, branches: list[Branch]) -> "Region":
        """Return a copy with ``branches`` attached. The totals must already include them."""
        expanded = copy(self)
        branches_by_child = defaultdict(list)
        expanded._children = dict(self._children)
        for path, branch in branches:
            if path:
                branches_by_child[path[0]].append((path[1:], branch))
            else:
                expanded._children[branch.key] = self.region_of(path, branch)
        expanded._children |= {
            key: self._children[key].with_branches(nested)
            for key, nested in branches_by_child.items()
        }
        return expanded

    def parts_of(self, element: Element) -> list[tuple[Element, "Region"]]:
        """Pair an element's children with this region's children, excluding boilerplate.

        A child that is missing from the wrapper is classified from the current page alone.
        """
        matched = (
            (
                child,
                self._children.get(alignment_key(child))
                or Region(build_wrapper(child), self._in_article),
            )
            for child in element.children
        )
        return [(child, region) for child, region in matched if not region.is_furniture]

    def claim(self) -> tuple[bool, float]:
        """Return a sort key that ranks sibling regions by how likely they are to contain the article."""
        return self.has_article and self.has_title, self.weight * _ARTICLE_BONUS ** (
            self.has_article + self.has_title
        )

    def holds_whole_article(self, sibling_prose_weight: float) -> bool:
        """Check whether this container holds the entire article, so that sibling text can be dropped."""
        is_titled_body = (
            self.has_title and self.n_texts > 1 and self.weight > sibling_prose_weight
        )
        is_explicit_article = self.has_article and not self.is_listing
        return (
            is_explicit_article
            or is_titled_body
            or self.weight > _PROSE_OVERRIDE_RATIO * sibling_prose_weight
        )

    def _is_site_header(self) -> bool:
        is_header = self.tag == "header" or "header" in self._words
        return (
            is_header
            and not self._in_article
            and not (self.has_title and self.has_slot)
        )

    def _is_marked(self) -> bool:
        has_boilerplate_marker = (
            self.tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(self._words)
        )
        wraps_article = (
            self.is_container
            and self.has_title
            and (self.has_article or self.weight > _ARTICLE_CHARS)
        )
        return has_boilerplate_marker and not wraps_article

    def _is_link_list(self) -> bool:
        is_list = (self.is_container or self.tag in ("ul", "ol")) and not (
            self.has_article or self.has_title
        )
        return (
            is_list
            and self.link_chars > _LINK_DENSITY_THRESHOLD * self.chars
            and self.weight < _ARTICLE_CHARS
        )


def extract_main_text(page: Element, site_region: Region) -> str:
    """Return the article's text blocks in document order, one per line."""
    return "\n".join(_extract_article(page, site_region))


def _extract_article(element: Element, region: Region) -> Iterator[str]:
    """Descend to the article's container and yield its text blocks, including any title that precedes it."""
    children = region.parts_of(element)
    article_idx = (
        None
        if region.tag == "article"
        else _find_article_index([child_region for _, child_region in children])
    )
    if article_idx is None:
        yield from _iter_text_blocks(element, region, drops_fixed=region.has_slot)
        return
    if not children[article_idx][1].has_title:
        for child, child_region in children[:article_idx]:
            if child_region.has_title:
                yield from _iter_text_blocks(
                    child, child_region, drops_fixed=region.has_slot
                )
    yield from _extract_article(*children[article_idx])


def _find_article_index(siblings: list[Region]) -> int | None:
    """Return the index of the sibling that contains the entire article, or None."""
    best = max(
        (region for region in siblings if region.is_container),
        key=Region.claim,
        default=None,
    )
    if best is None or siblings.count(best) > 1:
        return None
    sibling_prose_weight = sum(
        region.weight
        for region in siblings
        if not region.is_container and not region.has_title
    )
    return (
        siblings.index(best) if best.holds_whole_article(sibling_prose_weight) else None
    )


def _iter_text_blocks(
    element: Element, region: Region, drops_fixed: bool
) -> Iterator[str]:
    """Yield an element's text blocks. ``drops_fixed`` skips static text outside titles and plain prose tags."""
    if element.tag == TEXT_TAG and not (drops_fixed and region.is_fixed):
        yield element.text
    for child, child_region in region.parts_of(element):
        yield from _iter_text_blocks(
            child,
            child_region,
            drops_fixed and child.tag != "h1" and child.label not in _PROSE_TAGS,
        )
