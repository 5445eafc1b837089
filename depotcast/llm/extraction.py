"""Extract the main text of web pages using minimum-cut labelling.

A classifier scores each text block with its log-odds of being content, which sets the capacity of
its edge to the source or sink. Edges also connect blocks that are adjacent or close in the DOM
tree. The minimum cut labels all blocks jointly, so a short line inside an article is kept and a
long one surrounded by boilerplate is dropped.

The log-odds combine a markup score with fixed weights and a text score. The text weights are fitted
on blocks with unambiguous markup and help classify the remaining blocks.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, pmod, xxhash64

from depotcast.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    parse_blocks,
    extract_title,
)
from depotcast.llm.logistic import minimise_logistic_loss
from depotcast.llm.min_cut import min_cut_labels
from depotcast.llm.words import slices

# Tags and class, id or role keywords that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_HEADER_NAMES = frozenset("header head hero masthead banner".split())
_BOILERPLATE_NAMES = _HEADER_NAMES | frozenset(
    """nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager
    footer foot contentinfo copyright legal disclaimer sidebar side aside rail widget complementary
    ad ads adv advert adverts advertisement advertising sponsor sponsored promo
    cookie cookies consent gdpr notice alert popup modal overlay dialog paywall
    newsletter subscribe signup login search share sharing social tags byline meta
    related recommended popular trending teaser
    comment comments reply replies respond responses discussion disqus""".split()
)
_CONTENT_NAMES = frozenset("article main content post entry story".split())

# Log-odds contributions of the markup features.
_FURNITURE = -12.0
_IN_STORY = 5.0
_BESIDE_STORY = -2.5
_BESIDE_ARTICLE = -5.0
_ALL_LINKS = -7.5
# Prior weights for `extract_text_features`, and the cap on the absolute text score.
TEXT_WEIGHTS_PRIOR = (-2.0, 3.0, 1.0, 1.0, 1.5, -2.0)
_MAX_TEXT_SCORE = 2.0
# Cut costs for adjacent blocks and for blocks that share a parent or grandparent.
_ADJACENT, _NEAR_IN_TREE = 0.5, (1.0, 0.25)
# The main content is expected to start within this many blocks of its headline.
_LEAD_BLOCKS = 3
_CAPACITY_UNIT = 0.01
_BLOCKS_PER_SAMPLE_PAGE = 50

Batches = Iterator[pa.RecordBatch]


def extract_main_text(
    pages: DataFrame, text_weights: Sequence[float] = TEXT_WEIGHTS_PRIOR
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every page, without a shuffle.

    ``text`` contains the content blocks in page order, separated by blank lines. It is empty for
    null pages and pages without content. Use `fit_text_weights` to obtain `text_weights`.
    """

    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py() or "", text_weights) for page in html),
            pa.string(),
        )

    text = arrow_udf(extract, "string")(col("html").cast("string"))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def fit_text_weights(pages: DataFrame, sample_pages: int = 500) -> tuple[float, ...]:
    """Fit the text weights on about `sample_pages` distinct pages, using up to 50 blocks from each.

    Blocks in an ``article`` are positive examples and boilerplate blocks are negative examples. The
    weights are regularised towards `TEXT_WEIGHTS_PRIOR` and equal it if there are no examples.
    """
    html = col("html").cast("string")
    is_sampled = pmod(xxhash64(html), max(pages.count(), 1)) < sample_pages
    examples = (
        pages.filter(is_sampled & html.isNotNull())
        .select(html.alias("html"))
        .distinct()
        .mapInArrow(_build_signed_examples, "features array<double>")
        .toArrow()["features"]
        .to_pylist()
    )
    feature_matrix = np.array(sorted(examples)).reshape(-1, len(TEXT_WEIGHTS_PRIOR))
    return tuple(
        minimise_logistic_loss(
            feature_matrix, 0.02, np.array(TEXT_WEIGHTS_PRIOR)
        ).tolist()
    )


def _build_signed_examples(batches: Batches) -> Batches:
    for batch in slices(batches, "html"):
        rows = []
        for page in map(Page, batch["html"].to_pylist()):
            for block in page.blocks[
                :: len(page.blocks) // _BLOCKS_PER_SAMPLE_PAGE + 1
            ]:
                if block.element in page.furniture:
                    rows.append([-feature for feature in extract_text_features(block)])
                elif page.has_article and block.element in page.story:
                    rows.append(extract_text_features(block))
        yield pa.record_batch({"features": pa.array(rows, pa.list_(pa.float64()))})


def extract_page_text(
    html: str, text_weights: Sequence[float] = TEXT_WEIGHTS_PRIOR
) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    capacities = [
        _to_capacity(page.log_odds(text_weights, block)) for block in page.blocks
    ]
    labels = min_cut_labels(capacities, _build_block_edges(page.blocks))
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def extract_text_features(block: Block) -> list[float]:
    """Return the intercept, length, end punctuation, comma, heading and footer symbol features."""
    text = block.text
    return [
        1.0,
        min(math.log(len(text)) / 6, 1.0),
        float(text[-1] in '.!?:。"”'),
        min(text.count(",") / 3, 1.0),
        float(block.element.box.tag in HEADING_TAGS),
        float("©" in text or "·" in text or "»" in text),
    ]


class Page:
    """A parsed page with its text blocks, boilerplate (`furniture`) and main content (`story`)."""

    def __init__(self, html: str) -> None:
        self.elements, self.blocks = parse_blocks(html)
        self.furniture = self._within(self._furniture_roots())
        self.candidates = [
            block for block in self.blocks if block.element not in self.furniture
        ]
        headline, lead = self._opening(extract_title(html))
        container = self._container(lead)
        self.has_article = container is not None and container.tag == "article"
        self.story = self._within(self._with_lookalikes(container, headline))
        self.headline = headline if lead and lead.element in self.story else None

    def log_odds(self, text_weights: Sequence[float], block: Block) -> float:
        """Return the log-odds that the block is content, independent of its neighbours' labels."""
        if block.element in self.furniture:
            location_score = _FURNITURE
        elif block.element in self.story or block.element.box is self.headline:
            location_score = _IN_STORY
        else:
            location_score = _BESIDE_ARTICLE if self.has_article else _BESIDE_STORY
        text_score = sum(map(mul, text_weights, extract_text_features(block)))
        link_score = (
            _ALL_LINKS
            * block.link_share**2
            / (2 if block.element.box is self.headline else 1)
        )
        return (
            location_score
            + link_score
            + max(-_MAX_TEXT_SCORE, min(text_score, _MAX_TEXT_SCORE))
        )

    def _opening(self, title: str) -> tuple[Element | None, Block | None]:
        """Return the headline element and the likely lead block of the main content.

        The headline is the longest ``h1`` or ``h2`` contained in the title, falling back to the
        first ``h1``.
        """
        heading_scores = {
            index: (
                len(block.text) * (block.text in title),
                block.element.box.tag == "h1",
            )
            for index, block in enumerate(self.candidates)
            if block.element.box.tag in ("h1", "h2")
        }
        best_index = max(heading_scores, key=heading_scores.get, default=None)
        if best_index is None or not any(heading_scores[best_index]):
            return None, None
        opening_blocks = self.candidates[best_index : best_index + _LEAD_BLOCKS + 1]
        return opening_blocks[0].element.box, _find_lead_block(opening_blocks)

    def _within(self, roots: set[Element]) -> set[Element]:
        for element in self.elements:
            if element.parent in roots:
                roots.add(element)
        return roots

    def _furniture_roots(self) -> set[Element]:
        """Return elements marked as boilerplate, except article headers and content wrappers."""
        text_lengths = Counter()
        h1_ancestors = set()
        main_ancestors = set()
        for block in self.blocks:
            text_lengths[block.element] += _non_link_length(block)
        for element in reversed(self.elements):
            text_lengths[element.parent] += text_lengths.get(element, 0)
            for tag, ancestors in (("h1", h1_ancestors), ("main", main_ancestors)):
                if element.tag == tag or element in ancestors:
                    ancestors.update((element, element.parent))
        article_elements = self._within(
            {x for x in self.elements if x.tag in ("article", "main")}
        )
        roots = set()
        for element in self.elements:
            markers = element.names & _BOILERPLATE_NAMES | _BOILERPLATE_TAGS & {
                element.tag
            }
            if not markers or element in main_ancestors:
                continue
            is_article_header = element in article_elements and markers <= _HEADER_NAMES
            is_wrapper = (
                element.tag not in ("header", "aside")
                and 2 * text_lengths[element] > text_lengths[None]
            )
            if not (
                element in h1_ancestors
                and (is_article_header or is_wrapper or element.tag == "article")
            ):
                roots.add(element)
        return roots

    def _container(self, lead: Block | None) -> Element | None:
        """Return the container with the most non-link text, boosting content markup and `lead`."""
        content_elements = self._within(set(filter(_is_marked_content, self.elements)))
        article_by_element = {None: None}
        scores = Counter()
        for element in self.elements:
            is_article = element.tag == "article"
            article_by_element[element] = (
                element if is_article else article_by_element[element.parent]
            )
        for block in self.candidates:
            weight = _non_link_length(block) * (
                3 if block.element in content_elements else 1
            )
            if article := article_by_element[block.element]:
                scores[article] += 2 * weight
            else:
                for container, factor in zip(_get_containers(block), (1.0, 0.55)):
                    scores[container] += factor * weight
        if lead:
            scores[article_by_element[lead.element] or _get_containers(lead)[0]] *= 4
        return max(scores, key=scores.get, default=None)

    def _with_lookalikes(
        self, container: Element | None, headline: Element | None
    ) -> set[Element]:
        """Return the container and any siblings that likely hold part of the main content.

        Siblings must have the same tag and names and, unlike a comment list, contain most of their
        text directly. Elements without a class are indistinguishable, so they must also be sections
        or share a parent with the headline.
        """
        if container is None or self.has_article:
            return {container} - {None}
        is_headline_sibling = (
            headline and headline.parent is container.parent is not self.elements[0]
        )
        if not (container.names or container.tag == "section" or is_headline_sibling):
            return {container}
        signature = (container.parent, container.tag, container.names)
        direct_text_scores = Counter()
        for block in self.candidates:
            parent, grandparent = _get_containers(block)
            direct_text_scores[parent] += _non_link_length(block)
            direct_text_scores[grandparent] -= _non_link_length(block)
        matching_siblings = {
            x
            for x in direct_text_scores
            if direct_text_scores[x] > 0 and (x.parent, x.tag, x.names) == signature
        }
        return matching_siblings | {container}


def _find_lead_block(opening_blocks: list[Block]) -> Block:
    """Return the first block that shares the headline's container or is longer, or the headline."""
    headline, *following = opening_blocks
    candidates = (
        block
        for block in following
        if _get_containers(block)[0] is _get_containers(headline)[0]
        or _non_link_length(block) > len(headline.text)
    )
    return next(candidates, headline)


def _is_marked_content(element: Element) -> bool:
    return element.tag in ("article", "main") or not element.names.isdisjoint(
        _CONTENT_NAMES
    )


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _get_containers(block: Block) -> tuple[Element, Element]:
    """Return the block-level container of the block and its siblings, and the next one up."""
    box = block.element.box
    container = box if box.parent is None or _is_marked_content(box) else box.parent.box
    return container, container.parent.box if container.parent else container


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield each block's edges to its predecessor in the page, its parent and its grandparent."""
    last_index_by_level = [{} for _ in _NEAR_IN_TREE]
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, _to_capacity(_ADJACENT)
        for last_index, container, cost in zip(
            last_index_by_level, _get_containers(block), _NEAR_IN_TREE
        ):
            if container in last_index:
                yield last_index[container], index, _to_capacity(cost)
            last_index[container] = index


def _to_capacity(log_odds: float) -> int:
    return round(log_odds / _CAPACITY_UNIT)
