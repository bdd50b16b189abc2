"""Extract the main text of web pages by classifying their blocks in two passes (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop word density. It labels clear
cases as content or boilerplate and the rest as *doubtful* or *short*. In the second pass, undecided blocks inherit a
label from the nearest decided blocks on either side.

Markup hints apply only to the first pass. Blocks in navigation, adverts and similar elements start as boilerplate, and
undecided blocks in an article element are promoted one level. Both passes process all blocks, inside an article or not.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.llm.documents import apply_to_texts
from gridseer.llm.html_blocks import HEADINGS, Block, parse_text_blocks
from gridseer.llm.stop_words import STOP_WORDS
from gridseer.session import ensure_min_parallelism

_PUNCTUATION = ".,;:!?\"'()«»“”¿¡"


class Label(Enum):
    CONTENT = "content"
    BOILERPLATE = "boilerplate"
    LIKELY = "likely"
    DOUBTFUL = "doubtful"
    SHORT = "short"


_LABEL_PROMOTIONS = {Label.SHORT: Label.LIKELY, Label.DOUBTFUL: Label.CONTENT}


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions of characters or words."""

    max_link_density: float = 0.5
    short_chars: int = 70
    long_chars: int = 150
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def extract_pages(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Rows are processed independently, so null ids, null URLs and duplicate rows are allowed. Null or empty HTML and
    pages containing only boilerplate produce an empty string.
    """
    pages = ensure_min_parallelism(pages.select("page_id", "url", "html"))
    texts = pages.select(
        "page_id", "url", extract_main_text(F.col("html"), rules).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: Column, rules: BlockRules = BlockRules()) -> Column:
    """Join a page's content blocks in order with spaces, decoding HTML entities and normalising whitespace."""
    return apply_to_texts(partial(_extract_batch, rules), html, "string")


def extract_content_blocks(html: str, rules: BlockRules = BlockRules()) -> list[Block]:
    """Return the blocks of a page that are classified as content after both passes."""
    blocks = parse_text_blocks(html)
    labels = _with_article_hints(
        blocks, [_classify_block(block, rules) for block in blocks], rules
    )
    if Label.CONTENT not in labels:
        labels = _with_fallback_content(blocks, labels)

    before = _previous_decided_labels(zip(blocks, labels, strict=True))
    after = _previous_decided_labels(zip(blocks[::-1], labels[::-1], strict=True))[::-1]
    blocks_with_context = zip(blocks, labels, before, after, strict=True)
    return [
        block
        for block, label, *neighbours in blocks_with_context
        if _is_content(block, label, *neighbours)
    ]


def _extract_batch(rules: BlockRules, pages: pa.Array) -> pa.Array:
    sources = (
        page.decode(errors="replace")
        for page in pages.cast(pa.binary()).fill_null(b"").to_pylist()
    )
    return pa.array(
        [
            " ".join(block.text for block in extract_content_blocks(html, rules))
            for html in sources
        ],
        pa.string(),
    )


def _classify_block(block: Block, rules: BlockRules) -> Label:
    if block.holder.is_furniture or block.link_density > rules.max_link_density:
        return Label.BOILERPLATE
    if len(block.text) < rules.short_chars:
        return Label.SHORT
    words = block.text.lower().split(" ")
    stop_density = sum(
        word.strip(_PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_chars:
        return Label.CONTENT
    return Label.DOUBTFUL if stop_density >= rules.low_stop_density else Label.SHORT


def _with_article_hints(
    blocks: list[Block], labels: list[Label], rules: BlockRules
) -> list[Label]:
    """Promote labels within articles: short to likely, and doubtful to content. The title is content even if it is a link."""
    updated_labels = list(labels)
    for article in _find_articles(blocks, labels):
        promoted = {i: _LABEL_PROMOTIONS.get(labels[i], labels[i]) for i in article}
        anchors = (
            set()
            if Label.CONTENT in promoted.values()
            else _find_article_anchors(blocks, promoted, rules)
        )
        for i, label in promoted.items():
            updated_labels[i] = (
                Label.CONTENT if i in anchors or blocks[i].holder.tag == "h1" else label
            )
    return updated_labels


def _find_articles(blocks: list[Block], labels: list[Label]) -> Iterator[list[int]]:
    """Yield the block indices of each article or ``main`` element, skipping teasers.

    A teaser has no blocks labelled as content and is much shorter than the content outside it.
    """
    indices_by_article = defaultdict(list)
    for i, block in enumerate(blocks):
        if block.holder.article and not block.holder.is_furniture:
            indices_by_article[block.holder.article].append(i)
    content_chars = sum(
        len(block.text)
        for block, label in zip(blocks, labels, strict=True)
        if label is Label.CONTENT
    )
    for article in indices_by_article.values():
        article_chars = sum(
            len(blocks[i].text) for i in article if labels[i] is not Label.BOILERPLATE
        )
        if 4 * article_chars > content_chars or any(
            labels[i] is Label.CONTENT for i in article
        ):
            yield article


def _find_article_anchors(
    blocks: list[Block], labels: dict[int, Label], rules: BlockRules
) -> set[int]:
    """Select an article's content by length when stop word density identifies none.

    Return the indices of its long likely blocks, falling back to its longest run of likely blocks.
    """
    likely_indices = [i for i, label in labels.items() if label is Label.LIKELY]
    if long_indices := {
        i for i in likely_indices if len(blocks[i].text) >= rules.long_chars
    }:
        return long_indices
    runs = (
        {i for _, i in run}
        for _, run in groupby(enumerate(likely_indices), lambda pair: pair[1] - pair[0])
    )
    return max(runs, key=lambda run: sum(len(blocks[i].text) for i in run))


def _with_fallback_content(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Label the longest non-boilerplate paragraph as content, for short pages or languages with no stop word list."""
    paragraph_indices = [
        i
        for i, block in enumerate(blocks)
        if block.holder.tag == "p" and labels[i] != Label.BOILERPLATE
    ]
    longest_index = max(
        paragraph_indices, key=lambda i: len(blocks[i].text), default=None
    )
    return [
        Label.CONTENT if i == longest_index else label for i, label in enumerate(labels)
    ]


def _previous_decided_labels(
    labelled_blocks: Iterable[tuple[Block, Label]],
) -> list[tuple[Label, int | None]]:
    """For each block, return the label and parent element of the nearest preceding content or boilerplate block."""
    previous_labels = []
    last_decided = (Label.BOILERPLATE, None)
    for block, label in labelled_blocks:
        previous_labels.append(last_decided)
        if label in (Label.CONTENT, Label.BOILERPLATE):
            last_decided = label, block.holder.parent
    return previous_labels


def _is_content(
    block: Block,
    label: Label,
    before: tuple[Label, int | None],
    after: tuple[Label, int | None],
) -> bool:
    if label in (Label.CONTENT, Label.BOILERPLATE):
        return label is Label.CONTENT
    if before[0] is after[0]:
        return before[0] is Label.CONTENT
    # At a content boundary, keep likely blocks, headings that precede the content, and siblings of the content. Exclude
    # short text in a bare `div`, which is usually a byline or a button.
    if label is Label.LIKELY or (
        after[0] is Label.CONTENT and block.holder.tag in HEADINGS
    ):
        return True
    is_sibling = (Label.CONTENT, block.holder.parent) in (before, after)
    return is_sibling and (label is Label.DOUBTFUL or block.holder.tag != "div")
