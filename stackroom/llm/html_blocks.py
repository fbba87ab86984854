"""Split web pages into flat lists of text blocks, with the shallow features of Kohlschütter et al. (2010)."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stackroom.llm.batches import map_slices

# Page zones inferred from markup, ordered from boilerplate (navigation, ads, etc.) to article content.
FURNITURE, UNMARKED, BOXED, MAIN, ARTICLE = range(-1, 4)

_MAIN_SHARE = 0.6
_MIN_MAIN_WORDS = 50
_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        "zone": pa.int32(),
        "kind": pa.string(),
    }
)
_PAGE_SCHEMA = from_arrow_schema(
    pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "blocks": pa.list_(_BLOCK_TYPE)}
    )
)

# HTML tags grouped by their role in text extraction.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rb rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_ASIDE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_TAGS = set("form header label".split())
_CONTAINER_TAGS = {"div", "td"}
_SIBLING_CLOSED_TAGS = set("a dd dt li p td th".split())
_KIND_BY_TAG = {
    "h1": "title",
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], "heading"),
    **dict.fromkeys(["p", "blockquote", "pre"], "paragraph"),
    **dict.fromkeys(["li", "dd", "dt", "figcaption"], "item"),
}

# Tokens in class, id and role attributes that commonly identify page sections.
_ASIDE_NAMES = set(
    "comment comments complementary contentinfo disqus navigation recommended related replies".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright dialog foot footer gdpr header login masthead menu modal nav navbar newsletter notice pager pagination "
    "popup promo search share sharing side sidebar signup social sponsor sponsored subscribe topbar widget".split()
)
_MAIN_NAMES = set("content main".split())
_ARTICLE_NAMES = set("article entry post story".split())


class Block(NamedTuple):
    """A text block and its features. `link_density` is the fraction of its characters inside links."""

    text: str
    words: int
    link_density: float
    zone: int
    kind: str


@dataclass(frozen=True)
class _ElementContext:
    """State inherited by the text inside an open element. Text within an `aside` is never article content."""

    zone: int = UNMARKED
    kind: str = "other"
    aside: bool = False
    unseen: bool = False
    linked: bool = False


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url` and the `blocks` of its `html` in page order. Null HTML has no blocks."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks = pa.array(
            map(split_page, batch["html"].to_pylist()), pa.list_(_BLOCK_TYPE)
        )
        return batch.drop_columns("html").append_column("blocks", blocks)

    typed_pages = pages.selectExpr(
        "CAST(page_id AS long)", "CAST(url AS string)", "coalesce(html, '') AS html"
    )
    return map_slices(typed_pages, split_batch, _PAGE_SCHEMA, "html")


def split_page(html: str) -> list[Block]:
    """Split a page into blocks of visible text.

    If no markup identifies the main content, fall back to the smallest multi-block container with most of the prose.
    """
    splitter = _BlockSplitter()
    splitter.feed(html)
    splitter.close()
    blocks = splitter.blocks
    if all(block.zone <= UNMARKED for block in blocks):
        cum_words = [
            0,
            *accumulate(
                block.words * (1 - block.link_density) * (block.zone == UNMARKED)
                for block in blocks
            ),
        ]
        min_words = max(_MAIN_SHARE * cum_words[-1], _MIN_MAIN_WORDS)
        candidates = [
            span
            for span in splitter.boxes
            if len(span) > 1
            and cum_words[span.stop] - cum_words[span.start] >= min_words
        ]
        for index in min(candidates, key=len, default=()):
            if blocks[index].zone == UNMARKED:
                blocks[index] = blocks[index]._replace(zone=BOXED)
    return blocks


class _BlockSplitter(HTMLParser):
    """Splits text at every visible non-inline tag. An end tag also closes any unclosed descendants."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.boxes: list[range] = []
        self._open = [("", _ElementContext(), 0)]
        self._depths: Counter[str] = Counter()
        self._parts: list[tuple[str, _ElementContext]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1][0] == tag:
            self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        self._break_at(tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                (
                    tag,
                    _child_context(self._open[-1][1], tag, dict(attrs)),
                    len(self.blocks),
                )
            )
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = first_block = None
        while self._depths[tag] and closed_tag != tag:
            closed_tag, _, first_block = self._open.pop()
            self._depths[closed_tag] -= 1
        self._break_at(tag)
        if closed_tag in _CONTAINER_TAGS:
            self.boxes.append(range(first_block, len(self.blocks)))

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1].unseen:
            self._parts.append((data, self._open[-1][1]))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![` as browsers do, as a comment up to the next `>`. The base class may raise instead."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _break_at(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1][1].unseen
        ):
            self._end_block()

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        raw_text = "".join(data for data, _ in parts)
        if words := raw_text.split():
            link_chars = sum(
                len(data.strip()) for data, context in parts if context.linked
            )
            context = max(parts, key=lambda part: len(part[0].strip()))[1]
            link_density = link_chars / len(raw_text.strip())
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    link_density,
                    context.zone,
                    context.kind,
                )
            )


def _child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    if tag in _HIDDEN_TAGS or is_hidden:
        return replace(parent, unseen=True)
    tokens = (
        _tokenize_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    in_aside = parent.aside or tag in _ASIDE_TAGS or not tokens.isdisjoint(_ASIDE_NAMES)
    zone = FURNITURE if in_aside else _classify_zone(parent.zone, tag, tokens)
    in_link = parent.linked or (tag == "a" and "href" in attributes)
    return _ElementContext(
        zone, _KIND_BY_TAG.get(tag, parent.kind), in_aside, parent.unseen, in_link
    )


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    labels = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    # Ignore modifier classes such as `has-sidebar` or `tag-social`, which do not identify the element's role.
    labels = re.sub(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*", "", labels)
    return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", labels)}


def _classify_zone(parent_zone: int, tag: str, tokens: set[str]) -> int:
    """Return an element's zone. `<article>` and `<main>` override a boilerplate wrapper such as a page-wide form."""
    if tag in ("article", "main"):
        return max(parent_zone, ARTICLE if tag == "article" else MAIN)
    # An article's header contains its headline, so it is not boilerplate.
    boilerplate_markers = (tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS) - (
        {"header"} if parent_zone == ARTICLE else set()
    )
    if boilerplate_markers or parent_zone == FURNITURE:
        return FURNITURE
    return max(
        parent_zone,
        (
            ARTICLE
            if tokens & _ARTICLE_NAMES
            else MAIN if tokens & _MAIN_NAMES else UNMARKED
        ),
    )
