"""A small synthetic training set of labelled text blocks, for sites with no labelled data.

Each page is assembled from common web page sections, with lengths sampled from typical ranges.
Semantic markup covers all sections, only the article, only the boilerplate, or nothing, so a decision tree has to
learn from both markup and text features.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stackroom.llm.html_blocks import ARTICLE, BOXED, FURNITURE, MAIN, UNMARKED

# A run of blocks: (kind, block count range, word count range, link density range).
BlockRunSpec = tuple[str, tuple[int, int], tuple[int, int], tuple[float, float]]

_PLAIN, _LINKED = (0.0, 0.0), (0.7, 1.0)
_SECTION_TEMPLATES: dict[str, list[BlockRunSpec]] = {
    "notice": [("other", (1, 1), (8, 24), (0.0, 0.2))],
    "site name": [
        ("title", (1, 1), (1, 10), (-1.0, 1.0)),
        ("paragraph", (0, 1), (3, 40), _PLAIN),
    ],
    "link line": [("paragraph", (1, 2), (1, 20), _LINKED)],
    "masthead": [("other", (1, 2), (1, 6), (-2.0, 1.0))],
    "menu": [("item", (3, 7), (1, 3), _LINKED)],
    "link row": [("other", (1, 1), (3, 14), _LINKED)],
    "advert": [("other", (1, 1), (1, 20), (-1.0, 1.0))],
    "sidebar": [
        ("heading", (0, 1), (1, 3), _PLAIN),
        ("item", (2, 5), (2, 12), _LINKED),
    ],
    "about": [
        ("heading", (0, 1), (1, 3), _PLAIN),
        ("paragraph", (1, 2), (10, 80), _PLAIN),
    ],
    "comments": [
        ("heading", (0, 1), (1, 3), _PLAIN),
        ("paragraph", (1, 4), (3, 120), _PLAIN),
    ],
    "footer": [
        ("other", (0, 1), (3, 10), _LINKED),
        ("other", (1, 1), (3, 22), (-0.3, 0.3)),
    ],
    "headline": [("title", (1, 1), (1, 14), (-4.0, 1.0))],
    "prose": [("paragraph", (1, 3), (15, 200), (-0.6, 0.3))],
    "bare prose": [("other", (1, 3), (25, 200), (-0.6, 0.3))],
    "remark": [("paragraph", (1, 2), (1, 14), (-1.5, 0.5))],
    "subheading": [("heading", (1, 1), (1, 8), _PLAIN)],
    "citation": [("paragraph", (1, 1), (2, 40), (0.3, 1.0))],
    "list": [("item", (2, 4), (1, 20), (-1.0, 0.3))],
    "table": [("other", (2, 4), (1, 5), _PLAIN)],
}
_PRE_ARTICLE_SECTIONS = [
    "notice",
    "site name",
    "masthead",
    "menu",
    "link row",
    "link line",
    "advert",
]
_BODY_SECTIONS = ["prose", "prose", "bare prose", "remark", "list"]
_POST_ARTICLE_SECTIONS = [
    "link row",
    "comments",
    "advert",
    "sidebar",
    "about",
    "link line",
    "footer",
    "notice",
]
# These sections can only be distinguished from article content by their markup.
_ARTICLE_LIKE_SECTIONS = ("site name", "about", "comments")


def generate_example_pages(
    spark: SparkSession, num_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate pages with `blocks` (as in `extract_page_blocks`, without text) and `labels` (true for article blocks)."""
    rng = Random(seed)
    pages = [list(_generate_page_blocks(rng)) for _ in range(num_pages)]
    blocks, labels = (
        [[labelled_block[index] for labelled_block in page] for page in pages]
        for index in (0, 1)
    )
    return spark.createDataFrame(pa.table({"blocks": blocks, "labels": labels}))


def _generate_page_blocks(rng: Random) -> Iterator[tuple[dict, bool]]:
    article_zone = rng.choice([ARTICLE, MAIN, BOXED, BOXED, UNMARKED])
    # The container with the most prose may wrap the entire page.
    outer_zone = rng.choice([UNMARKED, BOXED]) if article_zone == BOXED else UNMARKED
    include_prob = rng.choice([0.0, 0.4, 0.6, 0.9])
    markup_prob = rng.choice([1.0, 0.7, 0.0])

    def generate_boilerplate(sections: list[str]) -> Iterator[tuple[dict, bool]]:
        for section in rng.sample(sections, len(sections)):
            has_markup = rng.random() < markup_prob or (
                section in _ARTICLE_LIKE_SECTIONS and article_zone == outer_zone
            )
            if rng.random() < include_prob:
                yield from _blocks(
                    rng, section, FURNITURE if has_markup else outer_zone, False
                )

    yield from generate_boilerplate(_PRE_ARTICLE_SECTIONS)
    if rng.random() < 0.7:
        yield from _blocks(
            rng, "headline", article_zone if rng.random() < 0.8 else UNMARKED, True
        )
    body_sections = (
        _BODY_SECTIONS
        if article_zone < MAIN
        else [*_BODY_SECTIONS, "table", "citation"]
    )
    for section in rng.choices(body_sections, k=rng.randint(1, 5)):
        if rng.random() < 0.25:
            yield from _blocks(rng, "subheading", article_zone, True)
        yield from _blocks(rng, section, article_zone, True)
        if rng.random() < 0.1:
            yield from _blocks(rng, "advert", FURNITURE, False)
    if rng.random() < 0.3:
        yield from _blocks(rng, "link row", article_zone, False)
    yield from generate_boilerplate(_POST_ARTICLE_SECTIONS)


def _blocks(
    rng: Random, section: str, zone: int, label: bool
) -> Iterator[tuple[dict, bool]]:
    """Generate a section's labelled blocks. Word counts are log-uniform; negative link densities are clipped to 0."""
    for kind, count_range, (min_words, max_words), density_range in _SECTION_TEMPLATES[
        section
    ]:
        for _ in range(rng.randint(*count_range)):
            word_count = round(min_words * (max_words / min_words) ** rng.random())
            link_density = max(rng.uniform(*density_range), 0.0)
            yield {
                "words": word_count,
                "link_density": link_density,
                "zone": zone,
                "kind": kind,
            }, label
