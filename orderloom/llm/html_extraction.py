"""Extract a page's main text by labelling its leaf blocks with a conditional random field (CRF)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterator, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.crf import LinearChainCRF, fit_crf
from orderloom.llm.html_blocks import Block, Element, join_block_text, parse_leaf_blocks
from orderloom.llm.page_layouts import generate_labelled_page
from orderloom.llm.rows import nest_columns, unnest_columns, utf8_bytes
from orderloom.llm.tasks import map_values

# Text-flow elements, whose blocks are attributed to the enclosing container.
_FLOW_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
_LANDMARKS = ("in:article", "in:main", "part:article")
_MAX_ANCESTOR_DEPTH = 6


def extract_block_features(
    blocks: Sequence[Block],
) -> Iterator[tuple[list[frozenset[str]], list[str]]]:
    """Yield each block's ancestor feature sets (tags, names) and its text and position features."""
    containers = [_find_container(block.element) for block in blocks]
    container_chars = Counter()
    boilerplate_chars = Counter()
    for block, container in zip(blocks, containers):
        container_chars[container] += len(block.text) - block.link_chars
        boilerplate_chars[block.element.furniture] += len(block.text) - block.link_chars
    total = max(container_chars.total(), 1)
    largest = max(container_chars, key=container_chars.get, default=None)
    title_indices = [
        i for i, block in enumerate(blocks) if "in:h1" in block.element.marks
    ]
    title_containers = {containers[i] for i in title_indices}
    title_boilerplate = {blocks[i].element.furniture for i in title_indices}
    landmarks = [
        mark for mark in _LANDMARKS if any(mark in b.element.marks for b in blocks)
    ]
    title_landmarks = [
        m for m in landmarks if any(m in blocks[i].element.marks for i in title_indices)
    ]
    for i, (block, container) in enumerate(zip(blocks, containers)):
        text, element = block.text, block.element
        is_mid_run = block.continues and i + 1 < len(blocks) and blocks[i + 1].continues
        length_bin = min(len(text).bit_length(), 10)
        link_density_bin = 4 * block.link_chars // len(text)
        title_distance = _distance_to_ancestor(container, title_containers)
        features = [
            "bias",
            f"inline:{is_mid_run}" if element.is_inline else f"tag:{element.tag}",
            f"length:{length_bin}",
            f"links:{link_density_bin}",
            f"ending:{text[-1] in '.!?'}",
            f"container_share:{5 * container_chars[container] // total}",
            f"richest:{_distance_to_ancestor(container, {largest})}",
            f"title:{title_distance}:{bool(title_indices)}",
            f"after_title:{bool(title_indices)}:{bool(title_indices) and i >= title_indices[0]}",
            f"edge:{i == 0}:{i == len(blocks) - 1}",
            *(f"outside:{mark}" for mark in landmarks if mark not in element.marks),
            *(
                f"outside_titled:{mark}"
                for mark in title_landmarks
                if mark not in element.marks
            ),
        ]
        if "©" in text:
            features.append("copyright")
        if boilerplate := element.furniture:
            kind = "inline" if boilerplate.is_inline else boilerplate.tag
            share_bin = 4 * boilerplate_chars[boilerplate] // total
            features += [
                f"furniture:{boilerplate in title_boilerplate}:{value}"
                for value in (kind, share_bin)
            ]
        if "may_be:furniture" in element.marks:
            features.append(
                f"doubt:{container.tag}:{link_density_bin > 0}:{title_distance}"
            )
        if element.is_inline and is_mid_run and "nearest:advert" not in element.marks:
            # Within a sentence or a line of code, a boilerplate-like name is usually just styling.
            element = _find_container(element, inline_only=True)
        yield [element.marks, *_nearest_names(element)], features


def extract_main_text(html: str, model: LinearChainCRF) -> str:
    blocks = parse_leaf_blocks(html)
    cached_score = cache(lambda feature_set: model.score(sorted(feature_set)))
    scores = [
        sum(map(cached_score, sets)) + model.score(features)
        for sets, features in extract_block_features(blocks)
    ]
    return join_block_text(blocks, model.decode(scores))


def synthesize_labelled_pages(
    pages: DataFrame, count: int = 1_500, html_column: str = "html"
) -> DataFrame:
    """Generate ``count`` labelled pages in an ``html`` column from the text of sampled pages.

    Use this when no hand-labelled pages are available; see ``page_layouts``. With fewer than
    ``count`` input pages, each is reused for several layouts. Empty input uses filler words.
    """
    spark = pages.sparkSession
    html = utf8_bytes(html_column)
    hashes = (
        pages.select(F.xxhash64(html).alias("seed"))
        .distinct()
        .orderBy("seed")
        .limit(count)
    )
    seeds = [row.seed for row in hashes.collect()]
    if seeds:
        seeded = pages.select(html.alias("html"), F.xxhash64(html).alias("seed"))
        sample = seeded.filter(F.col("seed") <= seeds[-1]).dropDuplicates(["seed"])
    else:
        sample = spark.range(1).select(
            F.lit(b"").alias("html"), F.col("id").alias("seed")
        )
    layouts_per_page = -(-count // max(len(seeds), 1))

    def generate_layouts(page: dict) -> list[str]:
        blocks = parse_leaf_blocks(page["html"].decode(errors="replace"))
        words = [word for block in blocks for word in block.text.split()]
        return [
            generate_labelled_page(words, page["seed"] + i)
            for i in range(layouts_per_page)
        ]

    generated_pages = map_values(
        spark, F.struct("html", "seed"), "array<string>", generate_layouts
    )
    return sample.select(generated_pages.alias("made")).select(
        F.explode("made").alias("html")
    )


def train_extractor(
    labelled_pages: DataFrame,
    html_column: str = "html",
    max_training_pages: int = 1_500,
) -> LinearChainCRF:
    """Fit the CRF on at most ``max_training_pages`` labelled pages, sampled by hash.

    In a labelled page, ``data-main-text="yes"`` marks main-text elements and ``"no"`` marks
    exclusions nested inside them. The label is never used as a feature. Pages are parsed on the
    executors, and only the sample's features and labels are collected to the driver.
    """

    def featurize(html: bytes) -> list[tuple[str, bool]]:
        blocks = parse_leaf_blocks(html.decode(errors="replace"))
        featurized = zip(blocks, extract_block_features(blocks))
        return [
            (
                " ".join(
                    [
                        *sorted(name for feature_set in sets for name in feature_set),
                        *features,
                    ]
                ),
                block.element.label,
            )
            for block, (sets, features) in featurized
        ]

    pages = labelled_pages.select(utf8_bytes(html_column).alias("html"))
    sample = pages.orderBy(F.xxhash64("html")).limit(max_training_pages)
    chain_type = "array<struct<features: string, label: boolean>>"
    chains = sample.select(
        map_values(labelled_pages.sparkSession, F.col("html"), chain_type, featurize)
    )
    return fit_crf(
        [
            (
                [block.features.split() for block in chain],
                [block.label for block in chain],
            )
            for (chain,) in chains.collect()
        ]
    )


def with_main_text(
    pages: DataFrame, model: LinearChainCRF, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main-text blocks in order, joined by single spaces.

    The text is empty for null or empty HTML and for pages without main text. Requires no shuffle.
    """

    def extract(html: bytes) -> str:
        return extract_main_text(html.decode(errors="replace"), model)

    extracted = nest_columns(
        pages,
        text=map_values(pages.sparkSession, utf8_bytes(html_column), "string", extract),
    )
    return unnest_columns(extracted, text=F.col("text"))


def _find_container(element: Element, inline_only: bool = False) -> Element:
    for _ in range(_MAX_ANCESTOR_DEPTH):
        if not element.is_inline and (inline_only or element.tag not in _FLOW_TAGS):
            break
        element = element.parent
    return element


def _nearest_names(element: Element | None) -> Iterator[frozenset[str]]:
    for _ in range(_MAX_ANCESTOR_DEPTH):
        if element is None:
            break
        if element.names:
            yield element.names
        element = element.parent


def _distance_to_ancestor(
    element: Element | None, targets: Container[Element]
) -> int | None:
    """Return how many levels up the nearest target is, or None if not within the depth limit."""
    for distance in range(_MAX_ANCESTOR_DEPTH):
        if element is None or element in targets:
            return distance if element else None
        element = element.parent
    return None
