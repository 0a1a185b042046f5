"""Main text extraction from web pages using two-pass, rule-based block classification.

The rules follow Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011), and also use
semantic markup to determine each block's page region.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import slice_batches, decode_utf8
from footfall.llm.html_blocks import (
    ARTICLE,
    ARTICLE_HEADER,
    MAIN,
    PAGE,
    Block,
    parse_blocks,
)
from footfall.llm.staging import prepare_text_for_arrow
from footfall.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
SHORT = "short"

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader )?comments?|leave a (comment|reply)|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters, stop-word density is a fraction of words, and link density is a fraction of characters.
    """

    short: int = 70
    long: int = 200
    some_stop_words: float = 0.15
    many_stop_words: float = 0.22
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def is_links(self, block: Block, has_content_markup: bool) -> bool:
        max_density = (
            self.max_link_density_in_article
            if has_content_markup
            else self.max_link_density
        )
        return block.link_chars > max_density * len(block.text) and not (
            has_content_markup and block.heading
        )

    def classify(self, block: Block, has_content_markup: bool) -> str:
        """Return the first-pass label. A block marked up as content is never labelled bad based on its words alone."""
        if (
            self.is_links(block, has_content_markup)
            or not has_content_markup
            and "©" in block.text
        ):
            return BAD
        if len(block.text) < self.short:
            return NEARLY_GOOD if block.heading else SHORT
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_word_density >= self.many_stop_words and len(block.text) >= self.long:
            return GOOD
        if stop_word_density >= self.some_stop_words or block.heading:
            return NEARLY_GOOD
        return SHORT if has_content_markup else BAD


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text of each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined with a single space. Null, empty and boilerplate-only pages produce empty text. Ids and URLs
    pass through unchanged even if null or duplicated, and other columns are ignored. No shuffle is required.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [
                extract_page_text(page, rules) for page in decode_utf8(batch["html"])
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html = prepare_text_for_arrow(pages.sparkSession, "html").alias("html")
    input_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    extracted_df = input_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    blocks = list(parse_blocks(page))
    content_region = _select_content_region(blocks)
    has_content_markup = content_region != PAGE
    blocks = _truncate_at_comments(
        _include_title(blocks, content_region), content_region
    )

    def is_content(block: Block) -> bool:
        return (
            block.region == content_region
            or block.region == ARTICLE_HEADER
            and block.heading > 0
        )

    # Drop non-content blocks first, so an ad inside a marked-up article does not affect its neighbours' labels.
    blocks = list(filter(is_content, blocks)) if has_content_markup else blocks
    labels = [
        rules.classify(block, has_content_markup) if is_content(block) else BAD
        for block in blocks
    ]
    if GOOD not in labels:
        labels = [GOOD if label == NEARLY_GOOD else label for label in labels]

    # Promote paragraphs that share a container with a good block, regardless of their length or wording.
    good_containers = {
        block.box for block, label in zip(blocks, labels) if label == GOOD
    } - {0}
    for i, block in enumerate(blocks):
        if (
            labels[i] != GOOD
            and block.box in good_containers
            and is_content(block)
            and not rules.is_links(block, has_content_markup)
        ):
            labels[i] = NEARLY_GOOD
    return " ".join(
        block.text
        for block, label in zip(
            blocks, resolve_ambiguous_labels(labels, has_content_markup)
        )
        if label == GOOD
    )


def _select_content_region(blocks: Sequence[Block]) -> str:
    """Return the innermost marked-up content region, ignoring articles that are only teasers for other pages.

    Articles count as teasers if they contain a link-only block, while the title and most of the text are outside them.
    """
    non_link_chars: Counter[str] = Counter()
    for block in blocks:
        non_link_chars[block.region] += len(block.text) - block.link_chars
    outer_region = MAIN if MAIN in non_link_chars else PAGE
    title_regions = {block.region for block in blocks if block.heading == 1} & {
        outer_region,
        ARTICLE,
        ARTICLE_HEADER,
    }
    has_link_block = any(
        block.region == ARTICLE and block.link_chars >= len(block.text)
        for block in blocks
    )
    are_teasers = (
        has_link_block
        and title_regions == {outer_region}
        and non_link_chars[ARTICLE] < non_link_chars[outer_region]
    )
    return ARTICLE if ARTICLE in non_link_chars and not are_teasers else outer_region


def _include_title(blocks: list[Block], content_region: str) -> list[Block]:
    """Move an immediately preceding title into the content region, unless the content starts with a heading."""
    start = next(
        (i for i, block in enumerate(blocks) if block.region == content_region), 0
    )
    if not start or blocks[start].heading:
        return blocks
    previous = blocks[start - 1]
    is_title = previous.heading == 1 and previous.region in (PAGE, MAIN)
    return (
        [
            *blocks[: start - 1],
            previous._replace(region=content_region),
            *blocks[start:],
        ]
        if is_title
        else blocks
    )


def _truncate_at_comments(blocks: list[Block], content_region: str) -> list[Block]:
    """Truncate ``blocks`` at the first comment section heading that follows body text.

    Comments look like prose, so the heading is used to detect them when the markup does not identify them.
    """
    has_body_text = False
    for i, block in enumerate(blocks):
        if block.region == content_region:
            if (
                has_body_text
                and block.heading > 1
                and _COMMENTS_HEADING.fullmatch(block.text)
            ):
                return blocks[:i]
            has_body_text = (
                has_body_text
                or block.box > 0
                and not block.heading
                and not block.link_chars
            )
    return blocks


def resolve_ambiguous_labels(
    labels: Sequence[str], has_content_markup: bool
) -> list[str]:
    """Relabel each run of ambiguous blocks based on the good or bad blocks on either side (the second pass).

    Between a good and a bad neighbour, the content ends at the nearly good block closest to the bad one. With content
    markup, one good neighbour is enough and both ends of the sequence count as good; without it, they count as bad.
    """
    boundary_label = GOOD if has_content_markup else BAD
    resolved: list[str] = []
    for is_resolved, group in groupby(labels, lambda label: label in (GOOD, BAD)):
        run = list(group)
        if not is_resolved:
            stop = len(resolved) + len(run)
            before = resolved[-1] if resolved else boundary_label
            after = labels[stop] if stop < len(labels) else boundary_label
            if before == after or has_content_markup:
                run = [GOOD if GOOD in (before, after) else BAD] * len(run)
            else:
                run = (
                    _label_run_from_bad_side(run)
                    if before == BAD
                    else _label_run_from_bad_side(run[::-1])[::-1]
                )
        resolved += run
    return resolved


def _label_run_from_bad_side(run: list[str]) -> list[str]:
    split_index = run.index(NEARLY_GOOD) if NEARLY_GOOD in run else len(run)
    return [BAD] * split_index + [GOOD] * (len(run) - split_index)
