"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop-word density.
The second resolves ambiguous blocks from their nearest classified neighbours. This follows
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011), and also uses
markup signals: blocks marked as menus, adverts or similar boilerplate are excluded, and the
thresholds are relaxed inside an article.
Both passes run on each page's array of blocks, so no shuffle is needed.
"""

import re
import string
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandlens.llm.html_blocks import blocks
from demandlens.llm.rows import pack_rows, unpack_rows
from demandlens.llm.tokens import limit_arrow_batch_size, apply_text_udf

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be because been but by can for from had has have he
    her his i if in into is it its more not of on one or our she so than that the their there they
    this to was we were what when which who will with would you

    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es
    für hat ich im in ist mit nach nicht noch oder sich sie sind und von war wie wir wird zu zum

    à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par
    pas plus pour que qui sa se son sont sur un une vous

    al como con de del el en es esta este ha la las lo los más no o para pero por que se sin su sus
    un una y""".split()
)

# _APART blocks are excluded by their markup, but do not signal the end of the main text.
_GOOD, _NEAR_GOOD, _SHORT, _BAD, _APART = range(5)

_NON_LATIN_PATTERN = re.compile(r"[^\W\x00-\N{LATIN SMALL LETTER Y WITH STROKE}]")

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "length": pa.int32(),
            "link_density": pa.float64(),
            "stop_density": pa.float64(),
            "box": pa.int32(),
            "zone": pa.int32(),
            "furniture": pa.bool_(),
            "suspect": pa.bool_(),
            "wrapped": pa.bool_(),
            "heading": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in code points."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` joined by blank lines, and its ``n_chars``.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty
    pages, and pages without a good block, yield empty text. Each row is processed independently and
    in full, so duplicates get the same result. Prose in a script not covered by the stop words is
    classified by length and link density. Other columns pass through; empty input returns no rows.
    """
    page_blocks = apply_text_udf(
        partial(_extract_page_blocks, rules.stop_words),
        from_arrow_type(_BLOCKS_TYPE),
        "html",
    )
    rows = pack_rows(limit_arrow_batch_size(pages), page_blocks.alias("blocks"))
    rows = rows.withColumn("zone", _select_content_zone(rules))
    rows = rows.withColumn(
        "labels", F.transform("blocks", lambda block: _classify_block(block, rules))
    )
    rows = rows.withColumn(
        "labels", _promote_title(_promote_near_good_blocks(F.col("labels")))
    )
    rows = rows.withColumn(
        "text", F.array_join(_select_texts_by_context(F.col("labels")), "\n\n")
    )
    return unpack_rows(
        rows, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def _select_content_zone(rules: BlockRules) -> Column:
    """Return the narrowest markup zone with the page title or over 25% of its prose, else 0."""

    def is_prose(block: Column) -> Column:
        return ~block.furniture & (
            block.link_density <= rules.max_link_density_in_article
        )

    def sum_prose_length(min_zone: int) -> Column:
        def add_length(acc: Column, block: Column) -> Column:
            is_included = is_prose(block) & ~block.wrapped & (block.zone >= min_zone)
            return acc + F.when(is_included, block.length).otherwise(0)

        return F.aggregate("blocks", F.lit(0).cast("bigint"), add_length)

    def has_content(zone: int) -> Column:
        has_title = F.exists(
            "blocks", lambda b: is_prose(b) & (b.zone >= zone) & (b.heading == 1)
        )
        return has_title | (4 * sum_prose_length(zone) > sum_prose_length(0))

    return F.when(has_content(2), 2).when(has_content(1), 1).otherwise(0)


def _is_in_content_zone(block: Column) -> Column:
    return (F.col("zone") > 0) & (block.zone >= F.col("zone"))


def _classify_block(block: Column, rules: BlockRules) -> Column:
    """Label a block from its own features, ignoring its neighbours (first pass)."""
    in_content = _is_in_content_zone(block) & ~block.suspect
    is_heading = block.heading > 0
    max_link_density = F.when(in_content, rules.max_link_density_in_article).otherwise(
        rules.max_link_density
    )
    stop_density = F.coalesce(block.stop_density, F.lit(rules.high_stop_density))
    is_prose = (block.length >= rules.long_length) & (
        stop_density >= rules.high_stop_density
    )
    return (
        F.when(block.furniture | (block.zone < F.col("zone")), _APART)
        .when(block.wrapped & ~(in_content & is_heading), _APART)
        .when(block.link_density > max_link_density, _BAD)
        .when(is_heading, _NEAR_GOOD)
        .when(is_prose, _GOOD)
        .when(~in_content & block.text.contains("©"), _BAD)
        .when(block.length < rules.short_length, _SHORT)
        .when(stop_density >= rules.low_stop_density, _NEAR_GOOD)
        .otherwise(
            F.when(in_content | block.text.rlike("[.!?]$"), _SHORT).otherwise(_BAD)
        )
    )


def _promote_title(labels: Column) -> Column:
    """Promote the page title to good, unless it was classified as a link or boilerplate."""

    def promote(label: Column, block: Column) -> Column:
        return F.when((label == _NEAR_GOOD) & (block.heading == 1), _GOOD).otherwise(
            label
        )

    return F.zip_with(labels, "blocks", promote)


def _promote_near_good_blocks(labels: Column) -> Column:
    """Promote near-good prose to good as a fallback for short pages with no good block."""

    def promote(label: Column, block: Column) -> Column:
        return F.when((label == _NEAR_GOOD) & (block.heading == 0), _GOOD).otherwise(
            label
        )

    has_no_good_block = ~F.array_contains(labels, _GOOD)
    return F.when(has_no_good_block, F.zip_with(labels, "blocks", promote)).otherwise(
        labels
    )


def _select_texts_by_context(labels: Column) -> Column:
    """Return the texts of good blocks and of ambiguous blocks kept by context (second pass).

    Ambiguous blocks are kept between good neighbours and dropped between bad ones. With one of
    each, they are kept from the good side up to the last near-good block; a heading only supports
    the blocks after it. They are also kept if only the good neighbour shares their layout box.
    Page boundaries count as bad, and a title's label does not propagate backwards. In an article,
    only short blocks and headings are dropped, and only if both neighbours are labelled ``_BAD``.
    """
    page_blocks = F.col("blocks")
    block_count = F.size(labels)

    def index_range(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    def is_good(index: Column) -> Column:
        return F.equal_null(F.get(labels, index), F.lit(_GOOD))

    def is_article_prose(index: Column) -> Column:
        return (
            (F.col("zone") > 0)
            & (labels[index] == _NEAR_GOOD)
            & (page_blocks[index].heading == 0)
        )

    def select_span_indices(left: Column, right: Column) -> Column:
        def is_in_good_box(
            good_index: Column, bad_index: Column, index: Column
        ) -> Column:
            box = page_blocks[index].box
            return (
                (box > 0)
                & (page_blocks[good_index].box == box)
                & ~F.equal_null(F.get(page_blocks, bad_index).box, box)
            )

        def extends_left_content(index: Column) -> Column:
            is_prose = (labels[index] == _NEAR_GOOD) & (page_blocks[index].heading == 0)
            return is_prose | is_in_good_box(left, right, index)

        def extends_right_content(index: Column) -> Column:
            return (labels[index] == _NEAR_GOOD) | is_in_good_box(right, left, index)

        span = index_range(left + 1, right)
        is_between_bad = (F.get(labels, left) == _BAD) & (F.get(labels, right) == _BAD)
        precedes_body = is_good(right) & (F.get(page_blocks, right).heading != 1)
        return F.concat(
            F.when(is_between_bad, F.filter(span, is_article_prose))
            .when((F.col("zone") > 0) | is_good(left) & is_good(right), span)
            .when(
                is_good(left),
                index_range(
                    left + 1, F.array_max(F.filter(span, extends_left_content)) + 1
                ),
            )
            .when(
                precedes_body,
                index_range(F.array_min(F.filter(span, extends_right_content)), right),
            )
            .otherwise(F.array()),
            F.filter(F.array(right), is_good),
        )

    boundaries = F.filter(
        index_range(F.lit(0), block_count),
        lambda i: labels[i].isin(_GOOD, _BAD, _APART),
    )
    selected_indices = F.zip_with(
        F.array_prepend(boundaries, -1),
        F.array_append(boundaries, block_count),
        select_span_indices,
    )
    return F.transform(
        F.flatten(selected_indices), lambda index: page_blocks[index].text
    )


def _extract_page_blocks(stop_words: frozenset[str], pages: pa.Array) -> pa.Array:
    def compute_features(runs: list) -> tuple | None:
        # Strip inline boilerplate, such as an advert, without dropping the enclosing block.
        content_runs = [
            (text, context) for text, context in runs if not context.furniture
        ]
        runs = content_runs if any(text.strip() for text, _ in content_runs) else runs
        if not (text := " ".join("".join(text for text, _ in runs).split())):
            return None
        words = [word.strip(string.punctuation) for word in text.lower().split()]
        link_length = sum(
            len(" ".join(part.split())) + 1 for part, context in runs if context.link
        )
        stop_word_count = sum(map(stop_words.__contains__, words))
        is_non_latin = not stop_word_count and 2 * len(
            _NON_LATIN_PATTERN.findall(text)
        ) > len(text)
        densities = link_length / (len(text) + 1), (
            None if is_non_latin else stop_word_count / len(words)
        )
        markup = next(context for part, context in runs if part.strip())
        markup_features = (
            markup.box,
            markup.zone,
            markup.furniture,
            markup.suspect,
            markup.wrapped,
            markup.heading,
        )
        return text, len(text), *densities, *markup_features

    decoded = (page.decode(errors="replace") for page in pages.to_pylist())
    return pa.array(
        [list(filter(None, map(compute_features, blocks(page)))) for page in decoded],
        _BLOCKS_TYPE,
    )
