"""Main-text extraction using a conditional random field (CRF) over a page's DOM leaf blocks.

The CRF is trained on two kinds of labelled pages:

* Hand-labelled pages, where ``data-main="yes"`` or ``"no"`` on an element labels its contents. A seed
  set of common layouts is bundled with the library in ``labelled_pages.html``.
* Weakly labelled corpus pages, whose labels are inferred from ``article`` or ``main`` markup.

Each labelled page is augmented with a copy that ignores semantic tags and class names. This trains the model
to use text and structure, the only signals available on a page made of plain ``div`` elements.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import encode_utf8
from tillhouse.llm.crf import Chain, LinearChainCRF, fit_crf
from tillhouse.llm.html_blocks import Element, Page, parse_page
from tillhouse.llm.html_features import ARTICLE, MAIN, extract_block_features
from tillhouse.llm.sampling import sample_per_class
from tillhouse.llm.workers import with_computed_columns

_LABEL_ATTRIBUTE = "data-main"
# Long pages are split into training sequences of at most this many blocks.
_CHAIN_BLOCKS = 48
_L2 = 0.1


def load_seed_pages() -> list[str]:
    """Load the hand-labelled pages bundled with the library."""
    content = (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
    )
    return re.findall(r"<html.*?</html>", content, flags=re.DOTALL)


def train_extractor(
    pages: DataFrame,
    hand_labelled: Iterable[str] | None = None,
    id_col: str = "page_id",
    html_col: str = "html",
    sample_pages: int = 300,
) -> LinearChainCRF:
    """Train a CRF on ``hand_labelled`` pages (default: the seed set) and a sample of about ``sample_pages`` pages.

    At most ``3 * sample_pages`` block sequences are collected to the driver, regardless of page length. Weak labels
    are down-weighted so they never outweigh manual labels in total. Null pages and sampled pages without content
    markup are skipped.
    """

    def build_weak_examples(
        html_batches: Iterator[list[bytes]],
    ) -> Iterator[list[tuple]]:
        for batch in html_batches:
            parsed = (parse_page(html.decode(errors="replace")) for html in batch)
            yield [
                (_build_examples(page, _infer_markup_labels(page)),) for page in parsed
            ]

    sample = sample_per_class(pages, F.lit("page"), F.col(id_col), sample_pages).select(
        html_col
    )
    schema = "examples array<struct<chain:array<string>,labels:array<boolean>>>"
    sequences = with_computed_columns(
        sample, encode_utf8(html_col), schema, build_weak_examples
    ).select(F.inline("examples"))
    sampled = sequences.orderBy(F.xxhash64("chain", "labels")).take(3 * sample_pages)

    parsed = map(
        parse_page, load_seed_pages() if hand_labelled is None else hand_labelled
    )
    manual = [
        example
        for page in parsed
        for example in _build_examples(page, _read_manual_labels(page))
    ]
    if not manual and not sampled:
        raise ValueError("there is no labelled page to learn from")
    sample_weights = [1.0] * len(manual) + [
        min(1.0, (len(manual) or len(sampled)) / len(sampled)) for _ in sampled
    ]
    chains, labels = zip(*manual, *sampled)
    return fit_crf(
        [_unpack_features(chain) for chain in chains], labels, sample_weights, _L2
    )


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, html_col: str = "html"
) -> DataFrame:
    """Add ``text``, ``n_blocks`` and ``n_main_blocks`` to each page, replacing existing columns with those names.

    ``text`` contains all main-content blocks in document order, separated by blank lines. It is empty if the page
    is null or has no main content. Pages are processed independently, so duplicate rows get the same text.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract(html: bytes) -> tuple[str, int, int]:
        page = parse_page(html.decode(errors="replace"))
        _, features = extract_block_features(page)
        main = [
            block.text
            for block, is_main in zip(
                page.blocks, broadcast_model.value.decode(features)
            )
            if is_main
        ]
        return "\n\n".join(main), len(page.blocks), len(main)

    schema = "text string, n_blocks int, n_main_blocks int"
    return with_computed_columns(
        pages,
        encode_utf8(html_col),
        schema,
        lambda batches: (map(extract, batch) for batch in batches),
    )


def _infer_markup_labels(page: Page) -> list[bool]:
    """Infer block labels from semantic markup. Return an empty list if no block is marked as content."""
    labels = [region in (ARTICLE, MAIN) for region in extract_block_features(page)[0]]
    return labels if any(labels) else []


def _read_manual_labels(page: Page) -> list[bool]:
    labels: dict[Element | None, str | None] = {None: "no"}
    for element in page.elements:
        labels[element] = element.attributes.get(
            _LABEL_ATTRIBUTE, labels[element.parent]
        )
    return [labels[block.element] == "yes" for block in page.blocks]


def _build_examples(
    page: Page, labels: list[bool]
) -> list[tuple[list[str], list[bool]]]:
    """Build labelled sequences with and without semantic markup, packing each block's features into one string."""
    variants = (
        [
            " ".join(sorted(block))
            for block in extract_block_features(page, ignore_semantics)[1]
        ]
        for ignore_semantics in (False, True)
    )
    return [
        (blocks[start : start + _CHAIN_BLOCKS], labels[start : start + _CHAIN_BLOCKS])
        for blocks in variants
        for start in range(0, len(labels), _CHAIN_BLOCKS)
    ]


def _unpack_features(blocks: list[str]) -> Chain:
    return [list(map(sys.intern, block.split(" "))) for block in blocks]
