"""All pages in this file are synthetic test data."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import make_prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.crf import LinearChainCRF, fit_crf, compute_marginals
from tillhouse.llm.html_blocks import parse_page
from tillhouse.llm.html_extraction import extract_main_text, train_extractor

SCHEMA = "page_id bigint, html string"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About"))
    + "</ul>"
)

# Layouts that do not appear in the training data.
LAYOUTS = {
    "semantic": "<header>{other}</header><nav>{menu}</nav><article>{main}<div class='advert'>{other}</div></article>"
    "<aside><article><p>{other}</p></article></aside><div class='userComments'><p>{long}</p></div><footer>{other}",
    "misnamed": "<nav>{menu}</nav><article class='post comments-open'>{main}</article><div><p>{long}</p></div>",
    "main": "<div>{other}</div><main>{main}<form><p>{other}</p></form></main><div><p>{long}</p></div>",
    "named": "<div id='header'>{other}</div><div class='cookie-notice'><p>{other}</p></div>"
    "<div class='story'>{main}</div><div class='sidebar'><p>{other}</p>{menu}</div>"
    "<div id='comments'><p>{long}</p></div>",
    "nameless": "<div>{menu}</div><div>{other}</div><div><div>{main}</div><div>{menu}</div></div><div>© {other}</div>",
    "table": "<table><tr><td>{menu}<td>{main}<tr><td>{other}</table>",
}


def extract_texts(spark, model, pages):
    result = extract_main_text(
        with_conflicting_columns(
            create_df(spark, SCHEMA, enumerate(pages)), "text", "n_blocks"
        ),
        model,
    )
    return [text for _, text in collect_sorted_rows(result, "page_id", "text")]


@pytest.fixture(scope="module")
def model(spark):
    """Return an extractor trained only on the seed pages, since none of these inputs can be auto-labelled."""
    return train_extractor(
        create_df(spark, SCHEMA, [(None, None), (1, ""), (1, "<p>plain")])
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 7):
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        labellings = np.array(list(product((0, 1), repeat=length)))
        weights = np.exp(
            [
                scores @ labels + sum(transitions[step] for step in pairwise(labels))
                for labels in labellings
            ]
        )
        model = LinearChainCRF(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert model.decode([[str(i)] for i in range(length)]) == list(
            labellings[weights.argmax()]
        )
        marginals, _ = compute_marginals(
            np.append(scores, [0, 0])[None],
            transitions,
            (np.arange(length + 2) < length)[None],
        )
        assert marginals[0, :length] == pytest.approx(
            weights @ labellings / weights.sum()
        )


def test_crf_learns_to_label_neutral_item_from_neighbours():
    sequences = [[[feature], ["neutral"], [feature]] for feature in ("on", "off")]
    labels = [[True] * 3, [False] * 3]
    assert (
        list(map(fit_crf(sequences, labels, [1, 1], l2=0.01).decode, sequences))
        == labels
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c<br>d &amp;lt; &#x1F600;&eacute;</p>", ["a bc d &lt; 😀é"]),
        ("<div>a<p>b<p>c</div>d<hr>e<ul><li>f<li>g</ul>", list("abcdefg")),
        (
            "<title>x</title><style>p{}</style><p>a<script>'</p>'</script>b<!-- <p>x --><svg><g>x</g></svg>c",
            ["abc"],
        ),
        ("<div hidden>x</div><p style='display: none'>x<p>a</span></table>b", ["ab"]),
        ("<![if x]>a<![nonsense b]>&#" + "9" * 5000 + ";", ["a�"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=["text", "unclosed", "unseen", "hidden", "corrupt", "deep"],
)
def test_parses_page_into_leaf_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(spark, model, layout):
    pages, articles = [], []
    for seed in range(20):
        title, *paragraphs = (
            make_prose(n_words, seed + n_words)
            for n_words in (5, 60, 2, 25, 90, 1 + seed)
        )
        main_html = f"<h1>{title}</h1>" + "".join(
            f"<p>{text}</p>" for text in paragraphs
        )
        pages.append(
            LAYOUTS[layout].format(
                main=main_html,
                menu=MENU,
                other=make_prose(9, seed),
                long=make_prose(400, seed),
            )
        )
        articles.append("\n\n".join([title, *paragraphs]))
    assert extract_texts(spark, model, pages) == articles


def test_empty_pages_yield_no_text_and_large_page_is_not_truncated(spark, model):
    paragraphs = [make_prose(10, seed) for seed in range(20_000)]
    large_page = "<article>" + "".join(f"<p>{text}" for text in paragraphs)
    assert extract_texts(
        spark, model, [None, "", f"<nav>{MENU}</nav>", MENU, large_page]
    ) == [*[""] * 4, "\n\n".join(paragraphs)]


def test_sample_extraction_accuracy_with_and_without_semantic_markup(spark, corpus_dir):
    def extract_reference_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.read_table(spark, corpus_dir, "pages")
    expected = {
        page_id: extract_reference_text(page)
        for page_id, page in collect_sorted_rows(pages, "page_id", "html")
    }
    assert (
        dict(
            collect_sorted_rows(
                queries.page_main_text(spark, corpus_dir), "page_id", "text"
            )
        )
        == expected
    )

    non_semantic_html = F.regexp_replace(
        "html", "<(/?)(?:article|nav|footer|div)[^>]*>", "<$1div>"
    )
    held_out = pages.filter("page_id % 2 = 1").withColumn("html", non_semantic_html)
    actual = collect_sorted_rows(
        extract_main_text(held_out, train_extractor(pages.filter("page_id % 2 = 0"))),
        "page_id",
        "text",
    )
    assert np.mean([text == expected[page_id] for page_id, text in actual]) > 0.95


def test_handles_empty_input(spark):
    assert extract_texts(spark, train_extractor(create_df(spark, SCHEMA, [])), []) == []
