import html
import itertools
import re
from collections import Counter

import numpy as np
import pytest

from martflow.llm import queries
from martflow.llm.html.dom import parse_pages
from martflow.llm.html.extraction import decode, extract_main_text, collect_page_texts
from martflow.llm.html.features import compute_node_features
from martflow.llm.html.layouts import generate_synthetic_pages
from martflow.llm.html.training import fit_model
from martflow.llm.html.trees import BoostedTrees
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.corpus import generate_text, with_conflicting_columns

ONE, TWO, THREE, NOISE = (generate_text(seed, 45) for seed in range(4))
ARTICLE = f"<h1>A title</h1><p>{ONE}</p><h2>More</h2><p>{TWO}<ul><li>first point<li>second point</ul><p>{THREE}</p>"
MAIN_TEXT = f"A title\n{ONE}\nMore\n{TWO}\nfirst point\nsecond point\n{THREE}"
MENU = "<ul>" + "<li><a href='/'>Home page</a></li>" * 5 + "</ul>"

# Handwritten for these tests, independently of the model's training pages.
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article><aside><p>{NOISE}</p></aside></main>",
    f"<div id=cookieNotice><p>{NOISE}</p></div><div class=post>{ARTICLE}<div class='ad'>{NOISE}</div></div>"
    f"<div id=comments>{f'<article><b>Ann</b><p>{NOISE}</p></article>' * 30}</div>",
    f"<div>{MENU}</div><div class=c7>{ARTICLE}</div>"
    f"<div>{f'<div><a href=u>Bo</a><p>{NOISE}</p></div>' * 3}</div><div>(c) Us",
    f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>Buy now</p>{MENU}</table>",
    f"<form><div class='page with-sidebar'><nav>{MENU}</nav><div id=story>{ARTICLE}</div><footer>{NOISE}</footer>",
]


def make_pages_df(spark, *rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", *rows)
    )


def word_f1(pages, model=None):
    expected, predicted = (
        dict(collect_sorted(df, "page_id", "text"))
        for df in (pages, extract_main_text(pages, model))
    )
    word_counts = [
        (Counter(expected[page_id].split()), Counter(predicted[page_id].split()))
        for page_id in expected
    ]
    return np.mean(
        [
            2 * (gold & pred).total() / (gold + pred).total() if gold or pred else 1
            for gold, pred in word_counts
        ]
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;&#233;&lt;p&gt; <p> e<br>f",
            "a bc d &é<p>\ne\nf",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><svg><svg></svg>s</svg>a',
            "a",
        ),
        (
            "</div><p title='a>b'>a <span class=ad>b</span> <label>c</label></i></p>d",
            "a b c\nd",
        ),
    ],
)
def test_text_is_unescaped_and_split_into_blocks(page, text):
    forest = parse_pages([page, page])
    assert collect_page_texts(forest, np.ones(len(forest.end), bool)) == [text, text]


def test_decode_finds_highest_scoring_consistent_labelling():
    forest = parse_pages(["<div><p>a</p><div><p>b</p>c</div></div>d"])
    rng = np.random.default_rng(1)
    masks = np.array(list(itertools.product([False, True], repeat=len(forest.end))))
    consistent_masks = masks[(masks <= masks[:, forest.parent]).all(axis=1)]
    for log_odds in rng.normal(size=(200, len(forest.end))):
        assert (
            decode(forest, log_odds)
            == consistent_masks[(consistent_masks @ log_odds).argmax()]
        ).all()


def test_page_features_are_independent_of_batch():
    page_features = compute_node_features(parse_pages(LAYOUTS[-1:]))
    batch_features = compute_node_features(parse_pages(["", *LAYOUTS]))
    assert list(page_features) == BoostedTrees.load().features
    assert all(
        (batch_features[name][-len(values) :] == values).all()
        for name, values in page_features.items()
    )


def test_extracts_articles_from_unseen_layouts(spark):
    extracted = extract_main_text(
        make_pages_df(
            spark, *((page_id, "u", page) for page_id, page in enumerate(LAYOUTS))
        )
    )
    assert collect_sorted(extracted, "page_id", "text") == [
        (page_id, MAIN_TEXT) for page_id in range(len(LAYOUTS))
    ]


def test_default_model_is_accurate_on_held_out_pages(spark):
    assert word_f1(generate_synthetic_pages(spark, 10**6, 400)) > 0.96


def test_model_can_be_fitted_saved_and_reloaded(spark, tmp_path):
    fit_model(
        generate_synthetic_pages(spark, 0, 200), max_pages=150, n_trees=3, depth=5
    ).save(tmp_path / "model.json")
    assert (
        word_f1(
            generate_synthetic_pages(spark, 10**6, 100),
            BoostedTrees.load(tmp_path / "model.json"),
        )
        > 0.85
    )


def test_query_returns_text_of_each_article_element(spark, source):
    def extract_article_text(page):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in collect_sorted(source.read("pages"))
    ]
    assert collect_sorted(queries.main_text(spark, source.path)) == [
        (*row, len(row[-1])) for row in expected
    ]


def test_handles_edge_case_pages(spark):
    long_page = "<article><h1>Long</h1>" + f"<p>{ONE}</p>" * 5000
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{MENU}</nav>"),
        (3, "u", long_page),
    ]
    rows += [
        (4, "u", f"<article>{ARTICLE}</article>" + "<div>" * 20_000 + "<![x <a href='")
    ]
    expected_texts = ["", "", "", "", "\n".join(["Long", *[ONE] * 5000]), MAIN_TEXT]
    expected = sort_rows((*row[:2], text) for row, text in zip(rows, expected_texts))
    assert collect_sorted(extract_main_text(make_pages_df(spark, *rows))) == expected
    assert extract_main_text(make_pages_df(spark)).count() == 0
