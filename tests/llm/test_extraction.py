"""Message passing against enumeration, and extraction from hand-written pages, which are made up for the tests."""

import html
import re
from itertools import product

import numpy as np
import pytest

from proofmill.llm import queries
from proofmill.llm.extraction import (
    ExtractorSettings,
    extract_main_text,
    fit_extractor,
    pseudo_label_pages,
)
from proofmill.llm.page_layouts import practice_page
from proofmill.llm.tree_model import Forest, TreeModel
from tests.llm.support import with_conflicting_columns
from tests.models.common import table
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

FIRST_PARAGRAPH = "The council met on Monday and agreed, after a long debate, to repair the old bridge before the winter."
SECOND_PARAGRAPH = "Work starts in May. Until then lorries must take the ring road, which adds some twenty minutes to a trip."
READER_COMMENT = "I have crossed that bridge for thirty years and nobody ever listened, so I will believe it when I see it."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
ARTICLE_TEXT = f"Bridge saved\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"

PAGES = {
    "semantic": f"""<header><a href=/>The Daily</a><nav>{MENU_HTML}</nav></header><main><article><h1>Bridge saved</h1>
        <p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy two mattresses, get one free.</div><p>{SECOND_PARAGRAPH}</article>
        <section id=comments><h2>3 comments</h2>{f"<article><p>{READER_COMMENT}</article>" * 3}</section></main>
        <aside><p>{READER_COMMENT}</aside><footer>&copy; The Daily</footer>""",
    "named": f"""<div id=cookieNotice><p>We use cookies to improve this site.</p><button>OK</button></div>
        <div class="page has-sidebar"><div class=topNav>{MENU_HTML}</div><div class=post><h1>Bridge saved</h1>
        <div class=post-body><p>{FIRST_PARAGRAPH}</p><form><p>Get our newsletter</p><input></form><p>{SECOND_PARAGRAPH}</p></div>
        <div class=share><a href=/f>Share</a></div></div><div class=sidebar><h3>About</h3><p>{READER_COMMENT}</div></div>""",
    "opaque": f"""<div class=a1>{MENU_HTML}</div><div class=b2><div class=c3><h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class=d4>{f"<div class=e5><b>Sam</b><p>{READER_COMMENT}</div>" * 4}</div></div>
        <div class=f6>All rights reserved.</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td><h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</table>
        <div class=footer>Contact us</div>""",
    "classed": f"""<div class=q1>{MENU_HTML}</div><div class=q2><h1 class=q3>Bridge saved</h1><p class=lead>{FIRST_PARAGRAPH}
        <p class=q4>{SECOND_PARAGRAPH}</div><div class=q5>All rights reserved.</div>""",
    "wrapped": f"""<nav>{MENU_HTML}</nav><article><header><h1>Bridge saved</h1></header><div class=u><p>{FIRST_PARAGRAPH}</div>
        <div class=promo><p>{READER_COMMENT}</div><div class=u><p>{SECOND_PARAGRAPH}</div></article>""",
    "bare": f"""<div>{MENU_HTML}</div><div><h1>Bridge saved</h1>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div><h3>Comments</h3>{f"<div><p>{READER_COMMENT}</div>" * 3}</div><div>All rights reserved.</div>""",
    "flat": f"""<nav>{MENU_HTML}</nav><h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <div class=comments>{f"<p>{READER_COMMENT}" * 9}</div><footer>All rights reserved.</footer>""",
    "outweighed": f"""<div class=k1>{MENU_HTML}</div><div class=k2><h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class=k3><h3>Readers write</h3>{f"<p>{READER_COMMENT}" * 9}</div>""",
    "subtitled": f"""<div id=header><h1>The Daily</h1>{MENU_HTML}</div><div id=content><h2>Bridge saved</h2><p>{FIRST_PARAGRAPH}
        <p>{SECOND_PARAGRAPH}</div><div id=footer><p>{READER_COMMENT}</div>""",
    "inline": f"""<title>Other</title><article><h1>Bri<b>dge</b>&nbsp;\n sav&#101;d </h1>
        <script>x = "<p>no</p>"</script>
        <p>{FIRST_PARAGRAPH.replace(" and ", "<br>and <!-- no --><a href=/x>").replace(",", "</a>,", 1)}<style>p {{}}</style>
        <p hidden>no<p style="display: none">no<p>{SECOND_PARAGRAPH}""",
    "deep": "<span>" * 3000
    + f"<nav>{MENU_HTML}</nav><article><h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
}


def create_pages_df(spark, pages):
    return with_conflicting_columns(
        spark.createDataFrame(list(pages), "name string, html string").selectExpr(
            "*", "1 AS text"
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(pseudo_label_pages(create_pages_df(spark, [])))


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, -1, 5])
    forest = Forest(
        parents, np.array([0, 1, 1, 2, 2, 0, 1]), rng.integers(0, 4, (7, 2))
    )
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    labellings = np.array(list(product(range(3), repeat=7)))
    counts = np.zeros((len(labellings), 7, 3))
    for feature_counts, labels in zip(counts, labellings):
        np.add.at(feature_counts, (forest.features, labels[:, None]), 1)
        np.add.at(
            feature_counts, (4 + labels[parents[parents >= 0]], labels[parents >= 0]), 1
        )
    potentials = np.exp(
        np.tensordot(counts, np.vstack((model.node_weights, model.edge_weights)))
    )
    assert model.marginals(forest)[0] == pytest.approx(
        np.average(np.eye(3)[labellings], axis=0, weights=potentials)
    )
    assert model.gradient(forest, labellings[100]) == pytest.approx(
        counts[100] - np.average(counts, axis=0, weights=potentials)
    )


def test_extracts_article_from_every_layout(spark, model):
    assert collect_by_key(
        extract_main_text(create_pages_df(spark, PAGES.items()), model), "name", "text"
    ) == dict.fromkeys(PAGES, ARTICLE_TEXT)


def test_keeps_article_text_with_misleading_attributes_or_links_and_drops_ads(
    spark, model
):
    def build_page(body, before="", after="", main="<main>"):
        article = (
            f"<article><h1>Bridge saved</h1><p>{FIRST_PARAGRAPH}</p>{body}</article>"
        )
        return f"<nav>{MENU_HTML}</nav>{before}{main}{article}</main>{after}"

    link_text = "the full report of the county engineers on the state of the old bridge"
    dialog = "<p>We use cookies."
    sections = f"<section id=discussion><p>{SECOND_PARAGRAPH}</section><section id=legal-background><p>{READER_COMMENT}</section>"
    headings = f"<h2 id=social-impact>Impact</h2><p>{SECOND_PARAGRAPH}<h2 id=side-effects>Effects</h2><p>{READER_COMMENT}"
    comment_thread = f"<section id=discussion><h2>Discussion</h2>{f'<div><b>Sam</b><p>{READER_COMMENT}</div>' * 3}</section>"
    cases = {
        build_page(sections): f"{ARTICLE_TEXT}\n{READER_COMMENT}",
        build_page(
            sections.replace("<p>", "<h2>Part</h2><p>")
        ): f"Bridge saved\n{FIRST_PARAGRAPH}\nPart\n{SECOND_PARAGRAPH}\nPart\n{READER_COMMENT}",
        build_page(
            headings
        ): f"Bridge saved\n{FIRST_PARAGRAPH}\nImpact\n{SECOND_PARAGRAPH}\nEffects\n{READER_COMMENT}",
        build_page(
            f"<p>{SECOND_PARAGRAPH}",
            f"<div role=dialog>{dialog}</div>",
            main="<main aria-hidden=true>",
        ): ARTICLE_TEXT,
        build_page(
            f"<p>See <a href=/r>{link_text}</a>.<p>{SECOND_PARAGRAPH}"
        ): f"Bridge saved\n{FIRST_PARAGRAPH}\nSee {link_text}.\n{SECOND_PARAGRAPH}",
        build_page(
            f"<p>{SECOND_PARAGRAPH.replace('May.', 'May. <span class=ad>Buy mattresses!</span>')}"
        ): ARTICLE_TEXT,
        build_page(
            f"<script src=x />track('reader')</script><p>{SECOND_PARAGRAPH}"
        ): ARTICLE_TEXT,
        build_page(f"<p>{SECOND_PARAGRAPH}", after=comment_thread): ARTICLE_TEXT,
    }
    assert (
        collect_by_key(
            extract_main_text(create_pages_df(spark, zip(cases, cases)), model),
            "name",
            "text",
        )
        == cases
    )


def test_empty_input_returns_no_rows(spark, model):
    assert extract_main_text(create_pages_df(spark, []), model).collect() == []


def test_edge_case_pages_return_full_or_empty_text(spark, model):
    paragraphs = [f"😀 {FIRST_PARAGRAPH} {number}" for number in range(12_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<![x <", ""),
        (f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>", ""),
    ]
    cases += [
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (f"<p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH),
        (f"<article><p>{'<p>'.join(paragraphs)}", "\n".join(paragraphs)),
    ]
    pages_df = create_pages_df(spark, ((text, page) for page, text in cases))
    result_df = extract_main_text(pages_df, model)
    assert result_df.columns == [*pages_df.columns, "n_chars"]
    assert_same_rows(
        collect_rows(result_df.select("name", "text", "n_chars")),
        [dict(name=text, text=text, n_chars=len(text)) for _, text in cases],
    )


def test_extracts_most_held_out_synthetic_pages_exactly_with_informative_markup(
    spark, model
):
    pages = (
        practice_page(seed, ("semantic", "named"))[::-1]
        for seed in range(10_000, 10_200)
    )
    assert (
        extract_main_text(create_pages_df(spark, pages), model)
        .filter("text = name")
        .count()
        >= 180
    )


def test_precision_and_recall_are_high_with_uninformative_markup(spark, model):
    pages = (
        practice_page(seed, ("opaque", "bare"))[::-1] for seed in range(10_000, 10_200)
    )
    lines_df = extract_main_text(create_pages_df(spark, pages), model).selectExpr(
        r"split(name, '\n') a", r"split(text, '\n') b"
    )
    length_exprs = (
        f"sum(length(array_join({lines_expr}, '')))"
        for lines_expr in ("array_intersect(a, b)", "a", "b")
    )
    matched_chars, expected_chars, extracted_chars = lines_df.selectExpr(
        *length_exprs
    ).first()
    assert matched_chars >= 0.95 * max(expected_chars, extracted_chars)


def test_training_labels_override_markup_conventions(spark):
    labelled_rows = [
        (
            f"<article><p>{READER_COMMENT} {n}</article><aside><p>{FIRST_PARAGRAPH}</aside>",
            FIRST_PARAGRAPH,
        )
        for n in range(30)
    ]
    invalid_rows = [(None, "text"), ("<p>text", None), ("<p>text", "other")]
    fitted_model = fit_extractor(
        spark.createDataFrame(labelled_rows + invalid_rows, "html string, text string"),
        ExtractorSettings(practice_pages=0),
    )
    assert (
        extract_main_text(
            create_pages_df(spark, [("", labelled_rows[0][0])]), fitted_model
        )
        .first()
        .text
        == FIRST_PARAGRAPH
    )


def test_pseudo_labels_only_pages_with_unambiguous_markup(spark):
    assert {
        row.html: row.text
        for row in pseudo_label_pages(create_pages_df(spark, PAGES.items())).collect()
    } == {
        PAGES["inline"]: ARTICLE_TEXT,
        PAGES["deep"]: ARTICLE_TEXT,
    }


def test_query_returns_article_text_for_each_page(spark, larger_sample):
    def build_expected_row(page):
        blocks = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        return page | dict(text=text, n_chars=len(text))

    assert_same_rows(
        collect_rows(queries.main_text(spark, larger_sample)),
        list(map(build_expected_row, table(larger_sample, "pages"))),
    )
