"""Tests for separating article text from boilerplate in unseen layouts. All pages are synthetic."""

from itertools import product
from random import Random

import pytest

from quotewatch.llm.main_text import extract_main_text, fit_extractor, stock_extractor
from quotewatch.llm.main_text.dom import DomForest, Node
from quotewatch.llm.main_text.extraction import decode, extract_main_texts
from quotewatch.llm.main_text.layouts import training_pages
from tests.llm.support import (
    VERY_LONG_TEXT,
    collect_ordered,
    generate_text,
    create_indexed_df,
)

ONE, TWO, THREE, NOISE = (f"{generate_text(n, n)}." for n in (60, 45, 30, 25))
LINKS = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><nav>{LINKS}</nav></header><main><article><h1>Title</h1>
        <p>{ONE}<aside>{NOISE}</aside><p>{TWO}</p><p>Short.</p><p>{THREE}</p></article>
        <section id=comments><article><p>{NOISE * 6}</p></article></section></main><footer><p>{NOISE}</footer>""",
    "named": f"""<div id="cookieBanner">{NOISE}<button>OK</button></div><div class="page has-sidebar">
        <div class=post><h1>Title</h1><p>{ONE}</p><div class="ad-slot"><p>{NOISE}</p></div><p>{TWO}</p><p>Short.</p>
        <p>{THREE}</p></div><div class=sidebar><p>{NOISE}</p>{LINKS}</div><div class=comments>
        {f"<div class=comment><b>Name</b><p>{NOISE}</p></div>" * 12}</div></div>""",
    "anonymous": f"""<div class=a1>{LINKS}</div><div><div class=b7><h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>Short.</p>
        <p>{THREE}</p></div><div><h3>More</h3>{LINKS}</div></div><form><label>Mail</label><input></form>
        <div class=z>© 2025 Site</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{ONE}<br><br>{TWO}<br>Short.<br>{THREE}
        <tr><td colspan=2>© Site | <a href=/>Privacy</a></table>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_main_texts([LAYOUTS[layout]], stock_extractor()) == [
        f"Title {ONE} {TWO} Short. {THREE}"
    ]


def test_accuracy_on_held_out_layouts():
    pages = training_pages(300, seed=7)
    expected = [
        " ".join(node.text for node in DomForest([page]).nodes if node.label)
        for page in pages
    ]
    unlabelled = [page.replace("data-main", "data-other") for page in pages]
    assert sum(
        map(str.__eq__, extract_main_texts(unlabelled, stock_extractor()), expected)
    ) >= 0.85 * len(pages)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a<b>b</b> \n c<br>d&amp;&lt;p&gt;&#233;&nbsp;e", ["ab c d&<p>é e"]),
        ("<p><b>a<p>b</b>c</p>d</p>e<hr>f", ["a", "bc", "d", "e", "f"]),
        (
            "<p title='a>b'>x < y<!-- <p>no --></P><SCRIPT>'</p>no'</script ><style>no",
            ["x < y"],
        ),
        (
            "<div hidden><p>no</div><svg><text>no</text></svg><svg/><i style='display: none'>no</i>yes<a href='",
            ["yes"],
        ),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parsed_text_matches_browser_rendering(html, blocks):
    assert [node.text for node in DomForest([html]).nodes if node.text] == blocks


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + f"<article><p>{ONE}"
    long_page = f"<article><p>{VERY_LONG_TEXT}" + f"<p>{TWO}" * 3000
    boilerplate_page = f"<nav>{LINKS}</nav><div class=ad>{NOISE}</div><article></article><footer>{NOISE}</footer>"
    pages_df = create_indexed_df(
        spark,
        [None, "", "<", "<p></p>", boilerplate_page, nested_page, long_page],
        "html",
    )
    texts, n_chars = zip(
        *collect_ordered(
            extract_main_text(pages_df, stock_extractor()), "text", "n_chars"
        )
    )
    assert texts[:2] + texts[3:] == (
        "",
        "",
        "",
        "",
        ONE,
        VERY_LONG_TEXT + f" {TWO}" * 3000,
    )
    assert list(n_chars) == list(map(len, texts))


@pytest.mark.parametrize("seed", range(30))
def test_decode_returns_highest_scoring_consistent_labelling(seed):
    rng = Random(seed)
    parents = [-1, *(rng.randrange(i) for i in range(1, 9))]
    nodes = [
        Node(parent, "div", text="" if i in parents else "text")
        for i, parent in enumerate(parents)
    ]
    scores = [rng.gauss(0.3, 2) for _ in nodes]

    def is_consistent(mask: tuple[bool, ...]) -> bool:
        return all(
            mask[i] == any(keep for keep, parent in zip(mask, parents) if parent == i)
            for i in set(parents[1:])
        )

    candidates = filter(is_consistent, product([False, True], repeat=len(nodes)))
    assert tuple(decode(nodes, scores)) == max(
        candidates,
        key=lambda mask: sum(score for score, keep in zip(scores, mask) if keep),
    )


def test_fit_extractor_learns_custom_labels(spark):
    pages = [
        f'<p>{generate_text(30, n)}</p><aside data-main="1">{generate_text(5, n)}</aside>'
        for n in range(100)
    ]
    model = fit_extractor(create_indexed_df(spark, [*pages, None], "html"))
    assert extract_main_texts([f"<p>{ONE}</p><aside>this one</aside>"], model) == [
        "this one"
    ]
    with pytest.raises(ValueError, match="No training page"):
        fit_extractor(create_indexed_df(spark, [], "html"))
