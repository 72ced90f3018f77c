"""Tests for wrapper induction on synthetic sites with known article text."""

import random

import pytest
from pyspark.sql import functions as F

from mealmart.llm.html_extraction import extract_main_text, extract_cohort_texts
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support.comparison import assert_same_rows

TERMS_BOILERPLATE = (
    "By reading on you accept all of our terms, which are long and never change. " * 9
)

# Layouts built from a common set of placeholders. Only the first uses fully semantic markup.
PAGE_TEMPLATES = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{links}</nav><div class='ad'>{advert}</div>"
        "<article><header><h1>{title}</h1></header>{body}<footer>Share this</footer></article>"
        "<section id='comments'>{comments}</section><aside>{advert}</aside><footer>{terms}</footer>"
    ),
    "meaningless names": (
        "<div class='kq'><div class='zx'>{links}</div><div class='ww'>{terms}</div>"
        "<div class='jv'><h1>{title}</h1><div class='yk'>Print this page</div>"
        "<div class='qp'>{body}</div><div class='vb'>{comments}</div></div>"
        "<div class='xr'>{advert}</div></div>"
    ),
    "bare divs": (
        "<div>{links}</div>{banner}<div><div><h1>{title}</h1>{body}<p>Follow us for more.</p></div>"
        "<div>{advert}</div></div><div><p>{terms}</p></div>"
    ),
    "teasers": (
        "<div class='a'><h1>{title}</h1><div class='b'>{body}</div><div class='ad'>{advert}</div>"
        "<div class='c'>{rest}</div></div><div class='d'><article><p>{advert}</article>"
        "<article><p>{advert} too</article></div>"
    ),
    "table": (
        "<form><table><tr><td class='l'>{links}<td class='m'><h1>{title}</h1>{body}"
        "<tr><td class='f'>Made with care</table></form>"
    ),
}


def make_page(rng, layout):
    """Generate a page and return its HTML and expected main text."""
    title = prose(rng, 5)
    paragraphs = [prose(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 7))]
    comment_template = (
        "<div class='u'><div class='n'>{}</div><div class='t'><p>{}</p></div></div>"
    )
    html_paragraphs = [f"<p>{text}" for text in paragraphs]
    split_index = 2 if "{rest}" in PAGE_TEMPLATES[layout] else 9
    html = PAGE_TEMPLATES[layout].format(
        title=title,
        body="".join(html_paragraphs[:split_index]) + "</p>",
        rest="".join(html_paragraphs[split_index:]),
        links="".join(
            f"<a href='/'>{prose(rng, 3)}</a> " for _ in range(rng.randint(3, 9))
        ),
        advert=prose(rng, 12),
        banner=rng.choice(["", "<div>Sale ends soon</div>"]),
        comments="".join(
            comment_template.format(prose(rng, 2), prose(rng, 40))
            for _ in range(rng.randint(0, 6))
        ),
        terms=TERMS_BOILERPLATE,
    )
    return f"<html><title>{title}</title><body>{html}", " ".join([title, *paragraphs])


@pytest.mark.parametrize("n_pages", [2, 3, 40])
@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_removes_boilerplate_and_preserves_article(layout, n_pages):
    rng = random.Random(n_pages)
    html_pages, articles = zip(
        *(make_page(rng, layout) for _ in range(n_pages)), strict=True
    )
    assert extract_cohort_texts(html_pages) == list(articles)


def test_template_detection_requires_multiple_pages():
    rng = random.Random(1)
    html_pages = [make_page(rng, "bare divs")[0] for _ in range(3)]
    assert "Follow us" in extract_cohort_texts(html_pages[:1])[0]
    assert "Follow us" not in extract_cohort_texts(html_pages)[0]


def test_preserves_article_in_duplicate_and_near_duplicate_pages():
    html, article = make_page(random.Random(1), "semantic")
    updated_pages = [
        html.replace("</p><footer>", f"<p>Update {n}</p><footer>") for n in range(8)
    ]
    assert extract_cohort_texts([html, html]) == [article, article]
    assert extract_cohort_texts(updated_pages) == [
        f"{article} Update {n}" for n in range(8)
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; simple &#x1F600; &eacute;", "plain & simple 😀 é"),
        ("<p>un<b>bro</b>ken<br>next\n\t line<p>second", "unbroken next line second"),
        (
            "<p>a<script>var s = '</p><p>no';</script>b<!-- <p>no --><style>p{}</style>",
            "ab",
        ),
        (
            "<article><ul><li>one<li>two</ul><p hidden>no</p>three</article>",
            "one two three",
        ),
        (
            "<article><p>in <span class='ad'>buy <span>it</span> now</span> out",
            "in out",
        ),
        ("<article><b><p>one</b> two</p></div><p>1 < 2<![odd]>", "one two 1 < 2"),
        ("<nav><a href='/'>Home</a></nav><footer>Bye</footer>", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_cohort_texts([html]) == [text]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_host_is_split_across_partitions(spark):
    rng = random.Random(2)
    layouts = ["bare divs"] * 300 + ["semantic", "table", "meaningless names"] * 4
    generated = [
        (f"https://{layout[:4]}.example/", *make_page(rng, layout))
        for layout in layouts
    ]
    pages = table(
        spark, "pages", [(n, url, html) for n, (url, html, _) in enumerate(generated)]
    )
    extracted = extract_main_text(pages, cohort_pages=16)
    expected = [(n, url, text, len(text)) for n, (url, _, text) in enumerate(generated)]
    assert_same_rows(extracted, expected)
    partition_counts = extracted.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < len(generated) / 2


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<h2>head</h2><p class='x'>é😀</p>" * 20_000
    long_text = " ".join(["head é😀"] * 20_000)
    cases = {
        (1, None, None): "",
        (2, "not a url", ""): "",
        (None, "HTTP://A.example:80/x", "<p>one</p>"): "one",
        (4, "http://b.example", long_page): long_text,
    }
    pages = with_conflicting_columns(
        table(spark, "pages", [*cases, *cases]), "host", "text", "cohort"
    )
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in cases.items()
    ]
    assert_same_rows(extract_main_text(pages), expected * 2)
    assert extract_main_text(pages.limit(0)).collect() == []
