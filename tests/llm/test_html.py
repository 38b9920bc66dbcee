"""Tests for main text extraction, using synthetic pages with known article text."""

import html
import re

import pytest

from shoptally.llm import queries
from shoptally.llm.html_extraction import extract_main_text
from shoptally.llm.html_templates import _compute_placements, infer_templates
from tests.llm.corpus import generate_prose
from tests.llm.models import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"


def article(n):
    return [
        generate_prose(5, n),
        *(
            generate_prose(3 + (7 * n + i) % 40, 1000 * n + i)
            for i in range(1, 2 + n % 5)
        ),
    ]


def make_unlabelled_page(n):
    """Build a page with no semantic tags or classes, so extraction must rely on the template."""
    title, *body = article(n)
    menu = "".join(
        f"<li><a href='/{i}'>{generate_prose(2, -n - i)}</a>" for i in range(5)
    )
    comments = "".join(
        f"<div class=q><div class=w>{generate_prose(1, -i)}</div><p>{generate_prose(60, -99 * n - i)}<p>Reply</div>"
        for i in range(n % 4)
    )
    offer = "<p class=z>Get three months for the price of one</p>" * (n % 2)
    return (
        f"<div class=a><ul>{menu}</ul></div>"
        f"<div class=b>We value your privacy. {generate_prose(80, -1)}</div>"
        f"<div class=c><h1>{title}</h1><div class=d><p>{body[0]}</p>"
        f"<div class=r>{generate_prose(30, -5 - n % 3)}</div>{offer}"
        f"{''.join(f'<p>{text}</p>' for text in body[1:])}<p>Thanks for reading!</p></div></div>"
        f"<div class=e>{comments}</div><div class=f>Page made in {n} ms</div>"
    )


def make_labelled_page(n):
    title, *body = article(n)
    return (
        f"<body class='has-sidebar'><header><h1>{generate_prose(2, -n)}</h1></header>"
        f"<nav>{generate_prose(9, -n)}</nav><form><div id=cookieNotice>{generate_prose(50, -2)}</div>"
        f"<main><article class='post comments-open'>"
        f"<header><h1>{title}</h1></header><div class=ad-slot>{generate_prose(20, -3)}</div>"
        f"{''.join(f'<section><p>{text}</section>' for text in body)}<button>Like</button>"
        f"<footer>Tags</footer></article></main></form><aside>{generate_prose(9, -4)}</aside>"
    )


def collect_extracted_text(table, rows):
    return {
        row.page_id: row.text
        for row in extract_main_text(table(rows, PAGES_SCHEMA)).collect()
    }


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    expected = []
    for page_id, url, markup in sample_rows("pages", "page_id", "url", "html"):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1])
        text = "\n\n".join(
            " ".join(html.unescape(p).split()) for p in parts if p.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.html_main_text(spark, sample_dir)) == to_multiset(
        expected
    )


def test_template_locates_article_without_semantic_markup(table):
    rows = [
        (n, f"https://Site.test:{n}/{n}", make_unlabelled_page(n)) for n in range(1, 41)
    ]
    rows += [
        (100 + n, "https://site.test/copy", make_unlabelled_page(7)) for n in range(60)
    ]
    expected = {n: "\n\n".join(article(n if n < 100 else 7)) for n, _, _ in rows}
    assert collect_extracted_text(table, rows) == expected


def test_extracts_full_articles_from_near_duplicate_pages(table):
    article_ids_by_host = {
        "twice": [*range(1, 13)] * 2,
        "often": [*range(1, 13)] * 6,
        "mostly-one": [*range(1, 13)] + [4] * 60,
        "only-one": [4] * 30,
    }
    rows, expected = [], {}
    for host, article_ids in article_ids_by_host.items():
        for n in article_ids:
            page = make_unlabelled_page(n).replace(f"in {n} ms", f"in {len(rows)} ms")
            if host == "only-one":
                page = page.replace(
                    generate_prose(30, -5 - n % 3),
                    generate_prose(30, -5 - len(rows) % 3),
                )
                page = page.replace("<p>Thanks for reading!</p>", "")
            expected[len(rows)] = "\n\n".join(article(n))
            rows.append((len(rows), f"http://{host}.test/{n}", page))
    assert collect_extracted_text(table, rows) == expected


@pytest.mark.parametrize("n_hosts", [1, 100])
def test_extracts_article_from_plain_divs_and_layout_tables(table, n_hosts):
    layouts = [
        "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div><p>{aside}</p><p>{menu}</p></div>",
        "<table><tr><td>{menu}<tr><td><p>{aside}<td><h1>{title}</h1>{body}<tr><td>{menu}</table>",
    ]
    rows = []
    for n in range(1, 21):
        title, *body = article(n)
        parts = {
            "menu": f"<a href=/>{generate_prose(3, -n)}</a>",
            "aside": generate_prose(50, -100 - n),
        }
        page = layouts[n % 2].format(
            title=title, body="<p>" + "<p>".join(body), **parts
        )
        rows.append((n, f"http://{n % 2}.{n % n_hosts}.test/", page))
    assert collect_extracted_text(table, rows) == {
        n: "\n\n".join(article(n)) for n, _, _ in rows
    }


@pytest.mark.parametrize("n_hosts", [1, 100])
def test_extracts_full_article_split_across_unlabelled_containers(table, n_hosts):
    layouts = [
        "<div><p>{aside}</div><h1>{0}</h1><div><p>{1}<p>{2}</div><div><p>{3}<p>{4}</div>",
        "<div><h1>{0}</h1><p>{1}</div><div><img></div><div><p>{2}<p>{3}</div><div><p>{4}</div>",
        "<table><tr><td><h1>{0}</h1><p>{1}<p>{2}<tr><td><p>{3}<p>{4}</table>",
    ]
    rows, expected = [], {}
    for n in range(1, 31):
        parts = [
            generate_prose(5, n),
            *(generate_prose(20 + n * i % 17, 1000 * n + i) for i in range(4)),
        ]
        page = layouts[n % 3].format(*parts, aside=generate_prose(15, -n))
        rows.append(
            (n, f"http://{n % 3}.{n % n_hosts}.test/", f"{page}<div><p>{n} ms</div>")
        )
        expected[n] = "\n\n".join(parts)
    assert collect_extracted_text(table, rows) == expected


def test_keeps_article_sections_and_removes_trailing_comments(table):
    rows, expected = [], {}
    for n in range(1, 21):
        title, *body = article(n)
        sections = [
            (generate_prose(3, -9 * n - i), generate_prose(20, -999 * n - i))
            for i in range(n % 3)
        ]
        page = f"<div class=a><h1>{title}</h1><p>{'<p>'.join(body)}"
        page += "".join(
            f"<div class=s><h2>{heading}</h2><p>{text}</div>"
            for heading, text in sections
        )
        page += "".join(
            f"<div class=k>u{i}<p>{generate_prose(60, -77 * n - i)}</div>"
            for i in range(n % 4)
        )
        rows.append((n, "http://site.test/", page))
        expected[n] = "\n\n".join(
            [title, *body, *(part for section in sections for part in section)]
        )
    assert collect_extracted_text(table, rows) == expected


@pytest.mark.parametrize("n_hosts", [1, 100])
def test_blog_layouts(table, n_hosts):
    site_header = "<div class=t><h1>A made-up blog</h1>{menu}<p>{teaser}</div>"
    layouts = [
        site_header + "<div class=c><h2>{title}</h2>{body}</div>",
        site_header + "<h2>{title}</h2><div class=c>{body}</div>",
        site_header + "<article><h2>{title}</h2>{body}</article>",
        "<div class=c><h1>{title}</h1>{body}</div><div class=e>{boxed}</div>",
        "<div class=c><h1>{title}</h1>{body}</div><div class=e><ol>{listed}</ol></div>",
        "<article><h1>{title}</h1>{body}<section>{boxed}</section></article>",
        "<form><nav>{menu}</nav><div class=c><h2>{title}</h2>{body}</div></form>",
        "<div class=page-with-sidebar><div><h2>{title}</h2>{body}</div><aside>{teaser}</aside>",
    ]
    rows, expected = [], {}
    for n in range(1, 12 * len(layouts)):
        title, *body = *article(n), generate_prose(40, -n)
        comments = [
            (generate_prose(2, -7 * n - i), generate_prose(90, -999 * n - i))
            for i in range(2 + n % 3)
        ]
        page = layouts[n % len(layouts)].format(
            title=title,
            body="".join(f"<p>{text}</p>" for text in body),
            menu="<ul>"
            + "".join(f"<li><a href=/{i}>Part {i}</a>" for i in range(4))
            + "</ul>",
            teaser=generate_prose(8, -5000 - n),
            boxed="".join(
                f"<div class=q><p>{text}</p>{author}</div>" for author, text in comments
            ),
            listed="".join(
                f"<li><b>{author}</b> says:<p>{text}</li>" for author, text in comments
            ),
        )
        rows.append((n, f"http://{n % len(layouts)}.{n % n_hosts}.test/", page))
        expected[n] = "\n\n".join([title, *body])
    assert collect_extracted_text(table, rows) == expected


def test_keeps_lists_figures_and_code_inside_article(table):
    a, b, c = (generate_prose(30, seed) for seed in range(3))
    endings = {
        f"<ol><li>One<p>{b}<li>Two<p>{c}</ol>": ["One", b, "Two", c],
        f"<div><p>{b}<ol><li>One<p>{c}<li>Two<p>{c}</ol></div>": [
            b,
            "One",
            c,
            "Two",
            c,
        ],
        f"<section><h4>Part</h4><p>{b}<p class=n>Note</section>"
        * 2: ["Part", b, "Note"]
        * 2,
        f"<div class=x><p>{b}<p>So.</div><div class=x><p>{c}<p>So.</div>": [
            b,
            "So.",
            c,
            "So.",
        ],
        f"<div class=x><p>{b}<figure><figcaption>Map</figure></div>"
        * 2: [b, "Map"]
        * 2,
        "<pre>n = 1 <span class=code-comment># one</span></pre>": ["n = 1 # one"],
    }
    rows = [
        (n, None, f"<article><h1>Title</h1><p>{a}{ending}")
        for n, ending in enumerate(endings)
    ]
    expected = ["\n\n".join(["Title", a, *blocks]) for blocks in endings.values()]
    assert collect_extracted_text(table, rows) == dict(enumerate(expected))


def test_removes_labelled_boilerplate_with_or_without_template(table):
    rows = [
        (n, f"http://{n if n < 9 else 'large'}.test/", make_labelled_page(n))
        for n in range(1, 30)
    ]
    assert collect_extracted_text(table, rows) == {
        n: "\n\n".join(article(n)) for n, _, _ in rows
    }


def test_shared_article_text_is_not_treated_as_boilerplate(table):
    texts = {
        n: [*article(n), *["A much quoted line."] * (n % 3 > 0)] for n in range(1, 30)
    }
    texts |= {n: [*article(4), f"Version {n}."] for n in range(100, 105)}
    rows = [
        (n, f"http://{n // 100}.test/{n}", f"<article><p>{'<p>'.join(text)}</article>")
        for n, text in texts.items()
    ]
    assert collect_extracted_text(table, rows) == {
        n: "\n\n".join(text) for n, text in texts.items()
    }


def test_handles_edge_case_markup_and_rows(table):
    cases = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "just  text, 1 < 2": "just text, 1 < 2",
        "<P title='a>b'>x&amp;y&#233;&#x1F600;\n <B>bo</B>ld<br>on<br> <br>next": (
            "x&yé😀 bold on\n\nnext"
        ),
        "<title>t</title><script>'</p>'</script><p>a<!-- <p>b --></i><style>p{}</style>c": "ac",
        "<p>a<span hidden>b</span><svg/> c<ul><li>d<li>e</ul><table><tr><td>f<td>g": (
            "a c\n\nd\n\ne\n\nf\n\ng"
        ),
        "<p>cut <a href='": "cut",
        "<div>" * 5000 + "deep": "deep",
        "<p>&#" + "9" * 5000 + ";": "�",
        "<p>long" * 20_000: "\n\n".join(["long"] * 20_000),
    }
    rows = [(n, f"http://{n}.test", markup) for n, markup in enumerate(cases)]
    rows += [(None, None, "a"), (1, "no url", "a"), (1, "no url", "a")]
    expected = [
        (n, url, text := cases.get(markup, "a"), len(text)) for n, url, markup in rows
    ]
    assert to_multiset(extract_main_text(table(rows, PAGES_SCHEMA))) == to_multiset(
        expected
    )


def test_valid_classes_form_single_tree(table):
    pages = table(
        [(n, "http://site.test/", make_unlabelled_page(n)) for n in range(1, 21)],
        PAGES_SCHEMA,
    )
    [template] = infer_templates(pages).collect()
    [root] = [c for c in template.classes if c.parent is None]
    [comments] = [c for c in template.classes if c.is_record]
    assert comments.parent == root.vector
    assert {c.parent for c in template.classes} <= {
        None,
        *(c.vector for c in template.classes),
    }


def test_overlapping_or_inconsistently_ordered_class_has_no_placement():
    class_by_token = {1: 10, 2: 10, 3: 30, 4: 30}
    assert _compute_placements([1, 3, 4, 3, 4, 2], class_by_token)[30][0] == 10
    assert _compute_placements([1, 3, 2, 4], class_by_token)[30] == (None, None)
    assert _compute_placements([1, 3, 4, 4, 3, 2], class_by_token)[30] == (None, None)


def test_empty_input(table):
    assert collect_extracted_text(table, []) == {}
