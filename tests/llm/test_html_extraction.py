"""HTML extraction tests. All pages, including their comments and malformed markup, are synthetic."""

import random
import re
from collections import Counter
from html import unescape

import pytest
from pyspark.sql.functions import lit

from capcurve.llm import html_extraction
from capcurve.llm.html_extraction import extract_main_text, infer_wrappers, main_texts
from tests.llm.corpus import LONG_TEXT, PAGES_SCHEMA, generate_text, write_tables
from tests.support import make_df, read_raw_rows, values

PAGE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{notice}</div><main>
        <article><header><h1>{title}</h1></header>{first}<div class="ad">{advert}</div>{rest}</article>
        <section id="comments">{comments}</section></main><aside><p>{side}</p></aside>
        <form><label>Search</label><input></form><footer>{notice}</footer>""",
    "named": """<div id="menu">{menu}</div><div class="page has-sidebar"><div class="post-body"><h1>{title}</h1>
        {first}{rest}<div class="share">{menu}</div></div><div class="sidebar"><p>{side}</p></div></div>
        <div class="commentList">{comments}</div><div id="footer">{notice}</div>""",
    "opaque": """<div class="q1">{menu}</div>{maybe_notice}<div class="q2"><h1>{title}</h1><div class="q3">{first}
        <div class="q4">{notice}</div>{rest}</div><div class="q5">{comments}</div></div>
        <div class="q6"><p>{side}</p>{menu}</div><div class="q7"><p>{notice}</p></div>""",
    "bare": """<div>{menu}</div>{maybe_notice}<div><h1>{title}</h1>{first}{rest}</div><div>{comments}</div>
        <div><p>{notice}</p></div>""",
    "nested": """<div class="r1">{menu}</div><div class="r2"><h1>{title}</h1>{first}{rest}
        <div class="r3">{comments}</div></div><div class="r4">{side}</div>""",
    "split": """<div>{menu}</div><section><h1>{title}</h1><div>{first}</div><div><a href="/buy">{advert}</a></div>
        <div>{rest}</div><div><h3>2 Comments</h3><p>{side}</p><p>{advert}</p></div></section>""",
    "sections": """<div>{menu}</div><div><h1>{title}</h1>{first}<section>{rest}</section></div><div>{side}</div>""",
    "lead": """<div class="s1"><h1>{title}</h1>{first}<div class="s2">{rest}</div></div><div>{comments}</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}
        <tr><td>{notice}</table></form>""",
}
UTILITY_CLASSES = " ".join(f"aa-utility-{letter}" for letter in "abcdefghijkl")
# Layouts where article markup resembles boilerplate, or static template text resembles article content.
MISLEADING_TEMPLATES = {
    "comments open": """<nav>{menu}</nav><article class="post comments-open"><h2>{title}</h2>{first}{rest}</article>
        <div class="post-comments">{comments}</div>""",
    "in a form": """<form><div>{menu}</div><article class="post comments-open"><h2>{title}</h2>{first}{rest}</article>
        <div class="sidebar"><p>{side}</p></div></form>""",
    **{
        name: f'<h1>{{title}}</h1><div class="{name}">{{first}}{{rest}}</div><div id="comments">{{comments}}</div>'
        for name in (
            "entry-content share-enabled",
            "story ad-free",
            "content sidebar-left",
            "widget",
        )
    },
    "long comments": """<div><h1>{title}</h1>{first}{rest}</div><div class="comments">{rest}{rest}{rest}{rest}</div>""",
    "closing line": "<article><h1>{title}</h1>{first}{rest}<p>Subscribe for more stories like this.</p></article>",
    "varying class": """<div class="story by-{author}"><h1>{title}</h1>{first}<div>{notice}</div>{rest}</div>""",
    "long classes": f"""<div class="{UTILITY_CLASSES} y"><h1>{{title}}</h1>{{first}}{{rest}}</div>
        <div class="{UTILITY_CLASSES} z"><p>{{side}}</p></div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with the given layout."""
    rng = random.Random(seed)

    def make_sentence(min_words: int, max_words: int) -> str:
        return generate_text(
            rng.randrange(10**9), rng.randint(min_words, max_words), line_words=1000
        )

    title = make_sentence(3, 8)
    paragraphs = [make_sentence(25, 70) for _ in range(rng.randint(2, 7))]
    comments = (
        f"<div><span>{make_sentence(1, 2)}</span><p>{make_sentence(20, 90)}</p></div>"
        for _ in range(rng.randint(0, 9))
    )
    parts = {
        "menu": f"<ul>{''.join(f'<li><a href=/{i}>{make_sentence(1, 3)}</a>' for i in range(rng.randint(3, 9)))}</ul>",
        "notice": generate_text(0, 30),
        "maybe_notice": rng.choice(["", f"<div>{generate_text(1, 40)}</div>"]),
        "title": title,
        "first": f"<p>{paragraphs[0]}</p>",
        "rest": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        "advert": make_sentence(5, 20),
        "side": make_sentence(10, 50),
        "comments": "".join(comments),
        "author": f"{seed}x",
    }
    body = (PAGE_TEMPLATES | MISLEADING_TEMPLATES)[layout].format(**parts)
    html = f"<html><head><title>{title}</title></head><body>{body}</body></html>"
    return html, " ".join([title, *paragraphs])


def test_mismatches_become_slots_optional_parts_and_repeated_groups(spark):
    pages = [
        "<h1>Shop</h1><ul><li>a</ul><dl><dt>k<dd>1<dt>l<dd>2</dl>",
        "<h1>Shop</h1><div class=note>Sale</div><ul><li>b<li>c</ul><dl><dt>m<dd>3<dt>n<dd>4<dt>o<dd>5</dl>",
    ]
    rows = [(i, f"http://me@Shop.example:80/{i}", html) for i, html in enumerate(pages)]
    assert values(
        infer_wrappers(make_df(spark, rows, PAGES_SCHEMA)), "host", "n_pages", "pattern"
    ) == [
        (
            "shop.example",
            2,
            '<h1>"Shop"</h1>(<div.note>"Sale"</div>)?<ul>(<li>#text</li>)+</ul>'
            "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>",
        )
    ]


@pytest.mark.parametrize(("partitions", "broadcast_bytes"), [(1, 1 << 20), (7, 0)])
def test_extracts_all_layouts_on_separate_and_shared_hosts(
    spark, monkeypatch, partitions, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    layout_hosts = [
        (layout, host)
        for layout in PAGE_TEMPLATES
        for host in (layout, "shared")
        for _ in range(15)
    ]
    cases = [make_page(layout, seed) for seed, (layout, _) in enumerate(layout_hosts)]
    rows = [
        (i, f"https://{host}.example/{i}", html)
        for i, ((_, host), (html, _)) in enumerate(zip(layout_hosts, cases))
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA).repartition(partitions)
    texts = values(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")
    assert [layout_hosts[i] for i, text in texts if text != cases[i][1]] == []
    assert len(texts) == len(rows)


def test_host_wrapper_overrides_misleading_markup(spark):
    cases = [
        (layout, *make_page(layout, seed))
        for layout in MISLEADING_TEMPLATES
        for seed in range(12)
    ]
    rows = [
        (i, f"https://{layout.replace(' ', '-')}.example", html)
        for i, (layout, html, _) in enumerate(cases)
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA)
    texts = values(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")
    assert len(texts) == len(rows)
    assert Counter(cases[i][0] for i, text in texts if text != cases[i][2]) == {}


def test_extracts_mixed_block_articles_with_partition_independent_wrappers(
    spark, monkeypatch
):
    monkeypatch.setattr(html_extraction, "PAGES_PER_MERGE", 50)
    monkeypatch.setattr(html_extraction, "MERGE_FAN_IN", 2)
    content = ["<p>{}</p>"] * 4 + [
        "<h2>{}</h2>",
        "<div>{}</div>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    content += ["<figure><figcaption>{}</figcaption></figure>", "<div><p>{}</p></div>"]
    boilerplate = [
        "<div>Advertisement</div>",
        "<div><a href=/more>{}</a></div>",
        "<ul><li><a href=/more>{}</a></ul>",
    ]

    def make_mixed_page(seed: int) -> tuple[str, str]:
        rng = random.Random(seed)
        templates = [
            "<h1>{}</h1>",
            content[0],
            *rng.choices(content + boilerplate, k=rng.randint(5, 25)),
        ]
        blocks = [
            (template, generate_text(rng.randrange(10**9), rng.randint(5, 25)))
            for template in templates
        ]
        html = f"<nav>Home</nav><article>{''.join(template.format(text) for template, text in blocks)}</article>"
        return html, " ".join(
            text for template, text in blocks if template not in boilerplate
        )

    cases = list(map(make_mixed_page, range(200)))
    wrappers = set()
    for partitions in (1, 7, 211):
        rows = [(i, "http://a.example", html) for i, (html, _) in enumerate(cases)]
        pages = make_df(spark, rows, PAGES_SCHEMA).repartition(partitions)
        inferred = infer_wrappers(pages).checkpoint()
        wrappers.add(bytes(inferred.first().wrapper))
    assert len(wrappers) == 1
    assert values(extract_main_text(pages.coalesce(4), inferred), "text") == sorted(
        text for _, text in cases
    )


def test_preserves_text_shared_by_duplicates_and_near_duplicates(spark):
    shared = [generate_text(seed, 20) for seed in range(3)]
    articles = {
        "near": [[*shared, f"Edition {n}."] for n in range(9)],
        "copies": [shared] * 30 + [[generate_text(9, 25)] * 40],
    }
    articles["licence"] = [
        [generate_text(n, 25), generate_text(-n, 25), *shared[: n % 2]]
        for n in range(10, 30)
    ]
    cases = [
        (host, paragraphs)
        for host, host_articles in articles.items()
        for paragraphs in host_articles
    ]
    rows = [
        (i, f"http://{host}.example", f"<article><p>{'<p>'.join(paragraphs)}")
        for i, (host, paragraphs) in enumerate(cases)
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA)
    texts = values(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")
    assert texts == [
        (i, " ".join(paragraphs)) for i, (_, paragraphs) in enumerate(cases)
    ]


def test_alignment_score_matches_dynamic_programming_reference():
    def score_pair(left: tuple, right: tuple) -> int:
        return (left[:3] == right[:3]) * (
            1 + (left == right) + (not left[3].isdisjoint(right[3]))
        )

    rng = random.Random(0)
    shapes = [
        (tag, "", "", frozenset(children))
        for tag in "ab"
        for children in ("", "x", "y", "xy")
    ]
    for _ in range(1000):
        left, right = (rng.choices(shapes, k=rng.randrange(10)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_shape in left:
            prev_row, row = row, [0]
            for j, right_shape in enumerate(right):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + score_pair(left_shape, right_shape),
                    )
                )
        pairs = html_extraction._align_siblings(
            left, html_extraction._index_shape_positions(right)
        )
        assert list(pairs) == sorted(pairs) and list(pairs.values()) == sorted(
            set(pairs.values())
        )
        assert sum(score_pair(left[i], right[j]) for i, j in pairs.items()) == row[-1]


def test_wrapper_finds_short_article_missed_by_single_page_extraction(spark):
    def make_html(story: str) -> str:
        return f"<div class=a><p>{generate_text(0, 60)}</p></div><div class=b><p>{story}</p></div>"

    rows = [
        (i, "http://a.example", make_html(generate_text(i, 40))) for i in range(2, 9)
    ]
    pages = make_df(
        spark,
        [
            (0, "http://a.example", make_html("Brief.")),
            (1, None, make_html("Brief.")),
            *rows,
        ],
        PAGES_SCHEMA,
    )
    (_, with_host), (_, without_host), *_ = values(
        extract_main_text(pages, infer_wrappers(pages)), "page_id", "text"
    )
    assert with_host == "Brief." != without_host


def make_page_with_notice(
    seed: int, notice: str = "a", story: str = "b"
) -> tuple[str, str]:
    """Return (HTML, article text) for a page led by a longer static notice, detectable only across a host's pages."""
    text = generate_text(seed + 1, 40, line_words=1000)
    return (
        f"<div class='{notice}'><p>{generate_text(0, 60)}</p></div><div class='{story}'><p>{text}</p></div>",
        text,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_host_template_is_robust_to_wide_pages_and_many_variants(spark, partitions):
    def make_divs(count: int, inner_html: str) -> str:
        return "".join(f"<div class=c{i}>{inner_html}</div>" for i in range(count))

    typical_pages = [make_page_with_notice(i) for i in range(20)]
    pages_by_host = {
        "wide": [
            (make_divs(129, "<p>x</p>"), None),
            *typical_pages,
            *(make_page("opaque", seed) for seed in range(15)),
        ],
        "long": [
            *typical_pages,
            (
                "".join(
                    f"<p class=c{i}>{generate_text(i, 20)}</p>" for i in range(300)
                ),
                None,
            ),
        ],
        "bushy": [(make_divs(50, make_divs(50, "<p>x</p>")), None), *typical_pages],
        "authors": [
            *typical_pages,
            *(make_page_with_notice(i, story=f"b author-{i}x") for i in range(200)),
        ],
        "layouts": [
            make_page_with_notice(i, f"a{i % 400}", f"b{i % 400}")
            for i in range(400 * 6)
        ],
    }
    cases = [
        (host, html, text)
        for host, pages in pages_by_host.items()
        for html, text in pages
    ]
    rows = [
        (i, f"http://{host}.example", html) for i, (host, html, _) in enumerate(cases)
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA).repartition(partitions)
    texts = values(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")
    assert len(texts) == len(rows)
    assert (
        Counter(cases[i][0] for i, text in texts if cases[i][2] not in (None, text))
        == {}
    )


def test_paragraphs_with_unique_classes_are_not_boilerplate(spark):
    def make_html(i: int) -> str:
        paragraphs = "".join(f"<p class=p{i}x{k}>Text {i} {k}.</p>" for k in range(2))
        return f"<article><h1>Title {i}</h1><p>Lead {i}.</p><div class=z>{paragraphs}</div></article>"

    pages = make_df(
        spark, [(i, "http://a.example", make_html(i)) for i in range(100)], PAGES_SCHEMA
    )
    expected = [(i, f"Title {i} Lead {i}. Text {i} 0. Text {i} 1.") for i in range(100)]
    assert (
        values(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")
        == expected
    )


def test_large_wrapper_is_replicated_to_every_host_shard(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "MAX_INLINE_BYTES", 0)
    monkeypatch.setattr(html_extraction, "PAGES_PER_SHARE", 7)
    cases = [("http://a.example", *make_page_with_notice(i)) for i in range(50)] + [
        (None, "<p>a", "a"),
        ("::", "<p>b", "b"),
    ]
    pages = make_df(
        spark, [(i, url, html) for i, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    texts = values(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")
    assert texts == [(i, text) for i, (_, _, text) in enumerate(cases)]


def test_boilerplate_keywords_in_article_markup_do_not_drop_content(spark):
    html = """<article><h1>Title</h1><p>The opening words of the article.</p>
        <h2 id="social-life">Social life</h2><p>Run <code>ls <span class="comment"># all</span></code> now.</p>
        <h2 class="section-header">Results</h2><table><tr class="header"><th>a<th>b<tr><td>1<td>2</table>
        <section id="related-work"><h2>Related work</h2><p>Others tried.</p></section>
        <section id="the-social-history-of-the-town-and-of-its-river-port">
        <h2>The social history of the town and of its river port</h2><p>It grew.</p></section>
        <h3 class="comments-title">No thoughts yet</h3>
        <section id="related-posts"><h2>Related posts</h2><p>Read on.</p></section></article>"""
    pages = make_df(spark, [(1, "http://a.example", html)], PAGES_SCHEMA)
    assert values(extract_main_text(pages, infer_wrappers(pages)), "text") == [
        "Title The opening words of the article. Social life Run ls # all now. "
        "Results a b 1 2 Related work Others tried. The social history of the town and of its river port It grew."
    ]


def test_nesting_depth_does_not_affect_extraction(spark):
    cases = []
    for depth in (98, 150, 1500):
        for layout in PAGE_TEMPLATES:
            layout_pages = (make_page(layout, seed) for seed in range(15))
            cases += [
                (f"http://{layout}{depth}.example", "<div>" * depth + html, text)
                for html, text in layout_pages
            ]
        sidebar = f"<div class=sidebar>{'<div>' * depth}in{'</div>' * depth}<p>Still in the sidebar.</p></div>"
        cases.append((None, f"<article><p>Story.</p>{sidebar}</article>", "Story."))
        # Merging the divs at one level turns the next level into a repeated group, so merges cascade down the tree.
        nested_divs = "<div><div><div><div><p>x</p></div></div></div>"
        cases += [
            (
                f"http://steps{depth}.example",
                f"<p>Story.<nav>{nested_divs * n}",
                "Story.",
            )
            for n in (depth, 1)
        ]
    pages = make_df(
        spark, [(i, url, html) for i, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    texts = values(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")
    assert len(texts) == len(cases)
    assert Counter(cases[i][0] for i, text in texts if text != cases[i][2]) == {}


def test_handles_edge_case_pages(spark, tmp_path):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        (
            "<P>a&amp;b&#233;&#x1F600; <B>bo</B>ld<br>next\n line<p title='>'>&lt;p&gt;",
            "a&bé😀 bold next line <p>",
        ),
        (
            "<p>one<![foo[ x ]]><!-- <p>no --><script>'</p>'</script></div><p>two<p",
            "one two",
        ),
        (f"<p>big &#{'9' * 5000}; number", "big \ufffd number"),
        (
            "<article><p>See</p><p><a href=x>this link</a></p><ul><li>x<li>y</ul></article>",
            "See this link x y",
        ),
        ("<div class=a><p>same</p></div><div class=b><p>size</p></div>", "same"),
        ("<div>" * 5000 + "deep", "deep"),
        ("".join(f"<p class=c{i}>x</p>" for i in range(3000)), " ".join("x" * 3000)),
        (
            f"<article><p>{LONG_TEXT.replace(chr(10), '<p>')}",
            " ".join(LONG_TEXT.split()),
        ),
    ]
    rows = [
        (i, url, html)
        for i, (html, _) in enumerate(cases)
        for url in (None, *[f"http://h{i}.example"] * 3)
    ]
    pages = make_df(spark, [(None, "::", "<p>no id"), *rows], PAGES_SCHEMA)
    pages = pages.withColumns({name: lit(1) for name in ("host", "text", "wrapper")})
    expected = [
        (None, "no id"),
        *[(i, text) for i, (_, text) in enumerate(cases) for _ in range(4)],
    ]
    assert (
        values(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")
        == expected
    )
    assert main_texts(spark, write_tables(tmp_path)).collect() == []


def test_extracts_article_element_text_from_sample_pages(spark, medium):
    expected = []
    for page in read_raw_rows(medium, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(
        main_texts(spark, medium), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)
