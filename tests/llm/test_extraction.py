"""Test wrapper inference and text extraction on synthetic pages."""

import html
import random
import re
from collections import defaultdict
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalsheet.llm import frames, jobs
from goalsheet.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
    page_wrapper,
)
from goalsheet.llm.markup import parse_page, remove_boilerplate
from goalsheet.llm.wrappers import ANY_NAME, GROUP_TAG, Pattern
from goalsheet.session import temporary_settings
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows

LAYOUTS = {
    "marked": """<html><head><title>{title}</title></head><body class="page-{number} has-sidebar">
        <header><h1>The Site</h1><nav>{links}</nav></header><div class=cookieNotice>{noise}</div>
        <main><article><header><h1>{title}</h1><p>By {noise}</p></header>{paragraphs}
        <div class="ad-slot">{noise}</div><form><p>{noise}</form></article>
        <section id="comments"><article><p>{comments}</article></section></main>
        <aside>{comments}</aside><footer>{noise}""",
    "unmarked": """<div class=a>{links}</div><div class=b>{noise}</div><div class=c>
        <h1>{title}</h1><div class=d>Sign in to read more of this site</div>{paragraphs}
        <div class=e><h3>See also</h3>{links}</div></div>
        <div class=f><div class=g><b>{noise}</b><p>{noise}</div>
        <div class=g><p>{noise}</div></div>""",
    "framed": """<form id=all><div class="sidebar-left"><div id=sidebar>{noise}</div>
        <h1>{title}</h1><div><div><div><div>{paragraphs}</div></div></div></div></div></form>""",
    "site_heading": """<body><h1>The Site</h1><div class=x>{noise}</div>
        <div class="post has-comments"><h2>{title}</h2>{paragraphs}</div>
        <div class=comments><p>{comments}</div></body>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}<td>{noise}
        <tr><td>All rights reserved</table>""",
}


def make_page(layout, seed):
    rng = random.Random(seed)
    blocks = [
        prose(rng.random(), 4),
        *(prose(rng.random(), 40) for _ in range(seed % 4 + 1)),
    ]
    content = LAYOUTS[layout].format(
        number=seed,
        title=blocks[0],
        paragraphs="".join(f"<p>{block}</p>" for block in blocks[1:]),
        links="<ul>"
        + "".join(f"<li><a href=/{n}>{prose(seed + n, 2)}</a>" for n in range(5)),
        noise=prose(rng.random(), 5),
        comments=prose(rng.random(), 300),
    )
    return (
        content.replace("</a></", "</a></ul></").replace("</a><td", "</a></ul><td"),
        blocks,
    )


def article(source):
    parts = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", source)[1])
    blocks = (
        " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
    )
    return "\n\n".join(filter(None, blocks))


def pages(spark, records):
    return spark.createDataFrame(
        records, "page_id long, url string, html string"
    ).repartition(3)


def infer_wrapper(*sources):
    wrapper, *others = map(page_wrapper, sources)
    for other in others:
        wrapper.merge(other)
    return Pattern.from_json(wrapper.to_json())


def pattern_end_positions(pattern, elements, starts):
    """Return the possible end positions in ``elements`` of matches beginning at ``starts``."""

    def match_once(starts):
        if pattern.label.tag == GROUP_TAG:
            return children_end_positions(pattern, elements, starts)
        return {
            pos + 1
            for pos in starts
            if pos < len(elements) and matches_pattern(pattern, elements[pos])
        }

    ends = frontier = match_once(starts)
    while pattern.repeated and (frontier := match_once(frontier) - ends):
        ends = ends | frontier
    return ends | starts if pattern.optional else ends


def children_end_positions(pattern, elements, starts):
    if not pattern.unordered:
        return reduce(
            lambda acc, child: pattern_end_positions(child, elements, acc),
            pattern.children,
            starts,
        )
    ends = frontier = starts
    while frontier:
        frontier = (
            set().union(
                *(
                    pattern_end_positions(child, elements, frontier)
                    for child in pattern.children
                )
            )
            - ends
        )
        ends = ends | frontier
    return ends


def matches_pattern(pattern, element):
    """Return whether an element matches a wrapper interpreted as a regular expression."""
    if pattern.label not in (element.label, element.label._replace(name=ANY_NAME)):
        return False
    children = [] if element.is_slot else element.children
    slot_matches = pattern.chars > 0 or not element.is_slot
    return slot_matches and len(children) in children_end_positions(
        pattern, children, {0}
    )


def assert_wrapper_matches_pages(wrapper, sources):
    assert all(
        matches_pattern(wrapper, remove_boilerplate(parse_page(source)))
        for source in sources
    )


def test_mismatches_become_slots_optional_parts_and_repeated_groups():
    wrapper = infer_wrapper(
        "<h1>Shop</h1><h2>a</h2><p>1</p><address>x</address>",
        "<h1>Shop</h1><pre>sale</pre><h2>b</h2><p>2<p>3<h2>c</h2><p>4</p><address>y</address>",
    )
    assert wrapper.expression() == (
        "<html><h1>#CONSTANT</h1>(<pre>#CONSTANT</pre>)?(<h2>#SLOT</h2>(<p>#SLOT</p>)+)+"
        "<address>#SLOT</address></html>"
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p> a\n <b>b</b>c&amp;d&nbsp;&#233;<br>e &lt;i&gt;<P>f",
            "a bc&d é e <i>\n\nf",
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        ("<article>a<p>b</p>c<ul><li>d<li>e</ul></article>", "a\n\nb\n\nc\n\nd\n\ne"),
        ("<p>a<span class=ad>b</span> c<button>d</button><p hidden>e<script>f", "a c"),
        ("no markup at all", "no markup at all"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
    ],
    ids=range(7),
)
def test_text_is_decoded_and_split_into_blocks(source, expected):
    assert extract_page_text(None, source) == expected


ARTICLE_HTML = "<h1>Title</h1><p>The story."
ASIDE_TEXT = "something else " * 20


@pytest.mark.parametrize(
    "source",
    [
        f'<article class="post category-social tag-cookies">{ARTICLE_HTML}</article><aside>{ASIDE_TEXT}',
        f"<form><nav>menu</nav><article>{ARTICLE_HTML}</article><div id=comments>{ASIDE_TEXT}</div></form>x",
        "<h1>Site</h1><div class=content-sidebar-wrap><article><h2>Title</h2><p>The story.",
        f"<div>{ARTICLE_HTML}</div><div class=related><article><h1>Next</h1><p>More</article></div>",
        "<div><h2>Title</h2><p>The story.</div><aside><article><h1>Next</h1><p>More</article>",
        "<article><h1 id=cookie-banner-laws>Title</h1><p>The story.",
        "<h1>Title</h1><p>The <span class=ad><span>buy</span> now</span> story.",
        f"{ARTICLE_HTML}<video><p>This browser plays no video</video><canvas>No drawing</canvas>",
        "<h1>Title</h1><pre><code>The <span class=comment>story.</span></code></pre>",
        f"<article>{ARTICLE_HTML}<ol class=commentlist><li>{ASIDE_TEXT}</ol></article>",
    ],
    ids=range(10),
)
def test_extracts_exact_article_despite_misleading_markup(source):
    assert extract_page_text(None, source) == "Title\n\nThe story."


def test_page_with_only_comments_and_teasers_yields_empty_text():
    comment = f"<div id=comments><article><p>{ASIDE_TEXT}</article></div>"
    assert (
        extract_page_text(
            None, f"{comment}<aside><article><h2>Next</h2><p>More</article>"
        )
        == ""
    )


HTML_FRAGMENTS = [
    *"<>&'\"= xy",
    "&#" + "9" * 5000,
    "<!--",
    "<svg>",
    "<a>",
    "<nav>",
    "<header>",
    "<td>",
]
HTML_FRAGMENTS += [
    f"<{end}{tag}>" for end in ("", "/") for tag in ("p", "div", "h1", "li", "article")
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_matches_its_wrapper_and_yields_trimmed_blocks(sources):
    wrapper = infer_wrapper(*sources)
    assert_wrapper_matches_pages(wrapper, sources)
    for text in filter(
        None, (extract_page_text(wrapper, source) for source in sources)
    ):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n\n")
        )


def test_wrapper_rejects_pages_with_different_structure():
    wrapper = infer_wrapper("<h1>a</h1><p>b", "<h1>c</h1><p>d<p>e")
    for source in ("<p>b", "<p>b<h1>a</h1>", "<h1>a</h1><p>b<pre>c"):
        assert not matches_pattern(wrapper, parse_page(source))


def test_wrapper_size_is_bounded_with_random_element_ids_and_order():
    def make_source(seed):
        rng = random.Random(seed)
        tags = rng.choices(["p", "h2", "pre", "blockquote", "figure"], k=20)
        element_id = "".join(rng.choices("abcdefgh", k=9))
        elements = "".join(f"<{tag}>{prose(rng.random(), 9)}</{tag}>" for tag in tags)
        return (
            f"<div class=a><h1>{seed}</h1>{elements}<p id={element_id}>end {seed}</div>"
        )

    sources = list(map(make_source, range(600)))
    wrapper = infer_wrapper(*sources)
    assert len(list(wrapper.walk())) < 400
    assert_wrapper_matches_pages(wrapper, sources[::10])
    assert all(
        extract_page_text(wrapper, source).count("\n\n") == 21
        for source in sources[::10]
    )


MENU_HTML = (
    "<ul>" + "".join(f"<li><a href=/{n}>Part {n}</a>" for n in range(6)) + "</ul>"
)
LARGE_MENU_HTML = "".join(
    f"<div class=m{n // 60}-{n % 60}><a href=/>Go</a> on</div>" for n in range(600)
)
# In these layouts, {n} expands to n words of article text and [n] to n words of boilerplate.
HARD_LAYOUTS = {
    "lead": "<article><h1>{5}</h1><p>{20}</p><div><div><div><p>{90}<p>{90}</div></div></div>",
    "sections": """<main><h1>{5}</h1><section class=intro><p>{30}</section>
        <section class=story><p>{90}<p>{90}</section><section class=end><p>{8}</section></main>""",
    "unmarked_sections": """<div class=w><div class=a><h1>{5}</h1><p>{30}</div>
        <div class=b><h2>{3}</h2><p>{90}<p>{90}</div><div class=x>[9]</div>
        <div class=c><p>{40}</div></div><div class=y><p>[40]</div>""",
    "repeated_sections": "<div class=w><h1>{5}</h1><p>{30}</p>"
    + "<div class=s><h2>{3}</h2><p>{50}</div>" * 3,
    "wrapped_paragraphs": "<div class=a><h1>{5}</h1><p class=lead>{20}</div><div class=b>"
    + "<div class=s><p>{50}</div>" * 4,
    "related_work": """<article><h1>{5}</h1><p>{60}<section id="related-work"><h2>{2}</h2><p>{900}
        </section><div class=social-history><p>{90}</div><div class=related-posts><p>[90]</div>
        <div class=share-facebook>[4]</div></article>""",
    "links": """<article><h1>{5}</h1><p>{60}<ul><li><a href=a>{4}</a><li><a href=b>{4}</a></ul>
        <p>{60}<p><a href=c>{3}</a></article>""",
    "comments": "<div class=a><h1>{5}</h1><p>{40}</div><div class=b>"
    + "<div class=c><p>[80]</div>" * 5,
    "comments_without_paragraphs": "<div><h2>{5}</h2><p>{40}<p>{40}</div><div>"
    + "<div class=c>[80]</div>" * 5,
    "signed_comments": "<main><h1>{5}</h1><p>{40}<p>{40}</p><h3>[2]</h3>"
    + "<div class=c><b>[2]</b><p>[80]<p>[30]</div>" * 5,
    "listed_comments": "<div class=a><h1>{5}</h1><p>{40}</div><ol>"
    + "<li><h4>[1]</h4><p>[80]" * 4,
    "announced_comments": "<main><h1>{5}</h1><p>{40}</p><div><h3>Comments</h3><p>[80]<p>[80]</div>",
    "table_and_list": "<div class=a><h1>{5}</h1><p>{40}<ol><li>{30}<li>{30}</ol><table>"
    + "<tr><td>{1}<td>{20}" * 3,
    "huge_menu": f"<div class=a>{LARGE_MENU_HTML}</div>"
    + "<div class=b><h1>{5}</h1><div class=c>Please sign in</div><p>{60}</div>",
    "unclosed_tags": "<div>" * 3000
    + "<nav>[9]</nav><article><h1>{5}</h1><p>{60}</article><footer>[20]</footer>",
    "long_template": f"<div class=a><p>{ASIDE_TEXT * 3}<p>{ASIDE_TEXT}</div>"
    + "<div class=b><h2>{5}</h2><p>{20}</div>",
    "page_in_a_form": "<form><div><h2>{5}</h2><p>{60}<p>{60}</div><footer>[9]</footer></form>",
    "main_in_a_form": "<form><nav>[9]</nav><main><p>{60}<p>{60}</main></form>",
    "long_form_after_a_short_story": "<div><h2>{5}</h2><p>{9}<form><h3>[2]</h3><p>[200]</form>",
    "named_after_its_sidebar": """<div class=layout-sidebar><div class=a><h2>{5}</h2><p>{60}<p>{60}
        </div><div class=sidebar>[30]</div></div>""",
    "lead_in_the_header": """<article><header><h1>{5}</h1><p class=a>{40}<p class=b>[4]
        <div class=share><p>[40]</div></header><p>{60}<p>{60}</article>""",
    "minor_sections": "<article><h1>{5}</h1><p>{40}"
    + "<section><h4>{2}</h4><p>{50}</section>" * 3,
    "captioned_parts": "<article><h1>{5}</h1><p>{40}"
    + "<div class=s><p>{50}<figure><figcaption>{3}</figure></div>" * 3,
    "comments_within_the_article": "<article><h1>{5}</h1><p>{40}<section>"
    + "<article><h4>[2]</h4><p>[80]</article>" * 3,
    "named_anchors": "<div><h1>{5}</h1><p><a name=one>{60}<p><a id=two />{60}</div>",
    "labelled_advert": """<article><h1>{5}</h1><p>{60}<div class=z><div>Advertisement</div>
        <div>[20]</div></div><p>{60}</article>""",
    "hidden_parts": """<article><h1>{5}</h1><p style="backface-visibility: hidden">{60}
        <div style="DISPLAY : NONE">[20]</div><div style="color:red;visibility:hidden">[20]</div>
        <div role=search>[5]</div><p>{60}</article>""",
    "box_hidden_from_readers": """<article><h1>{5}</h1><p>{60}<div aria-hidden=true>[12]</div>
        <p>{60}</article>""",
    "page_behind_a_dialog": """<div aria-hidden=true><div><h2>{5}</h2><p>{60}<p>{60}</div></div>
        <div role=dialog><p>[30]</div>""",
    "subject_links": """<article><h1>{5}</h1><p>{60}<p class=tags>{30}<ul class=vintage>
        <li><a href=a>{3}</a></ul><ul class=post-tags><li><a href=b>[1]</a><li><a href=c>[1]</a>""",
    "copyright_notice": "<div class=a><h1>{5}</h1><p>{60}<p>{60}<p>&copy; 2020 [3]</div>",
}


def make_hard_page(layout, seed):
    rng, blocks = random.Random(seed), []

    def fill_placeholder(match):
        text = prose(rng.random(), int(match[2]))
        blocks.extend([text] if match[1] == "{" else [])
        return text

    return MENU_HTML + re.sub(
        r"([{\[])(\d+)[}\]]", fill_placeholder, HARD_LAYOUTS[layout]
    ), "\n\n".join(blocks)


@pytest.mark.parametrize("layout", HARD_LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    sources, articles = zip(*(make_hard_page(layout, seed) for seed in range(10)))
    wrapper = infer_wrapper(*sources)
    assert tuple(extract_page_text(wrapper, source) for source in sources) == articles


def test_partial_class_name_match_does_not_remove_text():
    source = '<p>It closed at <span class="share-price">42 euros</span> today.<p class=menu-plan>Ok'
    assert extract_page_text(None, source) == "It closed at 42 euros today.\n\nOk"


def test_final_sentence_about_copyright_is_not_treated_as_notice():
    last_sentence = "Copyright ends after 70 years."
    assert (
        extract_page_text(None, f"<div>{ARTICLE_HTML}<p>{last_sentence}")
        == f"Title\n\nThe story.\n\n{last_sentence}"
    )


def test_preserves_headings_shared_by_all_articles():
    layout = "<h1>Site</h1><div><h2>{0}</h2><h3>Ingredients</h3><p>{0} eggs<h4>Print</h4></div>"
    sources = [layout.format(number) for number in range(5)]
    assert (
        extract_page_text(infer_wrapper(*sources), sources[2])
        == "2\n\nIngredients\n\n2 eggs"
    )


def test_selects_first_body_candidate_on_tie():
    assert (
        extract_page_text(None, "<div class=a><p>one</div><div class=b><p>two</div>")
        == "one"
    )


def test_wrapper_extracts_sample_articles_without_semantic_markup(larger_dir):
    by_host = defaultdict(list)
    for row in read_stored_rows(larger_dir, "pages"):
        by_host[row["url"].split("/")[2].lower()].append(row["html"])

    def strip_semantic_markup(source):
        source = re.sub(
            "<(nav|article|footer)>", lambda tag: f"<div class=k{len(tag[1])}>", source
        )
        return re.sub("</(nav|article|footer)>", "</div>", source).replace('"ad"', "k1")

    for sources in (
        host_pages for host_pages in by_host.values() if len(host_pages) > 1
    ):
        wrapper = infer_wrapper(*map(strip_semantic_markup, sources))
        assert_wrapper_matches_pages(wrapper, map(strip_semantic_markup, sources))
        assert [
            extract_page_text(wrapper, strip_semantic_markup(source))
            for source in sources
        ] == list(map(article, sources))


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_infers_layout_per_host(spark, monkeypatch, may_broadcast):
    cases = [
        (layout, *make_page(layout, seed)) for layout in LAYOUTS for seed in range(12)
    ]
    for layout, seed in product(HARD_LAYOUTS, range(10)):
        source, text = make_hard_page(layout, seed)
        cases.append((layout, source, [text]))
    records = [
        (n, f"https://{row[0]}.example/{n}", row[1]) for n, row in enumerate(cases)
    ]
    if not may_broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = rows(extract_main_text(pages(spark, records)), "page_id", "text")
    assert actual == [
        (n, "\n\n".join(blocks)) for n, (_, _, blocks) in enumerate(cases)
    ]


def test_wrapper_extracts_article_shorter_than_unmarked_advert(spark):
    layout = "<div class=x><p>{}</div><div class=y><p>{}<p>{}</div>"
    training_sources = [
        layout.format(prose(n, 5), prose(n, 40), prose(n, 50)) for n in range(9)
    ]
    wrappers = infer_wrappers(
        pages(spark, [(0, "http://a.example", source) for source in training_sources])
    )
    short_page_df = pages(
        spark, [(0, "HTTP://user@A.example:80/", layout.format(prose(0, 30), "a", "b"))]
    )
    assert rows(extract_main_text(short_page_df, wrappers), "text") == [("a\n\nb",)]


def test_handles_nulls_duplicates_long_pages_and_extra_columns(spark):
    duplicate_page = (
        1,
        "http://copies.example",
        "<article><h1>Same</h1><p>every time</article>",
    )
    blocks = [prose(n, 20) for n in range(10_000)]
    long_page = (4, "not a url", "<article><p>" + "<p>".join(blocks))
    records = [
        *[duplicate_page] * 5,
        (2, None, None),
        (3, "", ""),
        long_page,
        (None, None, "<p>no host"),
    ]
    result = extract_main_text(with_conflicting_columns(pages(spark, records), "text"))
    assert rows(result, "page_id", "text") == [
        (None, "no host"),
        *[(1, "Same\n\nevery time")] * 5,
        (2, ""),
        (3, ""),
        (4, "\n\n".join(blocks)),
    ]
    assert_extra_columns_preserved(result)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_job_extracts_article_element_from_sample_pages(spark, larger_dir):
    assert rows(jobs.page_texts(spark, larger_dir)) == sorted(
        (row["page_id"], row["url"], text := article(row["html"]), len(text))
        for row in read_stored_rows(larger_dir, "pages")
    )
