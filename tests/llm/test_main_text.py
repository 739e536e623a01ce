"""All pages here, including their comments and ads, are synthetic test data."""

import html
import re
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_replace

from skyhex.llm import plans
from skyhex.llm.dom import parse_page
from skyhex.llm.main_text import extract_main_text, induce_wrappers
from skyhex.llm.tree_matching import Tree, align_nodes, match_trees, merged
from skyhex.llm.wrappers import Wrapper
from skyhex.session import create_small_df
from tests.compare import values
from tests.llm.texts import EDGE_CASE_TEXTS, generate_words

SCHEMA = "page_id long, url string, html string"
LEGAL_NOTICE = "All rights are reserved, and nothing here is advice of any kind. " * 30
THANK_YOU_NOTE = "Thank you for reading."

# Site templates. The first uses semantic tags and class names; in the others, structure must be inferred.
PAGE_TEMPLATES = {
    "named": (
        "<body class='has-sidebar'><div class='cookieNotice'>{ad}</div><header><h1>Site</h1>"
        "<nav>{menu}</nav></header><form><main><article><header><h1>{title}</h1></header>{body}"
        "<div class='ad-slot'>{ad}</div><footer>{ad}</footer></article><section id=comments>"
        "{comments}</section></main></form><aside>{ad}</aside><footer>{legal}</footer>"
    ),
    "obscure": (
        "<div class=x1>{menu}</div><div class=k><div class=q><p>{legal}</p></div><div class=z>"
        "<p>{ad}</p></div><div class=t><h1>{title}</h1></div><div class=w>{body}<p>{thanks}</p>"
        "<div class=v>Buy our book</div><ul>{menu}</ul></div><div class=u>{comments}</div></div>"
    ),
    "nameless": (
        "<div><ul>{menu}</ul></div><div><p>{ad}</p></div><div><h1>{title}</h1>{body}</div>"
        "<div>{comments}</div><div><p>{legal}</p></div>"
    ),
    "tables": (
        "<table><tr><td><h1>Site</h1><p>{legal}<tr><td>{menu}<td><h2>{title}</h2>{body}"
        "<td><p>{ad}</table>"
    ),
}


def generate_site_pages(
    template: str, n_pages: int, seed: int = 1
) -> list[tuple[str, str, str]]:
    """Generate a site's pages as (URL, HTML, expected article text) tuples."""
    rng, pages = Random(seed), []

    def random_text(n_words: int) -> str:
        return " ".join(generate_words(rng, n_words))

    for index in range(n_pages):
        title, lines = random_text(6), [
            random_text(40) for _ in range(rng.randint(1, 7))
        ]
        markup = PAGE_TEMPLATES[template].format(
            title=title,
            body="".join(f"<p>{line}</p>" for line in lines),
            menu="".join(
                f"<li><a href=/{n}>{random_text(2)}</a>"
                for n in range(rng.randint(3, 9))
            ),
            comments="".join(
                f"<div class=c><p>{random_text(30)}</p></div>" for _ in range(index % 9)
            ),
            ad=random_text(8),
            legal=LEGAL_NOTICE,
            thanks=THANK_YOU_NOTE,
        )
        url = f"https://{template.upper() if index % 2 else template}.example:80/{seed}/{index}"
        pages.append((url, markup, "\n".join([title, *lines])))
    return pages


def create_pages_df(spark, pages):
    rows = [(n, url, markup) for n, (url, markup, _) in enumerate(pages)]
    return create_small_df(spark, rows, SCHEMA).repartition(3)


def assert_articles(result_df, pages) -> None:
    expected = [(n, url, text, len(text)) for n, (url, _, text) in enumerate(pages)]
    assert sorted(values(result_df)) == expected


def extract_page_text(markup: str) -> str:
    return Wrapper(None).main_text(parse_page(markup))


def _tree_strategy(children: st.SearchStrategy) -> st.SearchStrategy:
    return st.builds(
        Tree, st.sampled_from("ab"), st.lists(children, max_size=3).map(tuple)
    )


_TREES = st.recursive(
    st.builds(Tree, st.sampled_from("ab"), st.just(())), _tree_strategy, max_leaves=9
)


@settings(deadline=None, max_examples=200)
@given(_TREES, _TREES)
def test_matching_is_maximum_and_merged_tree_contains_both_inputs(left, right):
    def max_match_size(left_node: Tree, right_node: Tree) -> int:
        return (left_node.label == right_node.label) and 1 + max(
            sum(map(max_match_size, left_children, right_children))
            for count in range(len(left_node.children) + 1)
            for left_children in combinations(left_node.children, count)
            for right_children in combinations(right_node.children, count)
        )

    assert (
        match_trees(left, right).size
        == len(align_nodes(left, right))
        == max_match_size(left, right)
    )
    if left.label == right.label:
        merged_tree = merged(left, right)
        assert merged_tree.size() == left.size() + right.size() - max_match_size(
            left, right
        )
        assert (
            match_trees(left, merged_tree).size,
            match_trees(right, merged_tree).size,
        ) == (left.size(), right.size())


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p> a\n\t b&nbsp;&amp;amp; &#x1F600;&lt;p&gt;</p>", "a b &amp; 😀<p>"),
        ("<p>un<b>bro</b>ken <i>in<a href=x>li</a>ne</i>", "unbroken inline"),
        ("<p><b>one<br>two<p>three</b> four</div>", "one\ntwo\nthree four"),
        ("<div>before<ul><li>one<li>two</ul>after</div>", "before\none\ntwo\nafter"),
        (
            "<title>t</title><script>a='</p>x'</script><style>p{}</style><!-- <p>x -->y",
            "y",
        ),
        (
            "<p>a<span class=ad>x</span><p hidden>x<p style='display: none'>x<p>b<button>x",
            "a\nb",
        ),
        ("<![odd[ x ]]><p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<article><h1></h1></article><div><p>not the article</p></div>", ""),
        (
            "<section><h2>a</h2><p>b c d</p></section><section><p>e</p></section>",
            "a\nb c d\ne",
        ),
        ("<div>x" * 5000, "\n".join("x" * 5000)),
        ("".join(f"<p class={'c' * n}>x" for n in range(1, 200)), "\n".join("x" * 199)),
    ],
    ids=range(11),
)
def test_extracts_text_blocks_from_single_page(markup, expected):
    assert extract_page_text(markup) == expected


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>Its <span class=share-price>price</span> rose.", "Its price rose."),
        ("<p>Please see <a class=related href=x>this</a>.", "Please see this."),
        (
            "<p> <a class=menu href=x>Home</a> It rose. <i class=share>Share</i> ",
            "It rose.",
        ),
        ("<p>It <span class=ad><span>Buy</span> now</span>rose.", "It rose."),
        ("<p>It rose.</p><span class=comments><p>Did it?</p>No.</span>", "It rose."),
        (
            "<pre><code>x = 1 <span class=comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        (
            "<h2><span class=header-text>Prices</span> <i class=comments>3</i></h2>",
            "Prices",
        ),
    ],
)
def test_inline_class_names_remove_boilerplate_but_preserve_content(markup, expected):
    assert (
        extract_page_text(f"<article><h1>Title</h1>{markup}</article>")
        == f"Title\n{expected}"
    )


def test_misnested_formatting_end_tag_does_not_close_block_or_article():
    markup = "<font><article><h1>Title</h1><b><p>one</b> two</font></p><p>three</p></article>"
    assert extract_page_text(markup) == "Title\none two\nthree"


_HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <li> <td> <h1> <a href=x> </a> <b> </b> <nav> <article>"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*_HTML_FRAGMENTS.split(), "<main>", "<!--", "<![", "&#", "x", " ", "\n"]
        )
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_learns_template_per_host(spark):
    pages = [
        page
        for template in PAGE_TEMPLATES
        for page in generate_site_pages(template, 20)
    ]
    assert_articles(extract_main_text(create_pages_df(spark, pages)), pages)
    # Without other pages to compare against, static template text is misclassified as content.
    assert all(
        extract_page_text(markup) != text
        for _, markup, text in generate_site_pages("obscure", 20)
    )


def test_stored_wrappers_apply_to_unseen_pages(spark):
    wrappers = induce_wrappers(
        create_pages_df(spark, generate_site_pages("obscure", 10))
    )
    unseen_pages = generate_site_pages("obscure", 1, seed=2) + generate_site_pages(
        "named", 1
    )
    assert_articles(
        extract_main_text(create_pages_df(spark, unseen_pages), wrappers), unseen_pages
    )


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_template(spark):
    lines = [" ".join(generate_words(Random(n), 30)) for n in range(12)]

    def build_page(host: str, last_line: str) -> tuple[str, str, str]:
        body = "".join(f"<p>{line}" for line in [*lines, last_line])
        markup = f"<nav>menu</nav><article><h1>Title</h1>{body}</article>"
        return f"//{host}/", markup, "\n".join(["Title", *lines, last_line])

    pages = [build_page("copies", "end")] * 5 + [
        build_page("pair", f"end {n}") for n in range(2)
    ]
    pages += [build_page("versions", f"end {n}") for n in range(30)]
    assert_articles(extract_main_text(create_pages_df(spark, pages)), pages)


def test_handles_dirty_and_empty_input(spark):
    long_markup = "<p>" + "word " * 300_000
    pages = [
        (None, None, ""),
        ("no address", "", ""),
        ("//a/", long_markup, long_markup[3:-1]),
    ]
    plain_texts = enumerate(EDGE_CASE_TEXTS[:7])
    pages += [
        (f"//{n}/", text, " ".join((text or "").split())) for n, text in plain_texts
    ]
    df = create_pages_df(spark, pages)
    dirty_df = df.union(df).union(create_small_df(spark, [(None, "//a/", "x")], SCHEMA))
    dirty_df = dirty_df.withColumns(
        dict.fromkeys(["host", "text", "tree", "slots"], lit(1))
    )
    assert_articles(extract_main_text(dirty_df), pages)
    assert_articles(extract_main_text(df.limit(0)), [])


@pytest.mark.side_by_side
@pytest.mark.parametrize("markup", ["as given", "without telling names"])
def test_extracts_articles_from_sample_pages(spark, sample_dir, markup):
    pages = plans.read_table(spark, sample_dir, "pages")
    expected = set()
    for page_id, source in values(pages, "page_id", "html"):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.add((page_id, "\n".join(filter(None, blocks))))
    if markup == "as given":
        assert (
            set(values(plans.main_texts(spark, sample_dir), "page_id", "text"))
            == expected
        )
    else:
        generic_html = regexp_replace(
            "html", "<(/?)(nav|article|footer|div)[^>]*>", "<$1div>"
        )
        actual = values(
            extract_main_text(pages.withColumn("html", generic_html)), "page_id", "text"
        )
        assert len(expected.intersection(actual)) >= 0.98 * len(expected)


def test_learns_rare_template_among_more_frequent_layouts(spark):
    rng = Random(3)
    pages = generate_site_pages("obscure", 4)
    for class_name in [*map("".join, combinations("jkqvwxyz", 3))] * 5:
        text = " ".join(generate_words(rng, 30))
        pages.append(
            ("//obscure.example/", f"<div class={class_name}><p>{text}</p></div>", text)
        )
    assert_articles(extract_main_text(create_pages_df(spark, pages)), pages)


def test_wrapper_excludes_markup_unique_to_one_page(spark):
    class_names = map("".join, combinations("jkqvwxyz", 3))
    pages = [
        ("//a/", f"<p>{name}</p><h2 class={name}>Title</h2>", "")
        for name in class_names
    ]
    tree = induce_wrappers(create_pages_df(spark, pages)).first()["tree"]
    assert '"p"' in tree and "h2" not in tree
