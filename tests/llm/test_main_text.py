from random import Random

import pytest
from pyspark.sql import functions as F

from stackroom.llm.block_examples import generate_example_pages
from stackroom.llm.html_blocks import extract_page_blocks, split_page
from stackroom.llm.main_text import extract_main_text, train_block_tree
from tests.comparison import assert_same_rows
from tests.llm.corpora import prose, with_conflicting_columns
from tests.rows import create_df

# Synthetic page layouts, ranging from full semantic markup to none.
LAYOUTS = {
    "elements": """
        <header><h1>Site</h1><nav>{menu}</nav></header>
        <main><article><header>{title}</header>{body}<footer>Tags</footer></article>
        <section id=comments><article><p>{other}</article></section></main><aside><p>{other}</aside>
        <form><label>Your mail</label><button>Join</button></form><footer>{other}</footer>""",
    "classes": """
        <div class=cookieNotice>{other}</div><div id=top-nav>{menu}</div><div class='page has-sidebar'>
        <div class=post-body>{title}<div class='ad slot'>Buy now</div>{body}</div>
        <div class=sidebar><p>{other}</div></div>
        <div class=comment><div class=content><p>{other}</div></div><div class=footer>All rights reserved</div>""",
    "article only": "<div>{menu}</div><div><p>{other}</div><article>{title}{body}</article><div><p>{other}</div>",
    "wrapped in a form": "<form><div>{menu}</div><main>{title}{body}</main><div>Imprint and terms</div></form>",
    "bare": "<div>My site</div><div>{menu}</div><div>{title}{body}</div><div>{menu}</div><div>&copy; 2024 Site</div>",
    "table": "<table><tr><td>{menu}<td>{title}{body}<td>{menu}</table><center>Last changed in May</center>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def pages(spark, htmls):
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_unseen_layouts(spark, tree, layout):
    rng, htmls, articles = Random(layout), [], []
    for _ in range(40):
        title = prose(rng, rng.randint(2, 12))
        paragraphs = [
            prose(rng, rng.choice([1, 6, 25, 60, 300]))
            for _ in range(rng.randint(1, 6))
        ]
        menu = (
            "<ul>"
            + "".join(f"<li><a href=/{n}>{prose(rng, 2)}</a>" for n in range(5))
            + "</ul>"
        )
        body = "".join(f"<p>{text}" for text in paragraphs)
        htmls.append(
            LAYOUTS[layout].format(
                menu=menu, title=f"<h1>{title}</h1>", body=body, other=prose(rng, 40)
            )
        )
        articles.append("\n".join([title, *paragraphs]))
    assert_same_rows(
        extract_main_text(pages(spark, htmls), tree).select("page_id", "text"),
        enumerate(articles),
    )


def test_excludes_text_outside_main_container_without_semantic_markup(spark, tree):
    rng = Random(0)
    article = [prose(rng, n_words) for n_words in (8, 150, 4, 120)]
    notice, comment = (f"<div class=x1><p>{prose(rng, 30)}</div>" for _ in range(2))
    html = f"<div>{notice}<div class=x2><h1>{article[0]}</h1><p>{'<p>'.join(article[1:])}</div>{comment * 3}</div>"
    assert extract_main_text(pages(spark, [html]), tree).first().text == "\n".join(
        article
    )


def test_split_page_decodes_entities_and_strips_markup():
    html = """<title>T</title><style>p{}</style><script>var t="</p>"</script><!-- <p>no --><p> Fish &amp;amp;\n
        chi<b>ps&#33;<br>a&nbsp;&lt;b&gt;<p hidden>x
        <p>See <a href=/>this</a><svg><text>x</text></svg><div> </div>1 < 2"""
    assert [block[:3] for block in split_page(html)] == [
        ("Fish &amp; chips! a <b>", 5, 0.0),
        ("See this", 2, 0.5),
        ("1 < 2", 3, 0.0),
    ]


def test_handles_empty_malformed_and_very_large_pages(spark, tree):
    long_text = prose(Random(0), 200_000)
    htmls = [
        None,
        "",
        "<nav>Home</nav>",
        "<![x]><a <",
        f"{'<div>' * 5000}<article><p>{long_text}</i></span>",
        long_text,
    ]
    pages_df = pages(spark, htmls).withColumn("page_id", F.lit(None).cast("long"))
    assert_same_rows(
        extract_main_text(pages_df, tree),
        [*[(None, None, "")] * 4, *[(None, None, long_text)] * 2],
    )
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_train_block_tree_fits_labels_and_rejects_empty_input(spark):
    html = "<p><a href=/>Source</a><p>wanted words<p>other words"
    labelled_df = extract_page_blocks(pages(spark, [html] * 20)).withColumn(
        "labels", F.expr("array(false, true, false)")
    )
    assert (
        extract_main_text(pages(spark, [html]), train_block_tree(labelled_df))
        .first()
        .text
        == "wanted words"
    )
    with pytest.raises(ValueError, match="label"):
        train_block_tree(labelled_df.limit(0))
