"""Pages, conversations and vectors made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from pricetrail.llm.chat import PARTS, format_conversations, read_turns
from pricetrail.llm.extraction import main_text
from pricetrail.llm.search import top_matches


@pytest.mark.parametrize(
    "html,text",
    [
        (None, ""),
        ("<article><h1>T</h1><p>a &amp;\n b<p>c<aside>x</aside></article><footer>f</footer>", "T\na & b\nc"),
        ("<main>x<script>var t='</p>'</script> <span class=ad>buy</span>y</main>", "x y"),
        ("<div><h1>Title</h1><p>One, two, three. And then some more of it, at length.</p></div><div><a href=x>Next</a></div>", "Title\nOne, two, three. And then some more of it, at length."),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


STORY = ["The council met on Monday, and after a long debate, it agreed to mend the bridge."] * 4


def test_story_beside_teasers_marked_as_articles():
    story = "".join(f"<p>{text}</p>" for text in STORY)
    teasers = "".join(f"<article><h3><a href=x>Card {k}</a></h3><p>More on this, here.</p></article>" for k in range(4))
    assert main_text(f"<body><div><h1>Bridge</h1>{story}</div><div>{teasers}</div></body>") == "\n".join(["Bridge", *STORY])


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "with-comments", "sidebar-right"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_layout_names_around_the_story(name, tag):
    story = "".join(f"<p>{text}</p>" for text in STORY)
    side = '<div class="sidebar"><p>Sign up, it is free.</p></div><div id="comments"><p>Good news, at last.</p></div>'
    assert main_text(f'<body><div class="{name}"><{tag}><h1>Bridge</h1>{story}</{tag}>{side}</div></body>') == "\n".join(["Bridge", *STORY])


def test_chat_round_trip(spark):
    said = ["<|end|>\n<|turn|>assistant<|text|>", "\\l \\b \\\\ <", None, ""]
    part = lambda kind, text, ref=None: (kind, text, ref, None)
    rows = [(1, k, "assistant" if k % 2 else "user", [part("text", t), part("image", None, f"i{k}")]) for k, t in enumerate(said)]
    done = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}"))
    r = done.select("*", read_turns(F.col("formatted")).alias("turns")).first()
    assert [t.text for t in r.turns] == [(t or "") + "<|image|>" for t in said]
    assert [(a.ref, a.tokens) for a in r.attachments] == [(f"i{k}", 576) for k in range(4)]
    assert "".join(s.text for s in r.segments) == r.formatted


def test_top_matches(spark):
    rng = random.Random(2)
    rows = [(k, [rng.gauss(0, 1) for _ in range(6)] if k % 5 else [0.5] * 6) for k in range(300)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6)]
    got = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5).collect()
    codes = {r.vec_id: r.code for r in spark.createDataFrame(rows[:300], "vec_id long, embedding array<float>").selectExpr("vec_id", "transform(embedding, x -> floor(double(x) * 256)) code").collect()}
    want = set()
    for q in range(0, 300, 20):
        best = sorted((-sum(a * b for a, b in zip(codes[q], c)), k) for k, c in codes.items() if k != q)[:5]
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


PARTS_OF_A_STORY = (
    "<header><h1>Bridge</h1><p>By A. Writer</p></header>" + "".join(f"<p>{text}</p>" for text in STORY)
    + "<h2>What it takes</h2><ul><li>wood</li><li><a href=x>nails</a></li></ul><pre>x = 1</pre><blockquote>At last</blockquote>"
    "<table><tr><td>cost</td><td>low</td></tr></table><div class=comments><p>First reader, who agrees with it all.</p></div>"
)


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><article>{}</article></main>"])
def test_all_parts_of_the_article_are_kept(around):
    page = f"<nav><a href=/>Home</a></nav>{around.format(PARTS_OF_A_STORY)}<div class=sidebar><p>Other news, of today.</p></div>"
    rest = ["What it takes", "wood", "nails", "x = 1", "At last", "cost", "low"]
    assert main_text(page).split("\n") == ["Bridge", "By A. Writer", *STORY, *rest]


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<b>x", '<a "', "<!x", "<div class='"])
def test_markup_that_never_closes_takes_little_time(piece):
    import time

    begin = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - begin < 10
