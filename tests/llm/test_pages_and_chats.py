"""Page extraction and chat windows, with pages and turns made up for the tests."""

import hashlib
import random

import pytest

from bidlake.llm.chat_template import escape, format_turn, parse_turns, unescape
from bidlake.llm.chat_windows import chat_windows, conversation_digests
from bidlake.llm.main_text import main_text
from bidlake.llm.page_blocks import blocks

PAGE = """<html><head><title>no</title><style>p{}</style></head><body><nav><a href="/">Menu</a></nav>
<div class="cookie-notice">Accept?</div><div class="post-{n}"><h1>Title &amp; more</h1><p>First   part<br>goes&nbsp;on.
<p>Second <b>part</b>.</p><script>var a = "</p>";</script><form>Name</form></div><div id="comments"><p>Nice!</p></div>
<aside>Other</aside><footer>Imprint</footer></body></html>"""
TEXT = "Title & more\nFirst part goes on.\nSecond part."


def test_main_text(spark):
    pages = [(i, f"https://a.example.com/{i}", PAGE.replace("{n}", str(i))) for i in range(3)]
    pages += [(3, None, None), (4, "no url", ""), (5, "https://a.example.com/5", "plain <b>text"), (6, "x://", "<p>open <nav")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [TEXT, TEXT, TEXT, "", "", "plain text"] and got[6].startswith("open")
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


LONG = "A long part of the text goes on and on. " * 9


@pytest.mark.parametrize("article", [
    "<article><h1>Title</h1><p>Intro</p><section>{}</section></article>",
    "<article><h1>Title</h1><p>Intro</p><ul><li>{}</li></ul></article>",
    "<div class='post'><h1>Title</h1><p>Intro</p><table><tr><td>{}</td></tr></table></div>",
    "<div class='post'><div class='top'><h1>Title</h1><p>Intro</p></div><h2>Next</h2><div class='rest'>{}</div></div>",
    "<main><h1>Title</h1><article><p>Intro</p><div>{}</div></article></main>"])
def test_main_text_with_inner_containers(spark, article):
    page = f"<body><nav>Menu</nav><div id='page'>{article.format(LONG)}<div class='end'>Imprint</div></div></body>"
    rows = spark.createDataFrame([(i, "https://a.example.com/", page) for i in range(2)], "page_id long, url string, html string")
    whole = ["Title", "Intro", *["Next"] * ("Next" in article), LONG.strip()]
    assert [r.text.split("\n") for r in main_text(rows).collect()] == [whole] * 2


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article>{}</article><div class='sidebar'>Other</div></div>",
    "<div class='no-sidebar with-header'><div>{}</div></div>",
    "<div class='sidebar-layout'><article>{}</article></div><div class='comments'><article>Nice! Nice! Nice!</article></div>",
    "<div class='elementor-widget elementor-widget-text'>{}</div><div class='elementor-widget-nav-menu'>Menu</div>",
    "<div class='header'>Name</div><div class='widget'><p>{}</p></div>",
    "<div class='widget'><main>{}</main></div>"])
def test_names_alone_do_not_rule_out_the_article(page):
    assert [b.text for b in blocks(f"<body>{page.format(LONG)}<footer>Imprint</footer></body>")] == [LONG.strip()]


@pytest.mark.parametrize(("page", "text"), [
    ("<p>One <svg/>two</p><p>three</p>", "One two\nthree"),
    ("<p>One <svg class='x' />two <svg><path/>no</svg>three</p>", "One two three"),
    ("<p>One <svg-icon>two</svg-icon></p><title-bar>three</title-bar>", "One two\nthree"),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='tex'>x=2</annotation></math> holds</p>", "So x=2 holds"),
    ("<div class='widget'><p>A short article.</p></div><footer>Imprint</footer>", "A short article."),
    ("<div class='footer'>Imprint</div>", "")])
def test_no_text_is_lost_around_other_elements(page, text):
    assert "\n".join(b.text for b in blocks(f"<body>{page}</body>")) == text


def test_named_furniture_stays_out_beside_a_short_article():
    page = f"<article>Short.</article><div class='sidebar'>{LONG}</div><div id='comments'><article>{LONG}</article></div>"
    assert [b.text for b in blocks(page)] == ["Short."]


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", r"<\|x <\\|y [\INST] <\/s>", "", "<<|"])
def test_control_strings_survive(text):
    assert unescape(escape(text)) == text
    assert parse_turns(format_turn(text.replace("\n", "\n\\n"), text)[0]) == [(text.replace("\n", "\n\\n"), text)]


@pytest.mark.parametrize("schema_only", [False, True])
def test_windows_hold_every_turn_once(spark, schema_only):
    turns = [(1, 0, "system", "be brief")]
    turns += [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " * 40) for i in range(1, 60)]
    turns += [(2, 0, "user", None), (2, 0, None, "x"), (2, None, "assistant", "</s>"), (3, 5, "assistant", "y " * 5000)]
    rows = spark.createDataFrame([] if schema_only else turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(rows).collect()}
    if schema_only:
        assert not got
        return
    said = "".join(t[3] for t in turns if t[0] == 1 and t[2] == "assistant")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (60, len(said), hashlib.sha256(said.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars, got[3].n_turns) == (3, 4, 1)
    windows = chat_windows(rows).where("conv_id = 1").orderBy("window").collect()
    assert len(windows) > 1 and all(w.n_tokens <= 2048 for w in windows)
    assert all(parse_turns(w.text)[0] == ("system", "be brief") for w in windows)


def test_only_turns_that_cannot_fit_exceed_the_budget(spark):
    # Turns of random lengths, made up for the test.
    rng, turns = random.Random(3), []
    for conv in range(12):
        turns += [(conv, 0, "system", "be brief " * rng.randrange(1, 60))] * (conv % 3 > 0)
        turns += [(conv, i, rng.choice(["user", "assistant"]), f"{i} " + "word " * rng.choice([3, 200, 450, 900, 1900, 2500]))
                  for i in range(1, 25)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows, oversize = chat_windows(rows).orderBy("conv_id", "window").collect(), 0
    for x in windows:
        if x.n_tokens > 2048:
            held, oversize = parse_turns(x.text), oversize + 1
            assert len(held) == x.n_repeated + 1 and all(role == "system" for role, _ in held[:-1])
    assert 0 < oversize < len(windows) / 2 and any(x.n_repeated > 1 for x in windows)
    for r in conversation_digests(rows).collect():
        said = "".join(f"{role}\n{text}\n" for conv, _, role, text in turns if conv == r.conv_id)
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.formatted_chars == sum(len(x.text) for x in windows if x.conv_id == r.conv_id)
