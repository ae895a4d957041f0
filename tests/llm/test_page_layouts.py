"""Articles of common page layouts, written for these tests, and markup that breaks off or leaves tags out."""

from __future__ import annotations

import pytest

from recallflow.llm import main_text
from recallflow.llm.page_blocks import read_blocks

TEXTS = [f"Paragraph {i} tells how the river changed its course over the years, and why the town moved with it." for i in range(1, 5)]
PARAGRAPHS = [f"<p>{t}</p>" for t in TEXTS]
BLOG = f"""<html><head><title>t</title></head><body class="post-template-default single"><div id="page" class="site">
<header id="masthead" class="site-header"><div class="site-branding"><p class="site-title"><a href="/">My Blog</a></p></div>
<nav id="site-navigation" class="main-navigation"><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav></header>
<div id="content" class="site-content"><div id="primary" class="content-area"><main id="main" class="site-main">
<article id="post-1" class="post-1 post type-post hentry"><header class="entry-header"><h1 class="entry-title">The river</h1></header>
<div class="entry-content">{PARAGRAPHS[0]}<h2 class="wp-block-heading">Why it moved</h2>{PARAGRAPHS[1]}
<div class="wp-block-group">{PARAGRAPHS[2]}</div>{PARAGRAPHS[3]}</div></article>
<div id="comments" class="comments-area"><h2 class="comments-title">2 thoughts</h2><ol class="comment-list"><li class="comment">
<div class="comment-content"><p>Great post, thanks a lot for this!</p></div></li></ol></div></main></div>
<aside id="secondary" class="widget-area"><section class="widget"><h2 class="widget-title">Recent Posts</h2><ul><li><a href="/x">Other</a></li></ul></section></aside></div>
<footer id="colophon" class="site-footer"><div class="site-info">Proudly powered by Something</div></footer></div></body></html>"""
WIKI = f"""<html><head><title>t</title></head><body class="mediawiki skin"><div id="content" class="mw-body" role="main">
<h1 id="firstHeading" class="firstHeading">River</h1><div id="bodyContent" class="mw-body-content"><div id="mw-content-text"><div class="mw-parser-output">
{"".join(f'<p>A <a href="/w">river</a> is <a href="/w">water</a>. {t}<sup class="reference"><a href="#c">[1]</a></sup></p>' for t in TEXTS)}
</div></div></div></div><div id="mw-navigation"><div id="mw-panel"><div class="portal" role="navigation"><h3>Navigation</h3>
<ul><li><a href="/m">Main page</a></li><li><a href="/r">Random article</a></li></ul></div></div></div>
<div id="footer" role="contentinfo"><ul><li>This page was last edited on Monday.</li><li><a href="/p">Privacy policy</a></li></ul></div></body></html>"""
NESTED = f"""<html><body><div class="outer"><div class="top-bar"><a href="/">Home</a> <a href="/l">Login</a></div><div class="middle">
<div class="left"><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></div><div class="right"><div class="box"><h1>River</h1>
<div class="txt">{"".join(f"<div>{p}</div>" for p in PARAGRAPHS)}</div></div></div></div>
<div class="footer">© 2020 Someone. All rights reserved.</div></div></body></html>"""
PLAIN = "<title>t</title><h1>River</h1><p>" + "<p>".join(TEXTS)
LAYOUTS = {
    "blog": (BLOG, ["The river", TEXTS[0], "Why it moved", *TEXTS[1:]]),
    "wiki": (WIKI, ["River", *[f"A river is water. {t}[1]" for t in TEXTS]]),
    "nested": (NESTED, ["River", *TEXTS]),
    "plain": (PLAIN, ["River", *TEXTS]),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_is_kept_whole_and_alone(name):
    page, wanted = LAYOUTS[name]
    assert main_text.main_texts([page], main_text.trained_labeller())[0].split("\n") == wanted


@pytest.mark.parametrize("name", ["svg-icon", "select-box", "template-part", "style-guide"])
def test_custom_elements_are_not_skipped(name):
    assert [b.text for b in read_blocks(f"<p>One.</p><{name}><p>Two.</p></{name}><p>Three.</p>")] == ["One.", "Two.", "Three."]


def test_page_without_end_of_head():
    assert [b.text for b in read_blocks("<html><head><meta charset=x><title>No.</title><p>One.<p>Two.")] == ["One.", "Two."]
    assert [b.text for b in read_blocks("<head><title>No.</title>One. <b>Two.</b>")] == ["One. Two."]


def test_less_than_signs_at_the_end_are_text():
    assert [b.text for b in read_blocks("<p>if a < b then c <3")] == ["if a < b then c <3"]
    assert [b.text for b in read_blocks("<p>One.<p class='x")] == ["One."]
