"""Main text of pages: markup rules, tree matching against brute force, and templates of hosts."""

from __future__ import annotations

import random
from functools import cache

import pytest

from quarry.llm.article_text import Template, extract_text, match_trees
from quarry.llm.page_parts import PageReader, Tree

# All pages here are made up for the tests.
MARKED = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>";</script></head><body class="has-sidebar">
<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<main><article><header><h1>A &amp; B</h1></header><p>One<b> two\n  three&nbsp;four<br>five<p title="a>b">Don't stop &lt;i&gt; 1 < 2
<ul><li>x<li>y</ul><!-- <p>no</p> --><div class="ad-slot">Buy</div><form><input>Sign</form>
<section id="comments"><article>Nice post</article></section></article></main>
<aside>Also read</aside><footer>&copy; us</footer>"""


def texts(page: str | None) -> list[str]:
    return [b.text for b in PageReader(page).blocks]


def test_blocks_of_a_marked_article():
    assert texts(MARKED) == ["A & B", "One two three four five", "Don't stop <i> 1 < 2", "x", "y"]
    assert all(b.in_article for b in PageReader(MARKED).blocks)


@pytest.mark.parametrize("page, expected", [
    (None, []), ("", []), ("plain", ["plain"]), ("<p>cut <b", ["cut"]), ("<p>a<script>x", ["a"]), ("<p a='>b<p>c", ["b", "c"]),
    ("<head><title>t</title><p>body text", ["body text"]), ("<nav>menu<body><p>a", ["a"]), ("</div></p>a</b>", ["a"]),
    ("<div>" * 5000 + "deep" + "</div>" * 5000, ["deep"]), ("<div>a</div>" * 3000, ["a"] * 3000),
    ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]), ("a <button>b</button>c", ["a c"]), ("&amp;lt; &#x41;&bogus;", ["&lt; A&bogus;"])])
def test_odd_markup(page, expected):
    assert texts(page) == expected


def brute_force(a: Tree, b: Tree) -> int:
    """Size of the largest mapping that keeps labels, parents and the order of children, by plain recursion."""
    @cache
    def node(x, y):
        return 1 + forest(tuple(a.children[x]), tuple(b.children[y])) if a.labels[x] == b.labels[y] else 0

    @cache
    def forest(xs, ys):
        if not xs or not ys:
            return 0
        return max(forest(xs[1:], ys), forest(xs, ys[1:]), node(xs[0], ys[0]) and node(xs[0], ys[0]) + forest(xs[1:], ys[1:]))

    return node(0, 0)


def random_tree(pick: random.Random) -> Tree:
    tree = Tree()
    for _ in range(pick.randint(0, 12)):
        tree.add(pick.randrange(len(tree.labels)), pick.choice("ab"))
    return tree


def test_tree_matching_is_largest_and_keeps_order():
    pick = random.Random(3)
    for _ in range(400):
        a, b = random_tree(pick), random_tree(pick)
        mapping = match_trees(a, b)
        assert len(mapping) == brute_force(a, b) == len(set(mapping.values()))
        for parent, children in enumerate(b.children):
            matched = [mapping[c] for c in children if c in mapping]
            assert all(a.labels[mapping[c]] == b.labels[c] for c in children if c in mapping)
            assert matched == [c for c in a.children[mapping.get(parent, 0)] if c in matched]


def test_merged_template_holds_every_tree():
    pick = random.Random(4)
    for _ in range(50):
        merged, trees = Template(), [random_tree(pick) for _ in range(6)]
        for tree in trees:
            merged.add(Template(tree, [1] * len(tree.labels)))
        assert merged.pages[0] == 6 and len(merged.pages) == len(merged.tree.labels)
        assert all(len(match_trees(merged.tree, tree)) == len(tree.labels) for tree in trees)


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    # No element says what it is: only comparison with the host's other pages tells menu and closing line from the text.
    page = "<div><div>Start</div><div>{extra}</div></div><div><h1>Title {k}</h1><p>Story {k}</p><p>Thanks for reading</p></div><div>Imprint</div>"
    rows = [(k, f"http://News.example.org/{k}", page.format(k=k, extra=f"<div>Late news {k}</div>" if k % 3 == 0 else "")) for k in range(9)]
    rows += [(100, "http://lone.example.org", "<div>Start</div><p>Text"), (101, None, page.format(k=101, extra="")), (102, "http://lone.example.org", None),
             (0, "http://news.example.org/0", rows[0][2])]
    found = extract_text(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, tree int"))
    assert found.columns == ["page_id", "url", "text"]
    got = sorted((r["page_id"], r["text"]) for r in found.collect())
    own = [(k, (f"Late news {k}\n" if k % 3 == 0 else "") + f"Title {k}\nStory {k}") for k in [0, *range(9)]]
    assert got == own + [(100, "Start\nText"), (101, "Start\nTitle 101\nStory 101\nThanks for reading\nImprint"), (102, "")]


def test_copies_of_an_article_are_no_template(spark):
    page = "<article><p>Copied everywhere</p><p>Second part</p></article>"
    rows = spark.createDataFrame([(k, "http://a.example.org/", page) for k in range(40)], "page_id long, url string, html string")
    assert {r["text"] for r in extract_text(rows).collect()} == {"Copied everywhere\nSecond part"}
    assert extract_text(rows.where("false")).count() == 0
