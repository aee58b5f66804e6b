"""Main text of pages, tool calls, and exact search, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from sellerscope.llm import main_text, ranked_search, tool_calls
from sellerscope.llm.words import word_hashes
from tests.llm.conftest import prose

ARTICLE = "The harbour was quiet in the morning, and the boats that had come in by night lay at the pier."
PAGE = f"""<!doctype html><html><head><title>Harbour - The Paper</title><style>p {{ color: red }}</style></head>
<body class="comments-on"><div class="cookie-notice">We use cookies for the best experience on all of our pages and to count visits.</div>
<nav><a href="/">Home</a> <a href="/news">News</a></nav>
<article><header><h1>Quiet&nbsp;harbour</h1></header><p>{ARTICLE}</p>
<div class="ad">Buy the boat of the year now, it is the best that you can get for so little money.</div>
<p>Short &amp; true.</p><p>{ARTICLE.replace("quiet", "<b>loud</b>")}<br>More   of
it.</p><form><input name="q"><p>Tell us what you think of the page and of the work that we do here.</p></form>
<script>var x = "<p>no</p>";</script></article>
<section id="comments"><p>I was there that morning and it was not quiet at all, as all of us who live here know.</p></section>
<footer>All rights reserved by the publisher of the paper and by those who write for it.</footer></body></html>"""


def test_article_without_what_surrounds_it():
    loud = ARTICLE.replace("quiet", "loud")
    assert main_text.main_text(PAGE) == f"Quiet harbour\n{ARTICLE}\nShort & true.\n{loud} More of it."


@pytest.mark.parametrize("page", [None, "", "   ", "<html></html>", "<script>x", "<!-- never closed", "<p", "</div></p>"])
def test_pages_without_text(page):
    assert main_text.main_text(page) == ""


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<p title=don't>First.</p><p>It's the second.</p>", "First.\nIt's the second."),
        ("<p data-x='a>b' title=\"it's > that\">First.</p>", "First."),
        ("<h2 id='search-results'>Results</h2><h2 id=comments>Comments on the law</h2>", "Results\nComments on the law"),
        ("<p class='related-work'>Others wrote on it.</p><p class='overflow-hidden'>More.</p>", "Others wrote on it.\nMore."),
        ("<p>Before.</p><p><a href='/x'>The whole report</a></p><p>After.</p>", "Before.\nThe whole report\nAfter."),
        ("<p>Before.</p><ul><li><a href='/x'>One</a><li><a href='/y'>Two</a></ul><p>After.</p>", "Before.\nAfter."),
        ("<p>The har<!-- x -->bour<script>1</script>s and <svg><g><path></g></svg>pi<!---->ers.</p>", "The harbours and piers."),
        ("<p>The <span class='ad'>buy <span>now</span> it</span>pier.</p>", "The pier."),
        ("<p><span class=ad>Buy.<p>The pier.<p class=ad>Buy.<p>The boat.", "The pier.\nThe boat."),
        ("<p>Pier.</p><div class='comment-list'><p>I saw it.</p></div><div id='adSlot3'>Buy.</div>", "Pier."),
        ("<p>Fish &am<!-- -->p; chips, 3 < 4.</p>", "Fish &amp; chips, 3 < 4."),
    ],
)
def test_markup_inside_an_article(inside, text):
    assert main_text.main_text(f"<body><article>{inside}</article></body>") == text


def test_neighbours_decide_short_blocks():
    menu = "<div><a href='/a'>News</a></div><div>Today</div><div><a href='/b'>Sport</a></div>"
    page = f"<body>{menu}<div>Quiet harbour</div><div>{ARTICLE}</div><div>Short.</div><div>{ARTICLE}</div>{menu}</body>"
    assert main_text.main_text(page) == f"Quiet harbour\n{ARTICLE}\nShort.\n{ARTICLE}"


@pytest.mark.parametrize("piece", ["<div>", "<p>", "<span class=ad>", "<b>x", "</div>", "<i", "<a b='", "<!-", "<li><p>", "<svg>", "<div></span>"])
def test_time_grows_with_the_length_of_broken_pages(piece):
    start = time.process_time()
    main_text.main_text(piece * 100_000)
    assert time.process_time() - start < 5


def test_short_paragraphs_without_an_article_element():
    page = "<body><nav><a href='/'>Home</a></nav><div><p>Satama oli hiljainen.</p><p>Veneet lepäsivät.</p></div><footer>Lehti</footer></body>"
    assert main_text.main_text(page) == "Satama oli hiljainen.\nVeneet lepäsivät."
    assert main_text.main_text(f"<article>Lyhyt.</article>{page}") == "Lyhyt."


def test_extracted_keeps_every_row(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "v", "<p>" * 5000 + ARTICLE)]
    found = main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 4 and all(r["text"] is not None for r in found)
    assert [r["text"] for r in found if r["page_id"] == 2] == [ARTICLE]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    rows = [  # an invented conversation
        ("c", 0, "call", "a", "search", '{"query": "x", "limit": 3}', None),
        ("c", 1, "result", "a", None, '{"b": 1, "a": ["\\u00e9", null]}', None),
        ("c", 2, "call", "b", "search", '{"query": "y"}', ["a", "gone"]),
        ("c", 3, "result", "b", None, "plain text", None),
        ("c", 4, "call", "p", "search", '{"limit": "many", "extra": true}', ["q"]),
        ("c", 5, "call", "q", "nothing", "not json", ["p"]),
        ("c", 6, "result", "z", None, "{}", None),
        ("c", 7, "call", None, "search", '{"query": "z"}', None),
        ("c", 8, "call", "a", "search", '{"query": "again"}', None),
        (None, None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, kind string, call_id string, name string, body string, needs array<string>")
    tools = spark.createDataFrame([("search", {"query": "string", "limit": "integer"}, ["query"])], "name string, types map<string, string>, required array<string>")
    found = tool_calls.linked_tool_calls(messages, tools).collect()
    assert len(found) == len(rows)
    by_turn = {r["turn"]: r for r in found}
    assert {t: r["step"] for t, r in by_turn.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: None, 5: None, 6: None, 7: None, 8: None, None: None}
    assert {t: sorted(r["problems"]) for t, r in by_turn.items() if t is not None} == {
        0: [],
        1: [],
        2: ["unknown_need"],
        3: [],
        4: ["cycle", "missing:query", "no_result", "unexpected:extra", "wrong_type:limit"],
        5: ["cycle", "invalid_json", "no_result", "unknown_tool"],
        6: ["no_call"],
        7: ["no_id"],
        8: ["repeated_id"],
    }
    assert by_turn[0]["message"] == '{"arguments":{"limit":3,"query":"x"},"id":"a","name":"search","type":"call"}'
    assert by_turn[1]["message"] == '{"content":{"a":["é",null],"b":1},"id":"a","name":"search","type":"result"}'
    assert by_turn[3]["message"] == '{"content":"plain text","id":"b","name":"search","type":"result"}'


def test_plain_turns_stay_in_their_place(spark):
    rows = [  # an invented conversation
        ("c", 0, "system", None, None, "Be brief.", None),
        ("c", 1, "user", None, None, "17", None),
        ("c", 2, "call", "a", "search", "{}", None),
        ("c", 3, "result", "a", None, "{}", None),
        ("c", 4, "assistant", None, None, "One moment.", None),
        ("c", 5, "call", "b", "search", "{}", ["a"]),
        ("c", 6, "result", "b", None, "{}", None),
        ("c", 7, "assistant", None, None, "Done.", None),
        ("d", 0, "user", None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, kind string, call_id string, name string, body string, needs array<string>")
    tools = spark.createDataFrame([("search", {}, [])], "name string, types map<string, string>, required array<string>")
    found = sorted(tool_calls.linked_tool_calls(messages, tools).collect(), key=lambda r: (r["conv_id"], r["step"], r["turn"]))
    assert [(r["conv_id"], r["turn"]) for r in found] == [r[:2] for r in rows]
    assert all(r["problems"] == [] for r in found)
    assert found[0]["message"] == '{"content":"Be brief.","role":"system","type":"message"}'
    assert found[1]["message"] == '{"content":"17","role":"user","type":"message"}'


def test_no_tool_calls(spark):
    messages = spark.createDataFrame([], "conv_id string, turn int, kind string, call_id string, name string, body string, needs array<string>")
    tools = spark.createDataFrame([], "name string, types map<string, string>, required array<string>")
    assert tool_calls.linked_tool_calls(messages, tools).count() == 0


def best_by_scoring_all(texts: dict, queries: dict, k: int) -> dict:
    """BM25 of every query and document, term by term."""
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) for i, t in texts.items()}
    counts = {i: Counter(w) for i, w in words.items()}
    holders = Counter(w for c in counts.values() for w in c)
    mean = max(1, sum(map(len, words.values())) / len(words))
    found = {}
    for q, text in queries.items():
        scores = defaultdict(float)
        for w in set(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())):
            idf = math.log(1 + (len(words) - holders[w] + 0.5) / (holders[w] + 0.5))
            for i, c in counts.items():
                if c[w]:
                    norm = ranked_search.K1 * (1 - ranked_search.B + ranked_search.B * len(words[i]) / mean)
                    scores[i] += idf * c[w] * (ranked_search.K1 + 1) / (c[w] + norm)
        found[q] = sorted(((round(-s, 9), i) for i, s in scores.items()))[:k]
    return found


@pytest.mark.parametrize("small_parts", [False, True])
def test_search_matches_scoring_every_document(spark, odd_documents, monkeypatch, small_parts):
    if small_parts:  # several passes over the queries
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20_000)
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    some = odd_documents.filter("doc_id % 10 = 0").selectExpr("doc_id as query_id", "text")
    rows = ranked_search.top_documents(odd_documents, some, k=10).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        found[r["query_id"]].append((round(-r["score"], 9), r["doc_id"]))
    want = best_by_scoring_all(texts, {i: t for i, t in texts.items() if i % 10 == 0}, 10)
    assert dict(found) == {q: best for q, best in want.items() if best}


def test_search_in_and_for_nothing(no_documents, odd_documents):
    nothing = no_documents.selectExpr("doc_id as query_id", "text")
    assert ranked_search.top_documents(odd_documents, nothing).count() == 0
    assert ranked_search.top_documents(no_documents, odd_documents.selectExpr("doc_id as query_id", "text")).count() == 0


def test_index_searches_for_many_queries_at_once():
    """The candidates hold the best documents of every query, and none that falls short of the score asked for."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(3, 80)).encode() for _ in range(300)]
    hashes, bounds = word_hashes(texts)
    vocabulary = np.unique(hashes)
    queries = [np.unique(np.searchsorted(vocabulary, hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)][:90]
    idf = np.linspace(0.1, 9, len(vocabulary))
    index = ranked_search.BlockIndex(texts, vocabulary, 40.0)
    weights = np.zeros((len(queries), len(vocabulary)))
    for q, terms in enumerate(queries):
        weights[q, terms] = idf[terms]
    every = np.array([index.scores(np.arange(len(texts)), w) for w in weights])
    fifth = np.sort(every, axis=1)[:, -5]
    for least in (np.zeros(len(queries)), fifth, every.max(axis=1) * 1.01):
        found = set(zip(*(x.tolist() for x in index.candidates(queries, idf, 5, least)), strict=True))
        enough = every >= np.maximum(fifth, least)[:, None]
        assert found == set(zip(*(x.tolist() for x in np.nonzero(enough)), strict=True))
