"""Page text, URL rules, secret findings and quotation links on small made-up rows."""

from __future__ import annotations

from corpusflow.llm.html_text import Page, chosen, extracted_text, train_node_trees
from corpusflow.llm.quotations import linked_conversations, threaded_conversations
from corpusflow.llm.secret_scan import _findings, scanned_secrets, train_forest
from corpusflow.llm.url_filter import judged_urls, train_url_model

from .conftest import made_up_text


def test_page_text(spark):
    page = lambda k, mark="": (
        f"<html><head><title>t</title><script>x('<p>')</script></head><body><nav><ul><li><a href=/a>{made_up_text(k, 3)}</a></li></ul></nav>"
        f"<article{mark}><h1>Caf&eacute; {k}</h1><p>{made_up_text(k, 40)}<br>end<p>A &amp; B</article>"
        f"<div class=ad>{made_up_text(k + 1, 9)}</div><footer>&copy; {made_up_text(k, 5)}</footer></body></html>"
    )
    trees = train_node_trees(spark.createDataFrame([(page(k, ' data-main="1"'),) for k in range(40)], "html string"))
    rows = [(1, "u", page(77)), (1, "u", page(77)), (2, None, None), (None, "v", ""), (4, "w", "<p>unclosed <b> tags </i> &am")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("x", "y").selectExpr("*", "1 as parent", "2 as label")
    got = extracted_text(pages, trees).collect()
    wanted = " ".join(f"Café 77 {made_up_text(77, 40)} end A & B".split())
    assert [r["text"] for r in got if r["page_id"] == 1] == [wanted, wanted]
    assert len(got) == 5 and {(r["text"], r["n_chars"]) for r in got if r["page_id"] in (2, None)} == {("", 0)}
    assert extracted_text(pages.where("false"), trees).count() == 0


def test_left_out_head_end_and_self_closed_drawings_hide_nothing():
    seen = lambda html: "".join(text for _, text in Page(html).text).split()
    assert seen("<head><meta charset=utf-8><title>t</title><style>s</style><body><p>one<p>two") == ["one", "two"]
    assert seen("<head><title>t</title><p>one") == seen("<head><title>t</title>one") == ["one"]
    assert seen('<p>one <svg width="1"/> two <math/> three <svg><path/><text>no</text></svg> four') == ["one", "two", "three", "four"]


def test_nothing_is_kept_inside_a_dropped_element():
    assert chosen([-1, 0, 1, 0], [0.9, 0.01, 0.6, 0.8]) == [True, False, False, True]


def test_url_rules_and_model(spark):
    labelled = [(f"http://{name}-{k}.example/{k}", bad) for k in range(12) for name, bad in (("casino", 1), ("garden", 0))]
    model = train_url_model(spark.createDataFrame(labelled, "url string, blocked int"))
    rules = [("allow", "org", "/"), ("block", "a.org", "/x"), ("block", "com", "/de/")]
    urls = ["HTTP://WWW.A.ORG/x/1?q#f", "http://a.org/y", "http://ba.org/x", "https://b.com/de/1", "http://casino.example/7?u=http://a.org/x", "http://garden.example", "no scheme", None, ""]
    pages = spark.createDataFrame([(k, u, "own") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = [tuple(r)[1:] for r in judged_urls(pages, rules, model).orderBy("page_id").collect()]
    assert got[:6] == [
        ("www.a.org", "/x/1", "a.org/x", "block"), ("a.org", "/y", "org/", "allow"), ("ba.org", "/x", "org/", "allow"),
        ("b.com", "/de/1", "com/de/", "block"), ("casino.example", "/7", None, "block"), ("garden.example", "", None, "allow"),
    ]
    assert [g[:3] for g in got[6:]] == [("", "", None)] * 3
    assert judged_urls(pages.where("false"), rules, model).count() == 0


def test_secrets(spark):
    """The credentials are invented for the test."""
    key = lambda k: f"{(k + 3) * 0x9E3779B97F4A7C15F39CC0605CEDC8341082276B:040x}"[-40:]
    labelled = [(f'set token = "{key(k)}" here', 1) for k in range(40)] + [(f"order number {10**17 + k} was sent", 0) for k in range(40)]
    documents = spark.createDataFrame([(1, f'my token = "{key(99)}" and 1234567890123456789 too', 0.5), (2, None, 0.5), (3, "", 0.5)], "doc_id long, text string, probability double")
    forest = train_forest(spark.createDataFrame(labelled, "text string, secret int"), documents)
    got = scanned_secrets(documents, forest).orderBy("place").collect()
    assert [(r["doc_id"], r["n_chars"], r["is_secret"]) for r in got] == [(1, 40, True), (1, 19, False)]
    assert scanned_secrets(documents.where("false"), forest).count() == 0


def test_quotes_link_replies(spark):
    """An invented exchange in which turn 3 answers turn 0, not turn 2."""
    rows = [
        (1, 0, "user", "Shall we meet?\nAt noon?"), (1, 1, "assistant", "> Shall we meet?\n> At noon?\nYes."),
        (1, 2, "user", ">> At noon?\n> yes.\n\nGood."), (1, 3, "assistant", "> at  NOON?\nOr later."),
        (1, 4, "user", "> never written\nWhat?"), (2, 0, "user", "> Yes.\nElsewhere"), (3, None, None, None), (1, 2, "user", ">> At noon?\n> yes.\n\nGood."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as message", "2 as root")
    got = linked_conversations(messages).orderBy("conv_id", "turn").collect()
    assert [(r["turn"], r["text"], r["parent_turn"], r["root_turn"], r["depth"]) for r in got] == [
        (0, "Shall we meet?\nAt noon?", None, 0, 0), (1, "Yes.", 0, 0, 1), (2, "Good.", 1, 0, 2), (2, "Good.", 1, 0, 2),
        (3, "Or later.", 0, 0, 1), (4, "What?", None, 4, 0), (0, "Elsewhere", None, 0, 0), (None, "", None, None, 0),
    ]
    assert linked_conversations(messages.where("false")).count() == 0


def test_quotes_link_to_the_latest_writer_of_the_whole_passage(spark, monkeypatch):
    """An invented exchange with repeated lines, over turns that lie in several blocks."""
    said = {1: "Yes", 3: "Yes", 4: "> Yes\nGood", 5: "One\nTwo\nThree", 6: "Two", 7: "> One\n> Two\nWhich?", 8: "> Two\nThat.", 9: "Three\nOne", 10: "> Two\n> Three\nBoth", 11: "> yes\n>> Yes\nFine"}
    messages = spark.createDataFrame([(1, t, "user", x) for t, x in said.items()], "conv_id long, turn int, role string, text string")
    for block in (4096, 3):
        monkeypatch.setattr("corpusflow.llm.quotations.BLOCK_TURNS", block)
        got = {r["turn"]: r["parent_turn"] for r in linked_conversations(messages).collect()}
        assert got == {1: None, 3: None, 4: 3, 5: None, 6: None, 7: 5, 8: 6, 9: None, 10: 5, 11: 3}
    threads = {r["root_turn"]: [m["turn"] for m in r["messages"]] for r in threaded_conversations(messages).collect()}
    assert threads == {1: [1], 3: [3, 4, 11], 5: [5, 7, 10], 6: [6, 8], 9: [9]}
    monkeypatch.setattr("corpusflow.llm.quotations.ROW_MESSAGES", 2)
    split = threaded_conversations(messages.unionByName(messages.where("turn = 4"))).where("root_turn = 3").orderBy("from_turn", "part").collect()
    assert [m["turn"] for r in split for m in r["messages"]] == [3, 4, 4, 11]


def test_every_key_of_a_word_and_short_passwords_are_findings(spark):
    """The credentials are invented for the test."""
    hexes = "0f" * 9, "a1b2c3d4e5" * 4
    texts = [
        f'{{"id":"{hexes[0]}","token":"{hexes[1]}"}}', "login password=Xk9!vq2Lp now", 'passwd: "hunter-two" and', "API_KEY = abcdefgh", "author: somebody-else a=b",
        f"AWS_SECRET_ACCESS_KEY={hexes[1]}", "{" * 3 + ",".join(f"k{k}:{k:020d}" for k in range(3000)), None, "",
    ]
    found = _findings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"]).collect()
    values = lambda k: [(r["place"], r["finding"]) for r in found if r["doc_id"] == k]
    assert values(0) == [(0, hexes[0]), (0, hexes[1])] and [r["before"].endswith('token":"') for r in found if r["doc_id"] == 0] == [False, True]
    assert values(1) == [(1, "Xk9!vq2Lp")] and values(2) == [(1, "hunter-two")] and values(3) == [(2, "abcdefgh")] and values(4) == []
    assert values(5) == [(0, hexes[1])] and len(values(6)) == 3000 and values(7) == values(8) == []
