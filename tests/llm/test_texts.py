"""Encoding, chat formatting, pages, URLs, leaks, languages and toxicity on small made-up rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bandwise.llm import bpe_chunks, chat_format, decontaminate, html_text, language_id, toxicity, url_filter

ODD = ["", None, " ", "a", "word " * 3000, "é ü  \n\n x <|endoftext|> y", "日本語" * 400, "It's 12,5 km!?  \t", "x" * 5000, "\x00 null \r\n", "a ", " \u00a0b", "  c", " d\n e  f \u00a0 g"]


def test_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe_chunks.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(t, 1) for t in ODD * 2], "text string, ids int")
    for r in bpe_chunks.encode_texts(docs, "text", path).collect():
        ids = library.encode(r["row"]["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_python_workers_keep_no_texts_between_steps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe_chunks.TOKENIZER_FILE)
    docs = spark.range(64, numPartitions=8).selectExpr("id AS item", "concat('made-up words of text ', id) AS text")
    bpe_chunks.encode_texts(docs, "text", path).collect()
    decontaminate.find_leaks(docs, "text", docs.limit(2), "item", "text").collect()

    @F.arrow_udf("long")
    def held(ids):
        return pa.array([bpe_chunks._encoder(path).held + len(decontaminate._WORDS)] * len(ids), pa.int64())

    assert spark.range(64, numPartitions=8).agg(F.max(held("id"))).first()[0] == 0


def test_chat_round_trip(spark):
    # Made-up turns whose texts imitate control strings.
    texts = ["<|end|>", "a<", "|turn|>\\", "<\\|text|>", None, "</s>[INST] é"]
    part = "struct<type: string, text: string, ref: string, width: int, height: int>"
    rows = [(1, i, "assistant" if i % 2 else "<|user|>", [("text", t, None, None, None), ("image", None, "img", 56, 29), ("text", t, None, None, None)]) for i, t in enumerate(texts)]
    turns = spark.createDataFrame([*rows, (2, None, None, None)], f"conv_id int, turn int, role string, parts array<{part}>")
    whole = chat_format.format_conversations(turns)
    read = whole.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    one, two = read.orderBy("conv_id").collect()
    want = [(role, f"{parts[0][1] or ''}<|image|>{parts[0][1] or ''}") for _, _, role, parts in rows]
    assert [(t["role"], t["text"]) for t in one["turns"]] == want
    assert one["loss"] == "".join(t for role, t in want if role == "assistant")
    assert [tuple(a) for a in one["attachments"]] == [("image", "img", 4)] * len(texts)
    assert [tuple(t) for t in two["turns"]] == [("", "")]


def test_pages(spark):
    source = (
        "<html><head><title>T</title></head><body><nav>Menu</nav><div class='cookie notice'>Ok?</div><article><h1>A &amp; B</h1>"
        "<p>one\n <b>two</b><br>three<aside>side</aside><div class='comments'>c</div><script>'</article>'</script><p>last</article><footer>f</footer>"
    )
    shared = "<p>the same eight or more words stand on each page</p>"
    pages = [(1, source), (2, None), (3, ""), (4, f"{shared}<p>own text"), (5, f"{shared}<p>other text")]
    df = spark.createDataFrame(pages, "key int, html string")
    got = {r["row"]["key"]: r["text"] for r in html_text.extract_text(df, "html", F.lit("host")).collect()}
    assert got == {1: "A & B\n\none two three\n\nlast", 2: "", 3: "", 4: "own text", 5: "other text"}


def test_names_count_on_every_block_and_broken_tags_leave_no_markup():
    import time

    inside = "<ul><li>one<li class='ad'>buy<li>two</ul><p class=comment>no<p>three<blockquote class='comments'><p>no</p></blockquote><table><tr><td class=promo>no<td>four</table>"
    assert html_text.page_blocks(f"<article>{inside}</article>")[0] == ["one", "two", "three", "four"]
    assert html_text.page_blocks('<article><p title="x>hello<p>you</article>')[0] == ["hello", "you"]
    for broken in ('<p a="', "<p a='>x", '<p title="x>y', "<p>", "<li class='ad'>", '"<p ', "<div></p>"):
        start = time.perf_counter()
        html_text.page_blocks(broken * (1_000_000 // len(broken)) + '"')
        assert time.perf_counter() - start < 10


def test_pages_of_a_large_host_are_compared_across_groups(spark, monkeypatch):
    pages = [(i, f"<p>pair {i // 2} has these nine words on two pages</p><p>{i} is the own text") for i in range(12)]
    df = spark.createDataFrame(pages, "key int, html string")
    for size in (html_text.GROUP_PAGES, 3, 1):
        monkeypatch.setattr(html_text, "GROUP_PAGES", size)
        got = {r["row"]["key"]: r["text"] for r in html_text.extract_text(df, "html", F.lit("host")).collect()}
        assert got == {i: f"{i} is the own text" for i in range(12)}


def test_repeated_tokens():
    rng, run = np.random.default_rng(0), html_text.REPEATED_TOKENS
    for _ in range(30):
        tokens, pages = rng.integers(0, 2, 150), np.sort(rng.integers(0, 5, 150))
        seen, want = {}, np.zeros(150, bool)
        for i in range(150 - run + 1):
            if pages[i] == pages[i + run - 1]:
                seen.setdefault(tuple(tokens[i : i + run]), []).append(i)
        for places in seen.values():
            if len({pages[i] for i in places}) > 1:
                for i in places:
                    want[i : i + run] = True
        assert (html_text.repeated_tokens(tokens, pages) == want).all()


def test_urls(spark):
    good = [f"https://news{i}.example.net/en/{i}" for i in range(40)]
    bad = [f"http://casino-win{i}.example.net/win/{i}" for i in range(20)] + ["http://casin0-win.example.net/win/7"]
    fixed = {"HTTP://WWW.Example.ORG/es/1?q": "block", "http://a.org": "allow", "http://xcom/de/": "allow", "http://x.com/de/#a": "block", "x": "allow", "": "allow"}
    df = spark.createDataFrame([(u, "h") for u in [*good, *bad, *fixed, None]], "url string, host string")
    got = {r["row"]["url"]: r for r in url_filter.filter_urls(df, "url", url_filter.PAGE_RULES).collect()}
    assert {got[u]["verdict"] for u in good} == {"allow"}
    assert {got[u]["verdict"] for u in bad} == {"block"}
    assert {u: got[u]["verdict"] for u in fixed} == fixed
    assert (got["HTTP://WWW.Example.ORG/es/1?q"]["host"], got["HTTP://WWW.Example.ORG/es/1?q"]["path"]) == ("www.example.org", "/es/1")
    assert (got[None]["host"], got[None]["path"], got[None]["rule"]) == ("", "", None)


def test_leaks(spark):
    item = "When Alice has 12 apples and gives Bob 5 km of them then how many does Alice keep today"
    changed = "so: when Carol has 99 apples and gives Dave 7 km of them then how many does Carol keep today ok"
    mixed = "so: when Carol has 99 apples and gives Carol 7 km of them then how many does Erik and so on"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([item, changed, mixed, item[:40], "", None])], "item int, text string")
    items = spark.createDataFrame([(5, item), (None, item), (6, None), (7, "")], "item_id int, text string")
    got = {r["row"]["item"]: [x["item"] for x in r["leaks"]] for r in decontaminate.find_leaks(docs, "text", items, "item_id", "text").collect()}
    assert got == {0: [5], 1: [5], 2: [], 3: [], 4: [], 5: []}


def test_leaks_in_other_case_and_with_names_that_begin_sentences(spark):
    # Made-up questions; the second one's names stand only where sentences begin.
    first = "When Alice has 12 apples and gives Bob 5 km of them then how many does Alice keep today"
    second = "Alice has 12 apples in a bag. Bob takes 5 of them away. Alice then buys 3 more at the shop. How many are there now?"
    renamed = second.replace("Alice", "Zoe").replace("Bob", "Yann").replace("12", "40")
    one_for_two = second.replace("Alice", "Zoe").replace("Bob", "Zoe")
    texts = [f(t) for t in (first, second) for f in (str.lower, str.upper, str.title)]
    docs = spark.createDataFrame(list(enumerate([*texts, f"so it goes. {renamed}", one_for_two])), "doc int, text string")
    items = spark.createDataFrame([(1, first), (2, second)], "item_id int, text string")
    got = {r["row"]["doc"]: [x["item"] for x in r["leaks"]] for r in decontaminate.find_leaks(docs, "text", items, "item_id", "text").collect()}
    assert got == {0: [1], 1: [1], 2: [1], 3: [2], 4: [2], 5: [2], 6: [2], 7: []}


def test_leaks_with_inner_capitals_numbers_in_words_and_shared_ids(spark):
    # Made-up questions.
    item = "When Alice has 12 apples and gives Bob 25 of them to eat then how many does Alice keep today"
    named = item.replace("Alice", "McAdam").replace("Bob", "O'Neil")
    spelled = item.replace("12", "twelve").replace("25", "Twenty-five")
    unequal = item.replace("Alice", "Carol").replace("Bob", "Carol")
    other = "A train leaves the old town at noon and reaches the far coast after six long hours of travel"
    docs = spark.createDataFrame(list(enumerate([named, spelled, unequal, other, other.replace("six", "9")])), "doc int, text string")
    for items in ([(1, item), (1, other)], [(1, other), (1, item)]):
        found = decontaminate.find_leaks(docs, "text", spark.createDataFrame(items, "item_id int, text string"), "item_id", "text").collect()
        assert {r["row"]["doc"]: [x["item"] for x in r["leaks"]] for r in found} == {0: [1], 1: [1], 2: [], 3: [1], 4: [1]}
    assert [decontaminate._spelled(w) for w in ("twelve", "thirty-one", "ten-two", "one", "twenty-", "x-two")] == ["12", "31", None, None, "20", None]


def test_languages_of_unlabelled_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    declared = F.when(F.col("doc_id") % 2 == 0, F.col("lang"))
    got = language_id.identify_languages(docs, "text", declared, F.lit(None).cast("string")).where("row.doc_id % 2 = 1")
    right = got.agg(F.avg((F.col("language") == F.col("row.lang")).cast("int"))).first()[0]
    assert right > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("a",)], "text string")
    assert not any(r["accepted"] for r in language_id.identify_languages(odd, "text", F.lit("en"), F.lit("x")).collect())


def test_texts_in_no_known_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    others = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心。",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "31415 92653 58979 32384 62643",
        "$$$ %%% &&& *** ### @@@",
        "    \n  ",
    ]
    both = docs.unionByName(spark.createDataFrame([(t, None) for t in others], "text string, lang string"))
    got = language_id.identify_languages(both, "text", F.col("lang"), F.lit("x")).select("row.*", "language", "accepted").collect()
    assert {r["text"]: (r["language"], r["accepted"]) for r in got if r["text"] in others} == dict.fromkeys(others, (None, False))
    assert all(r["accepted"] for r in got if r["text"] not in others and len(r["text"] or "") > 2)


def test_toxicity_gradients_and_held_out_accuracy(spark):
    rng = np.random.default_rng(0)
    net = toxicity.Network()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    x, padding, y = rng.normal(size=(5, 7, 6 * toxicity.HIDDEN)), np.zeros((5, 7), bool), rng.integers(0, 2, 7).astype(float)

    def loss():
        s = net.logits(x, padding)
        return np.mean(np.log1p(np.exp(s)) - y * s)

    gradients, _ = net.gradients(x, padding, y)
    for name in ("attention", "out", "gates_a", "state_b"):
        at = tuple(rng.integers(0, n) for n in net.p[name].shape)
        net.p[name][at] += 1e-4
        up = loss()
        net.p[name][at] -= 2e-4
        assert (up - loss()) / 2e-4 == pytest.approx(gradients[name][at], rel=0.02, abs=1e-5)
        net.p[name][at] += 1e-4

    # Made-up texts: "zork" and "blag" stand for insults.
    words = ["".join(rng.choice(list("abcdefg"), 4)) for _ in range(200)]
    text = lambda bad: " ".join([*rng.choice(words, rng.integers(5, 120)), *(["zork" if rng.random() < 0.5 else "Blag!"] * bad), *rng.choice(words, 10)])
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame([*rows, (600, None, 0), (601, "", 0)], "doc_id int, text string, toxic int")
    labels = df.where("doc_id < 300").select("text", "toxic", F.lit(1 / 3).alias("share"))
    got = {r["row"]["doc_id"]: r["score"] for r in toxicity.score_toxicity(df, "text", labels).collect()}
    assert np.mean([(got[i] >= 0.7) == t for i, _, t in rows[300:]]) > 0.97
    assert got[600] == pytest.approx(got[601]) and got[600] < 0.5
