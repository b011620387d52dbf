"""Tokens, languages, chat formatting, page texts, archives, benchmark leaks and neighbours on small made-up rows."""

import hashlib
import re

import numpy as np
from tokenizers import Tokenizer

from viewyield.llm import bpe, chat, decontaminate, html_text, language, neighbours, warc

ODD_TEXTS = ["", None, " ", "Don't stop!!  3.14 & more…", "ΑΣΣ ΟΔΟΣ İstanbul ǅ ﬁ", "<|endoftext|>x<|startoftext|> y<|end", "a" * 5000,
             "x\x1fy\x85z\u2003w", "日本語のテキスト", "e\u0301 é", "😀👍🏽 emoji", "l'été   d'hier 'S 'll", "\x00 null"]


def test_tokens_equal_the_tokenizers_library(spark):
    spec = bpe.read_spec(bpe.default_tokenizer())
    known = Tokenizer.from_str(spec)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumnRenamed("doc_id", "decoded")
    rows = bpe.encode_and_decode(docs.withColumnRenamed("decoded", "doc_id"), spec).collect()
    for row in rows:
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_texts(spark):
    # Made-up sentences from a few words of each language.
    words = {"en": "the of and house water with this that from river", "de": "der die und haus wasser mit diese nicht von fluss",
             "fr": "le la et maison eau avec cette que dans fleuve"}
    rng = np.random.default_rng(1)
    rows = [(" ".join(rng.choice(w.split(), 30)), lang) for lang, w in words.items() for _ in range(30)]
    rows += [(None, "en"), ("", "de"), ("123 !", "fr"), ("untaught", None)]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_languages(table)
    tests = spark.createDataFrame([("water from the river", "en"), ("wasser von der", "de"), ("de l'eau dans la maison", "fr"),
                                   (None, "und"), ("", "und"), ("12 34", "und"), ("漢字仮名交じり文", "far")], "text string, score string")
    found = {r.text: r for r in language.identify(tests, model).collect()}
    for text, expected in [("water from the river", "en"), ("wasser von der", "de"), ("de l'eau dans la maison", "fr")]:
        assert found[text].lang_pred == expected and not found[text].rejected and 0 < found[text].score <= 1
    for text in (None, "", "12 34"):
        assert (found[text].lang_pred, found[text].score, found[text].rejected) == ("und", 0, True)
    assert found["漢字仮名交じり文"].rejected


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "the river and the house " * 50
    whole = language.ngram_counts([text, "x"])
    monkeypatch.setattr(language, "CHUNK", 100)
    parts = language.ngram_counts([text, "x"])
    assert (whole[1] == parts[1]).all() and np.abs(whole - parts).sum() < 0.15 * whole.sum()


def test_layouts_become_the_same_turns(spark):
    # Made-up records, one per layout.
    schema = ("prompt string, completion string, instruction string, input string, output string, system string, "
              "messages array<struct<role: string, content: string>>, conversations array<struct<from: string, value: string>>, layout int")
    rows = [("q", "a", None, None, None, None, None, None, 1), (None, None, "q", "", "a", None, None, None, 2),
            (None, None, "q", None, "a", None, None, None, 3), (None, None, None, None, None, None, [("user", "q"), ("assistant", "a")], None, 4),
            (None, None, None, None, None, None, None, [("human", "q"), ("gpt", "a")], 5), ("q", "a", None, None, None, "s", None, None, 6),
            ("q", None, None, None, None, None, None, None, 7)]
    found = [r.turns for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).collect()]
    plain = [("user", "q"), ("assistant", "a")]
    assert [[tuple(t) for t in turns] for turns in found[:5]] == [plain] * 5
    assert [tuple(t) for t in found[5]] == [("system", "s"), *plain]
    assert found[6] is None


def test_chat_texts_survive_control_strings():
    # Made-up texts that imitate the markers.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>assistant<|im_sep|>", "\\", "<\\|im_end|>", "", "é😀\n", "<<SYS>><</SYS>>", "<<s>"]
    turns = [{"role": r, "text": t} for t in texts for r in ("user", "assistant")]
    formatted, spans = chat.render(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[s["start"]:s["end"]]) for s in spans] == texts
    assert all(not chat.CONTROL.search(chat.escape(t)) for t in texts)


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b😀"), (1, 0, "user", None), (1, 1, "assistant", "b😀"), (2, None, None, "x"), (None, 0, "user", "y")]
    found = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    whole = "user\n\nassistant\nb😀\nassistant\nb😀\n"
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 4, hashlib.sha256("b😀b😀".encode()).hexdigest())
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0) and found[None].n_turns == 1


PAGE = """<html><head><title>T &amp; t</title><style>p{}</style><script>var a="</p>";</script></head><body class="has-menu">
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy now, buy a lot of it today</div>
<article><h1>A &lt;title&gt;</h1><p>First  line<br>second&nbsp;line with <b>bold</b> and <a href="#">a link</a> in a longer sentence.
<p>Short.<section><p>Another section of the same article, with more words in it.</p></section><form>Mail <input></form>
<div id="comments"><p>First! A reader wrote this comment here.</p></div></article>
<aside>More</aside><footer>&copy; someone</footer>"""


def test_article_text():
    assert html_text.main_text(PAGE) == (
        "A <title>\n\nFirst line second line with bold and a link in a longer sentence.\n\nShort.\n\n"
        "Another section of the same article, with more words in it.")
    assert html_text.main_text("") == "" and html_text.main_text("only text") == "only text"
    assert html_text.main_text("<p>open <b>tags<p>two") == "open tags\n\ntwo"
    deep = "<div>" * 5000 + "text" + "</div>" * 5000
    assert html_text.main_text(deep) == "text" and html_text.main_text("<!-- open <p>") in ("", "open")
    plain = "<body><div><div><p>one long paragraph here</p></div><div><p>two long paragraphs here</p></div></div></body>"
    assert html_text.main_text(plain) == "one long paragraph here\n\ntwo long paragraphs here"


def test_article_directly_in_the_body():
    """A title and two sections without an element around them are one article; an advert's links are not in it."""
    one, two = (["many words of one section " * n] * 5 for n in (12, 4))
    sections = "".join(f"<div>{''.join(f'<p>{p}</p>' for p in part)}</div>" for part in (one, two))
    page = f'<body><div><a href="/">Start</a></div><h1>Title</h1>{sections}<p>The end.</p><div>(c) someone</div></body>'
    assert html_text.main_text(page).split("\n\n") == ["Title", *[p.strip() for p in one + two], "The end."]


def test_only_real_comments_hide_text():
    for head in ('<script>var s="<!--";</script>', "<style>/* <!-- */</style>", '<meta content="<!--">', "<title>a <!-- b</title>"):
        assert html_text.main_text(f"<html><head>{head}</head><body><p>The article.</p></body></html>") == "The article.", head
    assert html_text.main_text("<p>one<!-- a --><!--> two<!-- b --!> three<!-- open <p>four</p>") == "one two three"


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a/", long), (2, "http://b/ \r\nX: y", long), (9, None, long), (3, "u", None), (4, "u", ""), (7, "u", "short"),
            (8, "u", "short"), (None, "u", "no id" * 30), (3_000_000, "u", "far" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archive(pages, str(tmp_path / "a"), roll_bytes=40)
    assert len(files) > 1 and warc.archive_files(spark, str(tmp_path / "a")) == files
    found = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert row.payload == ("" if revisit else html or "")
    warc.write_archive(pages.limit(0), str(tmp_path / "empty"))
    assert warc.read_archive(spark, str(tmp_path / "empty")).count() == 0


def test_leaks_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    items = [" ".join(rng.choice(words, n)) for n in (5, 9, 20, 40, 57)] + ["one two", None, ""]
    docs = [" ".join(rng.choice(words, 400)) for _ in range(12)] + [None, "", "ONE two", "one two three"]
    for k, item in enumerate(items[:5]):
        own = item.split()
        docs[k] += " " + item.upper()
        own[len(own) // 2:len(own) // 2 + 1] = ["changed"]
        docs[k + 5] += "\t" + "\n".join(own)

    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    expected = {(d, i): len(shingles(item) & shingles(doc)) / len(shingles(item)) for d, doc in enumerate(docs)
                for i, item in enumerate(items) if shingles(item)}
    found = decontaminate.find_items(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == {k: v for k, v in expected.items() if v >= 0.75}


def test_leaks_with_null_and_repeated_ids(spark):
    """Made-up rows: ids that come twice with equal or other texts, and rows without an id."""
    item, other = "a b c d e f g h", "k l m n o p q r"
    docs = [(1, f"x {item} y"), (1, f"x {item} y"), (2, "a b c d e f g"), (2, f"{item} {item}"), (3, f"{other} {item}"), (None, item), (4, None)]
    items = [(1, item), (1, item), (2, item), (2, other), (None, item), (3, None)]
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(doc, i, 1.0) for doc in (1, 2, 3) for i in (1, 2)]


def test_leaks_are_found_without_shuffling_texts(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    plan = decontaminate.find_items(docs, docs.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(([^)]*), \d+\)", re.sub(r"#\d+L?", "", plan)) == ["doc_id, item_id"]
    assert "SortMergeJoin" not in plan


def test_neighbours_and_recall(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1500, 32)).astype(np.float32)
    x[100:160] = x[0]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (2004, []), (2005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "id long, vec array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -np.round(score, 12)))[:5]
        assert [r.rank for r in found[q]] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in found[q]} & set(best.tolist()))
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in found[q])
    assert [r.vec_id for r in found[0]] == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 150 and set(found) == set(range(0, 1500, 50))
    few = neighbours.nearest_neighbours(vectors.where("id < 4"), vectors.where("id < 4"))
    assert few.count() == 12


def test_languages_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "Some words.", None), (2, "123", "en"), (3, None, None)], "doc_id int, text string, lang string")
    for table in (docs, docs.limit(0)):
        found = language.identify(docs, language.fit_languages(table)).collect()
        assert [(r["lang_pred"], r["score"], r["rejected"]) for r in found] == [("und", 0.0, True)] * 3
    assert language.identify(docs.limit(0), language.fit_languages(docs)).count() == 0


def test_article_parts_with_telling_names_stay():
    """Made-up page: ids and classes of the article begin like those of menus, adverts and comments."""
    line = "Words of the article follow here, and there are many of them in this line. " * 4
    page = (f"<html><body><nav><a href='/'>Home</a></nav><div class='post'><header><h1>The title</h1></header><p>{line}</p>"
            f"<h2 id='social-structure'>Social</h2><section id='related-work'><p>Work {line}</p></section><p class='share-price'>Price</p>"
            "<p><a href='1'>Book One</a>, <a href='2'>Book Two</a>, <a href='3'>Book Three</a></p></div>"
            f"<div class='comments-area'><p>{line} says a reader</p></div><div class='ad-slot'>Buy</div></body></html>")
    text = html_text.main_text(page)
    assert all(part in text for part in ("The title", "Social", "Work", "Price", "Book One, Book Two, Book Three"))
    assert not any(part in text for part in ("Home", "reader", "Buy"))
