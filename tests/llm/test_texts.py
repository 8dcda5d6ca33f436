"""Row-by-row text operators against plain Python versions of the same rules."""

import hashlib
import os
import re

import pytest

from tradewind.llm import byte_tokens, language, license_scan, main_text, personal_data

# Made up for these tests: no number, address or account below is a real one.
ODD_TEXTS = [
    None,
    "",
    " \n\t",
    "mail a.b+c@mail.example.com%d@x.example, not a@b or @c.de",
    "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.002.3.255 and 99999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 4111111111111111",
    "call +1 (743) 555-3824 or +49 30 1234 or +1) 2",
    "\U0001f600\U0001f600 é 10.0.0.1 x@y.example.org \U0001f600 10.0.0.2",
    "x." * 3000 + "10.0.0.1" + " 10.0.0.1" * 700,
    "a" * 200_000,
    "1" * 50_000 + "@" + "b.c" * 20_000,
]


def rows(spark, texts, extra=True):
    """Texts by doc_id, with extra columns whose names the operators use themselves."""
    data = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, spans string, score int")


def spans_by_hand(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits(s))))
        return 12 <= len(digits(s)) <= 19 and total % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, (pattern, valid)) in enumerate(rules.items())
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    ]
    return [s for _, _, s in sorted(found)]


def test_personal_data_matches_plain_search(spark):
    texts = ODD_TEXTS[:9] + ["a" * 5_000, "1" * 3_000 + "@" + "b.c" * 500]
    found = personal_data.find_personal_data(rows(spark, texts).select("doc_id", "text")).collect()
    base = ("email", "ip", "card", "phone")
    for row in found:
        spans = [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind in base]
        assert spans == spans_by_hand(texts[row.doc_id]), row.doc_id
        assert all(0 <= s.score <= 1 for s in row.spans)
    assert len(found) == len(texts)


def test_personal_data_survives_long_runs(spark):
    found = personal_data.find_personal_data(rows(spark, ODD_TEXTS[-2:]).select("doc_id", "text"))
    assert found.count() == 2


def test_account_numbers_need_their_checksum_and_context_raises_scores(spark):
    texts = ["account DE89 3704 0044 0532 0130 00.", "DE88 3704 0044 0532 0130 00", "GB82WEST12345698765432", "xyz 10.0.0.1", "server 10.0.0.1"]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows(spark, texts).select("doc_id", "text")).collect()}
    kinds = {i: [s.kind for s in spans] for i, spans in got.items()}
    assert "iban" in kinds[0] and "iban" not in kinds[1] and kinds[2][0] == "iban"
    assert got[4][0].score > got[3][0].score


def test_personal_data_plan_has_no_python_and_no_shuffle(spark):
    plan = personal_data.find_personal_data(rows(spark, ["x"]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site for many good reasons, all of them fine.</div>%s
<aside>Side words</aside><form><label>Mail</label><input name=q></form><footer>&copy; nobody</footer></body></html>"""


@pytest.mark.parametrize(
    "article, text",
    [
        ("<article><h1>T &amp; t</h1><p><b>One\n  two<br>three<p>fo<i>ur</i></p></article>", "T & t One two three four"),
        ("<article><p>Von.</p></article>", "Von."),
        ("<article><p>x</p></article><div class='comments'><p>A reader says a lot more than the article</p></div>", "x"),
        (
            "<div id=content><h1>Head line</h1><p>" + "long text here " * 9 + "</p><p>" + "more of it all " * 9
            + "</p></div><div><a href=1>other</a> <a href=2>links</a></div>",
            "Head line " + ("long text here " * 9 + "more of it all " * 9).strip(),
        ),
        ("", ""),
    ],
)
def test_main_text_keeps_the_article_only(article, text):
    assert main_text.main_text(PAGE % article) == text


@pytest.mark.parametrize(
    "article, text",
    [
        ("<article><h1>T</h1><p>One</p><h2 id='sharing-data'>Sharing data</h2><p>two</p></article>", "T One Sharing data two"),
        ("<article><p>One</p><section id='related-work'><h2>Related work</h2><p>two</p></section></article>", "One Related work two"),
        ("<article><p>One</p><p class='ad'>Buy shoes<br>now <img src=x>cheap</p><p>two</p></article>", "One two"),
        ("<article><p>One</p><div id='comment-list'><p>Made-up reader words</p></div></article>", "One"),
        ("<article><p>ab<img src=x>cd<br>ef</p></article>", "abcd ef"),
    ],
)
def test_main_text_keeps_sections_and_drops_whole_adverts(article, text):
    assert main_text.main_text(PAGE % article) == text


def test_main_text_drops_the_heading_of_a_list_of_links():
    paragraphs = "<p>" + "</p><p>".join(("words of the article " * 8).strip() for _ in range(3)) + "</p>"
    links = "".join(f"<li><a href=/{i}>Another made-up story {i}</a></li>" for i in range(6))
    page = f"<body><div><h1>Title</h1>{paragraphs}<h2>Part</h2>{paragraphs}</div><div><h2>More stories</h2><ul>{links}</ul></div></body>"
    found = main_text.main_text(page)
    assert "More stories" not in found and found.startswith("Title words") and " Part words" in found


LONG = "<h2>Part</h2>" + "<p>%s</p>" % ("some words of the article " * 8).strip() * 3


@pytest.mark.parametrize(
    "start, end",
    [
        ("<div class='content has-sidebar'>", "</div>"),
        ("<div class='no-sidebar'><div id=nav-open>", "</div></div>"),
        ("<div class='page-widget'>", "</div>"),
        ("<form action=/page>", "</form>"),
        ("<div class='sidebar-layout'><article>", "</article></div>"),
    ],
)
def test_main_text_keeps_an_article_inside_marked_layout(start, end):
    beside = "<div class=sidebar><p>Words beside the article</p></div><div class=comments><p>%s</p></div>" % ("A reader's words. " * 90)
    text = " ".join(re.sub("<[^>]+>", " ", LONG).split())
    assert main_text.main_text(PAGE % (start + LONG + end)) == text
    assert main_text.main_text(PAGE % (start + LONG + "<div class=ad>Buy this</div>" + end)) == text
    assert main_text.main_text(PAGE % ("<div class=has-menu><h1>Title</h1>" + LONG + beside + "</div>")) == "Title " + text


def test_main_text_takes_dense_text_outside_the_densest_article_tag():
    def part(word, n, size):
        return "".join(f"<p>{' '.join([word] * size)}</p>" for _ in range(n))

    teaser = "<article><h3><a href=/x>Another story that is told elsewhere</a></h3><p>In short</p></article>"
    parts = [("one", 30, 40), ("two", 20, 30), ("three", 9, 25), ("beside", 2, 60)]
    one, two, three, beside = (part(*p) for p in parts)
    page = PAGE % f"<div><article>{one}</article><article>{two}</article><article>{three}</article>{beside}{teaser}</div>"
    assert main_text.main_text(page).split() == [word for word, n, size in parts for _ in range(n * size)]


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "plain words only", "<p>open <b>never closed", "<div>" * 20_000 + "deep", "</p></div>x &lt; y"]
    df = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, other string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(df).collect()}
    want = ["", "", "plain words only", "open never closed", "deep", "x < y"]
    assert got == {i: (t, len(t)) for i, t in enumerate(want)}


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_decode_to_the_same_bytes(spark, ranks):
    import tiktoken

    plain = tiktoken.Encoding("x", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + ["  a\t b\x1c 　c's  \n\n", "<|endoftext|>", "word's  and\n spaces " * 9_000]
    df = rows(spark, texts).select("doc_id", "text")
    for row in byte_tokens.encode_texts(df, ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    for row in byte_tokens.encode_texts(df, ranks, digests=True).collect():
        text = texts[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_parts_encode_like_the_whole(ranks):
    codec = byte_tokens.ByteCodec(ranks)
    text = "ab's \t c\n\n  d　 e.. 12\x1c 3 " * 7
    for size in range(1, 12):
        assert [i for part in byte_tokens.parts(text, size) for i in codec.encode(part)] == codec.encode(text)


def test_license_places_match_plain_search(spark):
    texts = ODD_TEXTS + [
        "Released under the MIT-License. " + "word " * 29 + "Mit\nlicense apache  LICENSE",
        "w " * 63 + "general public license " + "w " * 61 + "GENERAL public, license mit licenses",
        "Licensed under the Apache License, Version 2.0.",
        "license apache of mit", "Licensed under CC BY-NC 4.0.", "mitKicense mit licensé",
    ]
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for row in license_scan.scan_licenses(rows(spark, texts).select("doc_id", "text")).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = [(i, k) for i in range(len(words)) for k, p in phrases.items() if words[i : i + len(p)] == p]
        assert row.n_words == len(words)
        assert [(p.start, p.label) for p in row.places] == want, row.doc_id
        assert {k for _, k in want} <= set(row.labels) and (row.score > 0) == bool(row.labels)
    assert license_scan.scan_licenses(rows(spark, texts[-2:-1]).select("doc_id", "text")).first().labels == ["cc"]


def test_license_filters_lose_no_block(spark):
    """Every block that holds enough of a notice is found, whatever the word order and frequencies."""
    import random

    draw = random.Random(5)
    items = [license_scan.Template("n", tuple(b"a b c d e f g h i j".split()), False)]
    index = license_scan.TemplateIndex(items, {bytes([c]): draw.randrange(9) for c in b"abcdefghij"}, 0.8)
    for _ in range(300):
        words = [bytes([draw.choice(b"abcdefghijxyz")]) for _ in range(draw.randrange(40))]
        blocks = [set(words[i : i + license_scan.BLOCK_WORDS]) for i in range(0, len(words), license_scan.BLOCK_WORDS // 2)]
        want = max((len(b & set(items[0].words)) / 10 for b in blocks), default=0)
        assert index.matches(words)[1].get("n", 0) == pytest.approx(want if want >= 0.8 else 0)


def test_language_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where("doc_id % 3 != 0"))
    got = language.identify_language(docs.where("doc_id % 3 = 0"), model).where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.98 * len(got) > 0


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([("the and of", "en"), ("der und die", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language.fit_language_model(known)
    assert model.languages == ["de", "en"]
    texts = [None, "", "123 _ ² !", "THE", "under", "中文"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(rows(spark, texts).select("doc_id", "text"), model).collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert got[3][0] == "en" and got[4][0] == "de" and got[5][0] in model.languages and got[5][1] < 0.6
    nothing = language.fit_language_model(known.where("false"))
    assert language.identify_language(rows(spark, ["word"]).select("doc_id", "text"), nothing).first().lang_pred == "und"


def test_language_model_knows_rare_words_of_a_large_vocabulary(spark):
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(70_000)]
    docs = spark.createDataFrame([(" ".join(words[i::70]), "en" if i else "de") for i in range(70)], "text string, lang string")
    model = language.fit_language_model(docs)
    assert len(model.words) == len(words) and all(model.words.get(w) is not None for w in words)
