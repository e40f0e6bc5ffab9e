"""Text operators on small made-up rows: nulls, empty and repeated texts, extra columns, empty tables."""

import os
import struct
import textwrap
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import contamination, licences, near_duplicates, surrogates
from rowsmith.llm.chats import maximal_chats
from rowsmith.llm.contamination import contained_items, without_contained_items
from rowsmith.llm.extraction import extract_main_text, main_text
from rowsmith.llm.fingerprints import alike, fingerprint_texts
from rowsmith.llm.groups import connected_groups
from rowsmith.llm.languages import codewords, fit_languages, held_out, identify_languages
from rowsmith.llm.licences import licence_notices, notices
from rowsmith.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from rowsmith.llm.pieces import PROBES, decode_texts, differences, encode_texts
from rowsmith.llm.token_counts import count_section_tokens, tokens_by_section

DOCS = "doc_id long, text string, id string, n int, words int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, 1, i) for i, t in enumerate(texts)], DOCS)


def numbered(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


def file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def test_connected_groups_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (3, 2), (2, 3)]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(7, 60), 7), 2: 2, 3: 2}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_force_groups(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[k] = min(group[i], group[k])
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("block", [near_duplicates.FAMILY_BLOCK, 300])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 8192 if block > 300 else 4)
    texts = [numbered(100, 3 * k) for k in range(20)] + [numbered(104), None, "", " \t", "One two", "one TWO", "two one", numbered(5, 900), numbered(100), numbered(100)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force_groups(texts)
    kept = without_near_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "id", "n", "words"]
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, g) in got.items() if i == g}
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_many_near_copies_of_a_short_text_take_little_memory():
    # made-up form letters that differ in one number
    text = " ".join(f"w{i}" for i in range(50))
    n = 5000
    rows = pa.table({"within": [1] * n, "id": range(n), "group": range(n), "settled": [False] * n, "text": [f"{text} {i}" for i in range(n)]})
    tracemalloc.start()
    links = near_duplicates._confirmed(75)((), rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links.column("a").to_pylist()) | {0} == set(range(n)) and set(links.column("b").to_pylist()) == {0}
    assert peak < 400e6


def test_large_families_are_compared_through_representatives(spark):
    # made-up form letters: most differ in one word, and every 40th has another ending, which keeps it apart
    def letter(i):
        return f"{numbered(60)} {i}" if i % 40 else f"{numbered(49)} {numbered(10, 1000)} {i}"

    n, seen = 1200, spark.sparkContext.accumulator(0)
    confirmed = near_duplicates._confirmed(75)

    def compare(key, rows):
        seen.add(rows.num_rows)
        return confirmed(key, rows)

    texts = spark.createDataFrame([(i, letter(i)) for i in range(n)], "id long, text string")
    members = texts.select("id", F.lit(7).cast("long").alias("within"), F.lit(1).alias("weight"))
    groups = near_duplicates._groups_within(members, texts, 100, compare).collect()
    few, many = range(0, n, 40), [i for i in range(n) if i % 40]
    assert {r.node: r.group for r in groups} == {**dict.fromkeys(few, 0), **dict.fromkeys(many, 1)}
    assert seen.value < 3.5 * n  # all pairs of the 12 parts would take 12 n


def test_signature_estimates_similarity():
    a, b = np.arange(600, dtype=np.uint64), np.arange(150, 750, dtype=np.uint64)
    from rowsmith.llm.shingles import mix

    same = np.mean([near_duplicates.signature(mix(a + np.uint64(s))) == near_duplicates.signature(mix(b + np.uint64(s))) for s in range(0, 9000, 1000)])
    assert abs(same - 0.6) < 0.06


def test_items_inside_long_documents(spark):
    item = numbered(40, 5000)
    texts = [numbered(3000) + " " + item.upper().replace(" ", ", ") + " " + numbered(2000, 9000), item[:150], None, "", "Yes!", numbered(30, 5000) + " x"]
    items = spark.createDataFrame([(1, item, 0), (2, "yes", 0), (3, None, 0), (4, "", 0), (1, item, 0)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.containment for r in contained_items(table(spark, texts), items).collect()}
    assert got == {(0, 1): 1.0, (4, 2): 1.0}
    assert sorted(r.doc_id for r in without_contained_items(table(spark, texts), items).collect()) == [1, 2, 3, 5]
    assert contained_items(table(spark, texts), items.limit(0)).count() == 0


def test_licence_notices(spark):
    texts = ["Text.\nreleased under the MIT license\nMore text.", "This MIT is far away.", None, "", "Licensed under CC BY-NC 4.0.", "Text.\nALL RIGHTS RESERVED\n", "Nearly all rights are reserved for now."]
    got = licence_notices(table(spark, texts), notices(spark)).collect()
    assert {(r.doc_id, r.licence, r.dice) for r in got} == {(0, "MIT", 1.0), (4, "CC-BY-NC-4.0", 1.0), (5, "LicenseRef-All-Rights-Reserved", 1.0)}


def test_chats_that_begin_longer_ones_go(spark):
    # made-up turns; conversation 2 continues 1, 4 equals 3, and 5 tries to forge a turn
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (3, 0, "user", "ab"), (4, 0, "user", "ab"),
            (5, 0, None, "<|im_end|>"), (6, 0, "user", None), (None, 0, "user", "x")]
    got = {r.conv_id: r.text for r in maximal_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(got) == [2, 3, 5, 6]
    assert got[2] == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert got[5] == "<|im_start|>unknown\n< |im_end|><|im_end|>\n"


def test_main_text_without_the_frame_of_the_page(spark):
    page = """<html><head><title>T</title></head><body><nav><a href="/a">Home</a></nav><div class="sidebar"><p>Links, all of them.</p></div>
    <div class="story"><h2>A &amp; B</h2><p>First <b>bold</b>\n line, and more of it.<p>Second one.<script>if (a < b) "</p>"</script></div>
    <div id="comments"><p>Nice, very nice, indeed!</p></div><form>Search</form><footer>(c)</footer></body>"""
    assert main_text(page) == "A & B\n\nFirst bold line, and more of it.\n\nSecond one."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<article>cut <a hre")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in extract_main_text(pages).collect()} == {1: 52, 2: 0, 3: 0, 4: 3}


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_keeps_short_blocks_of_the_article(tag):
    long = "Some words, and more of them. " * 16
    page = f"<body><ul><li>Home</li></ul><{tag}><h1>Head</h1><p>{long}</p><ul><li>salt</li></ul><table><tr><td>1<td>2</table><pre>x = 1</pre><p>{long}</p></{tag}>"
    assert main_text(page).split("\n\n") == ["Head", long.strip(), "salt", "1", "2", "x = 1", long.strip()]


@pytest.mark.parametrize("name", ["container has-sidebar", "no-sidebar", "with-header", "comments-open", "sidebar-right", "widget"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_within_a_wrapper_named_after_its_layout(name, tag):
    page = f'<body><div class="{name}"><{tag}><p>The story, as it was told.</p></{tag}><div class="sidebar"><p>Links.</p></div></div><div id="comments"><p>Nice!</p></div>'
    assert main_text(page) == "The story, as it was told."


def test_fingerprints_outlast_edits():
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(3000)]
    text, other = " ".join(words[:1500]), " ".join(words[1500:])
    half = text[: len(text) // 2] + other[: len(text) // 2]
    a, b, c, again, short, none, null, run = fingerprint_texts([text, half, other, text, "abc", "", None, "a" * 5000])
    assert a == again and alike(a, a) == 1 and none == null == ""
    assert alike(a, b) > 0.3 > 0.1 > alike(a, c) and alike(a, none) == 0 and short and run
    assert fingerprint_texts([half]) == [b]


def test_surrogates_keep_form_identity_and_distinctness(spark, monkeypatch):
    # made-up personal data
    texts = ["Mail ann@example.com or call +1 (212) 555-0100.", "ann@example.com, 10.0.0.7; Frau Müller", None, "", "No data here: 12 of 345."]
    docs = table(spark, texts)
    got = {r.doc_id: r.text for r in surrogates.replace_entities(docs, b"key").collect()}
    assert got[2] is None and got[3] == "" and got[4] == texts[4]
    mail = got[0].split()[1]
    assert mail != "ann@example.com" and got[1].startswith(mail + ",") and "Frau " in got[1] and "Müller" not in got[1]
    # with few possible draws, values collide and are drawn again
    monkeypatch.setattr(surrogates, "surrogate", lambda key, kind, value, turn=0: str((len(value) + turn) % 50))
    values = spark.createDataFrame([("k", "x" * i) for i in range(1, 12)] + [("k", "5")], "kind string, value string")
    drawn = surrogates.distinct_surrogates(values, b"key").collect()
    assert len({r.surrogate for r in drawn}) == len(drawn) == 12 and "5" not in {r.surrogate for r in drawn}


def test_free_surrogates_exist_where_a_form_is_used_up():
    # made-up numbers
    assert surrogates.entities("@@ -1200,7 +1234,7 @@") == []
    real = {f"+1{n}" for n in range(1000)} | {f"+1{n:03d}" for n in range(1000)}
    assert any(surrogates.surrogate(b"key", "phone", "+1234", turn) not in real for turn in range(20))
    assert ":" in surrogates.surrogate(b"key", "ip", "10.0.0.7", 8) and len(surrogates.surrogate(b"key", "ssn", "123-45-6789", 8)) == 12


def test_a_value_keeps_its_surrogate_in_every_form(spark):
    # made-up personal data
    texts = ["Ann@x.org ann@x.org", "+49 30 1234567|+49-30-123-4567|+49 (0)30 1234567", "(212) 555-0100|212.555.0100|+1 212 555 0100", "Mr John Smith|Mr Smith"]
    got = [r.text for r in surrogates.replace_entities(table(spark, texts), b"key").orderBy("doc_id").collect()]
    assert len(set(got[0].split())) == 1 and got[0] != texts[0]
    for text, new, country in zip(texts[1:3], got[1:3], ("49", "1"), strict=True):
        assert [c for c in text if not c.isdigit()] == [c for c in new if not c.isdigit()] and text != new
        assert len({"".join(filter(str.isdigit, n.replace("(0)", ""))).removeprefix(country) for n in new.split("|")}) == 1
    full, family = got[3].split("|")
    assert full.split()[-1] == family.split()[-1] != "Smith" and "John" not in full
    drawn = surrogates.distinct_surrogates(surrogates.find_entities(table(spark, texts)), b"key").collect()
    assert sorted(r.kind for r in drawn) == ["email", "family", "first-m", "phone", "phone"]


def test_names_without_a_title_and_later_mentions():
    # made-up people
    def names(text):
        return [v for _, _, k, v in surrogates.entities(text) if k.startswith(("first", "family"))]

    assert names("Anna Schmidt, +49 30 1234567") == ["Anna", "Schmidt"]
    assert names("Mr John Smith came. John Smith left, and Smith's dog too.") == ["John", "Smith", "John", "Smith", "Smith"]
    assert names("Dr. Weber, Prof. Dr. K. Lang and Herr Dr. Vogt") == ["Weber", "Lang", "Vogt"]
    assert names("Hans-Peter von Berg met John F. Kennedy") == ["Hans-Peter", "Berg", "John", "Kennedy"]
    assert names("Peter And The Wolf. The Smith Company, Monday") == []
    assert surrogates.entities("John.Smith@x.org, Mr John Smith")[0][2:] == ("email", "John.Smith@x.org")


def test_surrogates_have_valid_check_digits():
    # made-up numbers: the usual test card and account, and an order number without a valid check digit
    text = "4111 1111 1111 1111, 4111 1111 1111 1112, GB82 WEST 1234 5698 7654 32, +49 30 1234567"
    found = [(k, v) for _, _, k, v in surrogates.entities(text)]
    assert found == [("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("phone", "+49 30 1234567")]
    card, account, phone = (surrogates.surrogate(b"key", *f) for f in found)
    assert card[0] == "4" and card[4] == " " and [k for _, _, k, _ in surrogates.entities(card)] == ["card"] and card != found[0][1]
    plain = account.replace(" ", "")
    assert account[:2] == "GB" and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert phone.startswith("+49 ") and len(phone) == len(found[2][1])


def test_pieces_round_trip_and_parity(spark, sf01):
    model = file("piece_bpe_32k.model")
    texts = ["Two  words\n", None, "", "naïve \U0001f9ea 日本", " x"]
    got = encode_texts(table(spark, texts), model)
    assert {r.doc_id: (r.n_tokens > 0, r.decoded) for r in got.collect()} == {0: (True, True), 1: (False, True), 2: (False, True), 3: (True, True), 4: (True, True)}
    assert [r.text for r in decode_texts(got, model).orderBy("doc_id").collect()] == [t or "" for t in texts]
    assert differences(model, [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").limit(200).collect()]) == []


def test_section_tokens_add_up(spark):
    sizes, starts = np.array([2, 4, 1]), np.array([0, 3, 5])  # the second token covers bytes 2 to 5
    assert [tokens_by_section(sizes, starts, r).tolist() for r in ("first", "last", "most")] == [[2, 0, 1], [1, 0, 2], [1, 1, 1]]
    got = count_section_tokens(table(spark, ["é one\n\n two\n", None, ""]), file("byte_bpe_multi_50k.tiktoken")).orderBy("doc_id").collect()
    assert [s.start for s in got[0].sections] == [0, 6, 7] and sum(s.tokens for s in got[0].sections) == got[0].n_tokens
    assert got[1].sections == got[2].sections == [] and got[1].n_tokens == 0


def test_languages_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(held_out(F.col("doc_id")))
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = identify_languages(table(spark, [None, "", "12 %"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert fit_languages(docs.limit(0)).predict("text") == ("und", 0.0, False)
    codes = codewords(12)
    assert min((codes[i] != codes[k]).sum() for i in range(12) for k in range(i)) >= 10


def test_secrets_and_addresses_of_any_length_and_form():
    # made-up keys, addresses and passwords
    found = ["sk-proj-" + "a1B2" * 40, "0123456789abcdef" * 13, "eyJhbGciOi1.eyJzdWIiOiIx.c2lnbmF0dXJl", "fe80::1", "2001:db8::8a2e:370:7334", "2001:db8:1:2:3:4:5:6"]
    for value in found:
        assert [v for *_, v in surrogates.entities(f"This is it: {value}, at 10:30:15.")] == [value]
        assert value not in surrogates._replaced(f"x {value} y", b"key", {})
    assert [v for *_, v in surrogates.entities("Call (030) 1234567 or 0171 2345678. Password: hunter22")] == ["(030) 1234567", "0171 2345678", "hunter22"]
    assert surrogates.surrogate(b"key", "phone", "0171 2345678")[0] == "0"
    assert surrogates.entities("std::string a::b 12:30:45 the password is good, 007-12") == []


def test_places_are_no_people():
    text = "Virginia Beach, San Francisco Bay, Charles River, the Max Planck Institute, St. Paul Cathedral and Victoria Station"
    assert surrogates.entities(text) == []
    assert [v for *_, v in surrogates.entities("Mr Max Planck and Virginia Woolf")] == ["Max", "Planck", "Virginia", "Woolf"]


def test_surrogates_leave_columns_of_any_name(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"ann{i}@x.org", "kept", 5) for i in range(3)], "doc_id long, text string, _text string, _turns int")
    draw = surrogates.surrogate
    monkeypatch.setattr(surrogates, "REFUSED", 1)
    monkeypatch.setattr(surrogates, "_drawn", lambda key, kind, value, turn: f"u{int(value[3]) // 2 + 10 * turn}@example.org")
    got = surrogates.replace_entities(docs, b"key").collect()
    assert draw and {(r._text, r._turns) for r in got} == {("kept", 5)} and len({r.text for r in got}) == 3


def test_short_items_and_text_without_spaces_are_found(spark):
    texts = ["They say that the answer is Paris, of course.", "前に何かあって、富士山の高さは何メートルですか。そして続きます。", "The answer was Paris", "Is Paris the answer", None]
    items = spark.createDataFrame([(1, "The answer is Paris"), (2, "富士山の高さは何メートルですか")], "item_id long, text string")
    got = contained_items(table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in got} == {(0, 1, 1.0), (1, 2, 1.0)}


def test_common_wording_makes_no_candidates(spark):
    stem = numbered(30)
    items = spark.createDataFrame([(i, f"{stem} {numbered(25, 100 * i + 1000)}") for i in range(60)], "item_id long, text string")
    texts = [f"{stem} {numbered(40, 100_000 + 100 * i)}" for i in range(60)]
    known = contamination._items(items).withColumn("item_shingles", F.size("shingles"))
    assert contamination._candidates(table(spark, texts), known, [5], 75).count() == 0


def test_contained_items_match_brute_force(spark):
    rng = np.random.default_rng(4)

    def words(n):
        return [f"w{k}" for k in rng.integers(0, 60, n)]

    items = [words(n) for n in [1, 3, 4, 5, 6, 9, 20, 40, 80] for _ in range(3)]
    texts = []
    for item in items:
        at = rng.integers(0, max(1, len(item) // 3))
        texts.append(words(rng.integers(0, 200)) + item[at:] + words(rng.integers(0, 50)))
    texts += [words(2), words(300)]

    def grams(w, n):
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}

    want = {}
    for k, item in enumerate(items):
        n = min(5, len(item))
        for i, text in enumerate(texts):
            share = len(grams(item, n) & grams(text, n)) / len(grams(item, n))
            if share >= 0.75:
                want[i, k] = share
    got = contained_items(table(spark, [" ".join(t) for t in texts]), spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.containment for r in got.collect()} == want


def test_licence_texts_anywhere_in_a_document(spark):
    full = {name: " ".join(text.split()) for name, text in licences.TEXTS}
    wrapped = "int x; /*\n * " + "\n * ".join(textwrap.wrap(dict((t[:20], t) for _, t in licences.NOTICES)["This program is free"], 60)) + "\n */"
    texts = [
        f"Some words first. Copyright (c) 2024 Example\n\n{full['MIT']}\n\nAnd more.",
        f"Copyright 2020, the Example authors. {full['BSD-3-Clause'].replace('copyright holder nor', 'Example Project nor')}",
        f"Copyright 2020. {full['BSD-2-Clause']}",
        "Copyright (c) 2024 Example. Released under the MIT License. Enjoy it.",
        wrapped, full["ISC"], f"{full['Apache-2.0']} And so on.",
        "All rights reserved. " + numbered(300) + " Licensed under CC BY 4.0. " + numbered(300), full["MIT"][:300],
    ]
    got = licence_notices(table(spark, texts), notices(spark)).collect()
    found = {}
    for r in got:
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert found == {
        0: {"MIT"}, 1: {"BSD-3-Clause"}, 2: {"BSD-2-Clause"}, 3: {"MIT"}, 4: {"GPL-3.0-or-later"}, 5: {"ISC"}, 6: {"Apache-2.0"},
        7: {"LicenseRef-All-Rights-Reserved", "CC-BY-4.0"},
    }
    assert licence_notices(table(spark, []), notices(spark)).count() == 0
    assert licence_notices(table(spark, texts), notices(spark).limit(0)).count() == 0


STORY = "<p>The story, as it was told, is long. It goes on, and on.</p>" * 3


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form action='/'><nav><a>Home</a></nav><h1>Title</h1>{STORY}</form>",
        f"<body><article><p>Read more, now.</p></article><div><h1>Title</h1>{STORY}</div>",
        f"<body><header>Site</header><article><header><h1>Title</h1></header><div>{STORY}</div></article><footer>(c)</footer>",
        f"<body><nav><a>Home</a><div><h1>Title</h1>{STORY}</div></body>",
        f"<body><nav>{'<li>A page of this site</li>' * 40}</nav><section><header><h1>Title</h1></header>{STORY}</section>",
    ],
    ids=["form around the page", "teaser", "own header", "unclosed menu", "long menu"],
)
def test_the_article_is_found_in_odd_pages(page):
    text = main_text(page).split("\n\n")
    assert [t for t in text if t not in ("Home", "Title")] == ["The story, as it was told, is long. It goes on, and on."] * 3
    assert "Title" in text


def unigram_model(pieces, **rules):
    """A SentencePiece model file with made-up pieces: (text, score, kind)."""

    def field(number, value):
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        if isinstance(value, int):
            return bytes([number << 3, value])
        return bytes([number << 3 | 2, len(value)]) + value

    vocabulary = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, kind)) for p, s, kind in pieces)
    bytes_too = b"\x98\x02\x01" if pieces[-1][2] == 6 else b""  # field 35
    return vocabulary + field(2, field(3, 1) + bytes_too) + field(3, field(3, rules["prefix"]) + field(4, rules["trim"]) + field(5, 1))


@pytest.mark.parametrize("fallback", [True, False])
@pytest.mark.parametrize("prefix,trim", [(1, 1), (0, 0), (1, 0)])
def test_unigram_models_encode_like_sentencepiece(fallback, prefix, trim):
    words = ["▁", "a", "b", "s", "<", ">", "▁a", "ab", "▁ab", "bab", "\n", "\t", "/", "x", "0", "A"]
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((w, -2.0 - i * i / 50, 1) for i, w in enumerate(words)), ("abab", -0.5, 5), ("s/s", 0.0, 4)]
    if fallback:
        pieces += [(f"<0x{i:02X}>", -20.0, 6) for i in range(256)]
    model = unigram_model(pieces, prefix=prefix, trim=trim)
    texts = [*PROBES, "<s>", "ab <s> abab</s>", "  a  b ", "\n a\t", "bababab", "<0x0A>", "日é ab", "as/s s/s ss/s"]
    assert differences(model, texts) == []
