"""Encoding, decontamination, secrets, language, quality, toxicity and page texts."""

from __future__ import annotations

import os
import random

import pytest

from text_cases import PROSE, TEXTS, documents, none, odd
from stratus.llm import bpe
from stratus.llm.decontamination import find_leaks, remove_leaked
from stratus.llm.html_text import extract_pages, main_text
from stratus.llm.language_id import identify
from stratus.llm.language_model import fit_models
from stratus.llm.quality import judge_quality
from stratus.llm.secrets import redact, scan_versions
from stratus.llm.toxicity import fit_severity, remove_toxic, score_severity
from stratus.session import new_work_dir


def test_tokens_equal_those_of_the_tokenizers_library(spark, odd, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.default_tokenizer()
    reference = tokenizers.Tokenizer.from_file(path)
    rows = {r["doc_id"]: r for r in bpe.encode_documents(odd, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["token_ids"] == ids and rows[i]["n_tokens"] == len(ids)
        assert rows[i]["decoded"] == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(none, path).count() == 0
    assert os.path.basename(path) == "word_bpe_49k.json"


def test_leaks(spark, odd, none):
    items = [("long", " ".join(PROSE.split()[30:45])), ("short", "One two"), ("gone", "not in any text at all"), ("null", None), ("empty", "")]
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = {r["doc_id"]: r for r in find_leaks(odd, tests).collect()}
    assert {i: r["items"] for i, r in found.items() if r["items"]} == {0: ["long"], 1: ["long"], 2: ["long"], 7: ["short"], 11: ["long"]}
    match = found[0]["matches"][0]
    assert (match["item_word"], match["doc_word"], match["n_words"]) == (0, 30, 15)
    assert len(found[0]["hit_words"]) == 15 and len(found[7]["hit_words"]) == 2
    assert sorted(r["doc_id"] for r in remove_leaked(odd, tests).collect()) == [3, 4, 5, 6, 8, 9, 10]
    assert find_leaks(none, tests).count() == 0
    assert find_leaks(odd, tests.limit(0)).where("size(items) > 0").count() == 0


def test_secrets_are_found_once_and_redacted(spark):
    # Credentials made up for the test.
    texts = ['é password = "hunter22" x', "token: abc", None, "", 'é password = "hunter22" x', "id AKIA" + "A1" * 8 + " " + "0f" * 12]
    docs = documents(spark, texts)
    ledger = new_work_dir(spark, "test-ledger")
    versions = docs.selectExpr("doc_id AS path", "text AS content")
    found = {r["path"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in scan_versions(versions, ledger).collect()}
    assert found == {0: [("assign", 2, 22)], 1: [], 2: [], 3: [], 4: [("assign", 2, 22)], 5: [("access", 3, 23), ("hex", 24, 48)]}
    assert spark.read.parquet(ledger).count() == 4
    scan_versions(versions, ledger)
    assert spark.read.parquet(ledger).count() == 4
    clean = redact(docs, ledger).orderBy("doc_id").collect()
    assert [r["text"] for r in clean] == ['é [assign]" x', "token: abc", None, "", 'é [assign]" x', "id [access] [hex]"]
    assert clean[0]["n_chars"] == len(clean[0]["text"])


def test_languages(spark, odd):
    # Two made-up languages.
    rows = [("aa", "kala mana pala sama " * 20), ("bb", "strix blorg grunt frisk " * 20), (None, "kala")]
    models = fit_models(spark.createDataFrame(rows, "`group` string, text string"), letters_only=True, modified=False)
    docs = documents(spark, ["Mana, kala!", "grunt", "12 %", None, "", "\U0001f600"])
    assert [r["lang_pred"] for r in identify(docs, models).orderBy("doc_id").collect()] == ["aa", "bb", *["und"] * 4]
    assert {r["lang_pred"] for r in identify(odd, {}).collect()} == {"und"}


def test_models_of_long_texts_keep_rare_sequences(spark):
    # Made up for the test: five million characters of four words, and one word that occurs once.
    rows = spark.sql("SELECT 'aa' AS `group`, repeat('kala mana pala sama ', 250000) AS text UNION ALL SELECT 'aa', 'xyzzy'")
    models = fit_models(rows, letters_only=True, modified=False)
    known, mixed = identify(documents(spark, ["xyzzy", "zzyxy"]), models).orderBy("doc_id").collect()
    assert known["entropy"] < mixed["entropy"] - 0.5


def test_quality_counts(spark, none):
    text = "a b c d\n\n \na b c d\nx # <y>"
    row = judge_quality(documents(spark, [text, None], lang=None)).orderBy("doc_id").first()
    assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [11, 13, 3, 1, 8]
    assert row["base_failed"] and not row["kept"]
    assert judge_quality(none).count() == 0


def test_a_tenth_of_junk_does_not_widen_the_band(spark):
    # Made up for the test: prose of invented words, copies of one text, and random letters.
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(300)]
    prose = [" ".join(draw.choices(words, k=200)) for _ in range(90)]
    junk = [" ".join("".join(draw.choices("bcdfghjkpqvwxyz#", k=6)) for _ in range(200)) for _ in range(10)]
    rows = judge_quality(documents(spark, [*prose, *junk])).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(90, 100))
    # The copied text itself becomes too predictable; the others must stay.
    rows = judge_quality(documents(spark, [*prose, *junk, *prose[:1] * 100])).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} >= set(range(1, 90))


def test_toxicity_learns_from_labels(spark, odd, none):
    # Texts made up for the test, with one invented insult.
    texts = [f"plain words number{i} here" + (" you grumblefitz" if i % 3 == 0 else "") for i in range(60)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(40)] + [(None, 1), (41, None)], "doc_id long, toxic int")
    model = fit_severity(docs, labels)
    toxic = {r["doc_id"] for r in score_severity(docs, model).where("toxic").collect()}
    assert toxic == {i for i in range(60) if i % 3 == 0}
    assert remove_toxic(docs, model).count() == 42 and remove_toxic(docs, model).columns == docs.columns
    assert score_severity(none, model).count() == 0
    assert remove_toxic(odd, fit_severity(odd, labels.limit(0))).count() == odd.count()


def test_page_texts(spark):
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">Cookies</div>
      <article><h1>A &amp; B</h1><p>One <a href=x>two</a>\n three<p>a < b<ul><li>x<li>y</ul><form>Sign up</form>
      <div class="comments"><p>first!</p></div></article><aside>Side</aside><footer>F</footer>"""
    assert main_text(page) == "A & B\nOne two three\na < b\nx\ny"
    rows = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", ""), (3, "u", "<" * 1000)], "page_id long, url string, html string")
    assert [r["n_chars"] for r in extract_pages(rows).orderBy("page_id", "n_chars").collect()] == [29, 0, 0, 1000]


def test_wrappers_and_open_heads_keep_the_article():
    text = "\n".join(f"Paragraph {i} " + "of a long article " * 10 for i in range(5)).replace(" \n", "\n").strip()
    article = "".join(f"<p>{line}" for line in text.split("\n"))
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="has-sidebar no-comments"', 'form id="menu"'):
        tag = wrapper.split()[0]
        for inner in (f"<article>{article}</article>", f"<div>{article}</div>"):
            assert main_text(f'<body><{wrapper}>{inner}<div class="sidebar">Side</div></{tag}>') == text
    for start in ("<head><meta charset=utf-8><title>T</title><body>", "<head><title>T</title>"):
        assert main_text(f"<html>{start}<div>{article}</div>") == text


def test_all_parts_of_an_article_are_kept():
    line = "A paragraph of the article. " * 25
    lines = [f"{i} {line}".strip() for i in range(10)]
    first, second = ("".join(f"<p>{x}</p>" for x in part) for part in (lines[:5], lines[5:]))
    links = "<div><h3>More</h3><ul>" + "<li><a href=x>Other page</a></li>" * 10 + "</ul></div>"
    assert main_text(f"<body><div>{first}</div>{links}<div>{second}</div>") == "\n".join(lines)
    assert main_text(f"<body><h1>Title</h1><div>{first}</div><h2>Part</h2><div>{second}</div>{links}") == "\n".join(
        ["Title", *lines[:5], "Part", *lines[5:]]
    )
    assert main_text(f"<body><h1>Title</h1><p>By me</p><div>{first}</div>{second}{links}").startswith("Title\n")
    assert main_text(f"<body><div>{first}</div>{second}{links}").startswith("\n".join(lines))


def test_pictures_custom_elements_and_long_threads():
    lines = [f"Paragraph {i} of an article made up for this test, with some length." for i in range(6)]
    article = "".join(f"<p>{line}</p>" for line in lines)
    for before in ('<svg viewBox="0 0 1 1"/>', "<svg/>", "<svg><title>x</title></svg>", "<svg-icon></svg-icon>", "<title-bar></title-bar>"):
        assert main_text(f"<body>{before}<article>{article}</article>") == "\n".join(lines), before
    thread = "".join(f"<div><p>Remark {i} by a reader, also made up, and not at all short.</p></div>" for i in range(60))
    for name in ('class="comment-section"', 'id="comments"'):
        assert main_text(f"<body><article>{article}<div {name}>{thread}</div></article>") == "\n".join(lines)
        assert main_text(f"<body><div>{article}</div><div {name}>{thread}</div>") == "\n".join(lines)
    assert main_text(f'<body><a href="/">Home</a><div class="no-comments">{article}</div>') == "\n".join(lines)


def test_end_tags_without_a_beginning_take_no_time():
    import time
    began = time.monotonic()
    main_text("<div>" * 100_000 + "text" + "</b>" * 100_000)
    assert time.monotonic() - began < 20
