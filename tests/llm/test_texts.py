"""Main text of pages, languages, toxicity and piece ids."""

import math
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoppulse.llm import language
from shoppulse.llm.html_text import main_text, main_text_column
from shoppulse.llm.language import LanguageModel, _equal_parts, language_column, learn_languages, suffix_automaton
from shoppulse.llm.pieces import PieceTransducer, decoded_column, encoded_column, read_transducer
from shoppulse.llm.toxicity import USUAL_SENTENCES, fit, learn_toxicity, toxicity_column

from .helpers import documents

WORDS = {"en": "the lamp and kettle that we sell in every shop are made with care by people who know".split(),
         "de": "die lampe und der kessel die wir in jedem laden verkaufen sind mit sorgfalt gemacht".split()}


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>", ""),
    ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One <b>bo</b>ld\n word.<br><p>Two.</article><footer>c</footer>",
     "Title One bold word. Two."),
    ("<article><p>Text.</p><div class='user-comments'><p>First!</p></div><form>x</form><script>'</p>'</script></article>", "Text."),
    ("<body><div class=top-banner>Sale</div><div><p>A long text without any marks of its own around it.</p>"
     "<p>It has a second part that is about as long as the first.</p></div><div><a href=1>More</a> <a href=2>News</a></div>",
     "A long text without any marks of its own around it. It has a second part that is about as long as the first."),
    ("<article><!-- no --><p title='a>b'>1 < 2</p><STYLE>p{}</STYLE><ul><li>x<li>y</ul></article>", "1 < 2 x y"),
    ("<article>" + "<div>" * 3000 + "deep" + "</div>" * 10, "deep"),
])
def test_main_text(html, text):
    assert main_text(html) == text


STORY = "".join(f"<p>Part {k} of a story about lamps that is told at some length.</p>" for k in range(6))


@pytest.mark.parametrize("start,end", [
    ("<div style='overflow:hidden' aria-hidden=false data-id=related>", "</div>"), ("<div class='layout with-sidebar'>", "</div>"),
    ("<article class='post category-legal'>", "</article>"), ("<div class=header-widget><article>", "</article></div>"),
    ("<form id=login>", "</form>"), ("<div class=notice>", "</div>"), ("<article class=promo>", "</article>")])
def test_what_holds_the_text_is_not_beside_it(start, end):
    page = f"<nav><a href=/>Home</a></nav>{start}{STORY}<div class=sidebar>Sale</div>{end}<footer>c</footer>"
    assert main_text(page) == main_text(STORY) and "Part 5" in main_text(page)


def test_headings_sections_and_figures_of_an_article_stay():
    page = ("<article><h2 id=related-work>Related work</h2><section id=legal><p>Laws.</p></section>"
            "<figure><table><tr><td>1<td>2</table><figcaption>Sales</figcaption></figure>"
            "<div class=comments><article><p>First of all comments!</p></article></div></article>")
    assert main_text(page) == "Related work Laws. 1 2 Sales"


def test_a_teaser_in_an_article_does_not_replace_the_story():
    teaser = "<article><h3><a href=/2>Another story</a></h3><p>Read it.</p></article>"
    for page in (f"<div>{STORY}</div>{teaser}", f"<main><div>{STORY}</div>{teaser}{teaser}</main>",
                 f"<div class='layout with-sidebar'>{STORY}</div>{teaser}"):
        assert main_text(page) == main_text(STORY)


def test_all_parts_of_a_text_in_several_articles_stay():
    parts = [f"<article>{STORY}</article>", "<article><h2>Two</h2><p>The second part is a short one.</p></article>", f"<article>{STORY}{STORY}</article>"]
    more = "<div><a href=/1>More</a> <a href=/2>News</a></div>"
    whole = " ".join(map(main_text, parts))
    assert main_text("".join(parts) + more) == main_text(f"<main>{''.join(parts)}</main>{more}") == whole
    assert main_text("".join(f"<div>{p}</div>" for p in parts) + more) == whole


@pytest.mark.parametrize("beside", [
    "<section id=comments><h2>2 comments</h2><p>I have such a lamp.</p><p>So do I, and it works.</p></section>",
    "<section id=related><p>Another story about lamps.</p></section>", "<section id='newsletter'><p>Write to us.</p></section>",
    "<ol class=commentlist><li><p>I have such a lamp.</p></li></ol>", "<div id=relatedPosts><p>Another story.</p></div>",
    "<div class='userComments'><p>First!</p></div>", "<div style='color:red; display: none'><p>Not to be seen.</p></div>"])
def test_comments_and_related_stories_inside_an_article_go(beside):
    for page in (f"<article>{STORY}{beside}</article>", f"<article><h1>Lamps</h1>{beside}{STORY}</article>"):
        assert main_text(page) == ("Lamps " if "<h1>" in page else "") + main_text(STORY)


def test_the_headline_before_the_text_stays():
    site = "<div id=top><h1><a href=/>The Lamp Paper</a></h1></div>"
    for start in ("<h1>Lamps</h1>", "<div><h1>Lamps</h1><div><a href=/a>More by this author</a></div></div>"):
        assert main_text(f"{site}{start}<div id=content>{STORY}</div><p><a href=/2>Next</a></p>") == "Lamps " + main_text(STORY)
    assert main_text(f"<h1>The Lamp Paper</h1><div><h1>Lamps</h1>{STORY}</div>").startswith("Lamps")


def test_texts_of_made_up_pages_come_back_whole():
    rng = random.Random(9)
    around = ["<nav><ul><li><a href=/>Home</a><li><a href=/s>Shop</a></ul></nav>", "<div class=ad>Buy <b>two</b> lamps!</div>",
              "<script>if (a < b) { x('<p>no</p>') }</script>", "<!-- <p>no</p> -->", "<aside><p>See our shop.</p></aside>",
              "<form><label>Name</label><input></form>", "<style>p > b {}</style>", "<footer><p>All rights reserved.</p></footer>"]
    written = {"&": "&amp;", "<": "&lt;", "é": "&eacute;", "鍋": "&#37707;"}
    for _ in range(200):
        blocks = [[rng.choice([*WORDS["en"], "a&b", "1<2", "café", "鍋"]) for _ in range(rng.randint(3, 60))] for _ in range(rng.randint(2, 12))]
        html = []
        for words in blocks:
            marked = ["".join(written.get(c, c) for c in w) for w in words]
            marked = [f"<{t}>{w}</{t}>" if (t := rng.choice(["", "", "", "b", "em"])) else w for w in marked]
            tag = rng.choice(["p", "p", "h2", "blockquote", "div"])
            html.append(f"<{tag}>" + "".join(w + rng.choice([" ", "\n", " \t "]) for w in marked) + f"</{tag}>")
            html += rng.sample(around, rng.choice([0, 0, 1]))
        page = "".join([*rng.sample(around, 3), "<article>", *html, "</article>", *rng.sample(around, 3)])
        assert main_text(page) == " ".join(w for words in blocks for w in words)


def test_main_text_of_a_column(spark):
    pages = spark.createDataFrame([(1, None), (2, "<main><p>a</p></main>")], "page_id long, html string")
    assert [r[0] for r in pages.orderBy("page_id").select(main_text_column("html")).collect()] == ["", "a"]


def test_suffix_automaton_accepts_exactly_the_substrings():
    rng = random.Random(1)
    word = [rng.randint(1, 3) for _ in range(60)]
    moves, times = suffix_automaton(np.array(word))
    inside = {tuple(word[a:b]) for a in range(60) for b in range(a, 61)}
    for _ in range(3000):
        sought, state = tuple(rng.randint(1, 3) for _ in range(rng.randint(0, 7))), 0
        for c in sought:
            state = None if state is None else moves[state].get(c)
        assert (state is not None) == (sought in inside)
        if sought and state is not None:
            assert times[state] == sum(tuple(word[k:k + len(sought)]) == sought for k in range(60))


def plain_cost(sample, text):
    """Phrases of a text by definition, the last one by how many places it has in the sample; times the bits of a place."""
    bits, phrase, ended = math.log2(len(sample) + 1), b"", 0
    for c in text:
        if phrase + bytes([c]) not in sample:
            phrase, ended = b"", ended + 1
        phrase += bytes([c])
    places = sum(sample.startswith(phrase, k) for k in range(len(sample)))
    return (ended + 1) * bits - math.log2(max(places, 1))


def test_texts_of_any_length_are_parsed_whole(monkeypatch):
    monkeypatch.setattr(language, "PIECES_AT_ONCE", 7)
    rng = random.Random(2)
    samples = {lang: " ".join(rng.choices(words, k=500)) for lang, words in WORDS.items()}
    model = LanguageModel({lang: [t] for lang, t in samples.items()})
    # parts of a sample make phrases longer than a piece
    parts = [*WORDS["en"], *WORDS["de"], "xyz", "lam"] * 9 + [samples["en"][300:1300]]
    texts = [" ".join(rng.choices(parts, k=k))
             for k in [*range(1, 30), 300, 900]] + [samples["de"]]
    names, scores = model.predict([None, *texts, "", "é"])
    whole = {lang: bytes(model.alphabet.encode(t)) for lang, t in samples.items()}
    for text, name, score in zip(texts, names[1:], scores[1:]):
        cost = {lang: plain_cost(sample, bytes(model.alphabet.encode(text))) for lang, sample in whole.items()}
        assert score == pytest.approx(1 / sum(2 ** max(min(cost.values()) - c, -1000) for c in cost.values()))
        assert cost[name] == pytest.approx(min(cost.values()))
    assert names[0] == names[-2] == "und"


def test_single_words_do_not_lean_to_the_first_language():
    rng = random.Random(7)
    model = LanguageModel({lang: [" ".join(rng.choices(words, k=2000))] for lang, words in WORDS.items()})
    for lang, words in WORDS.items():
        assert set(model.predict(sorted(set(words) - {"in"}))[0]) == {lang}


def test_every_sampled_text_has_its_part():
    texts = [np.full(n, k) for k, n in enumerate([5, 400, 100, 30])]
    assert np.bincount(_equal_parts(texts, 200)).tolist() == [5, 82, 82, 30]
    assert len(_equal_parts(texts, 535)) == 535


def test_languages_with_many_letters_are_told_apart():
    rng = random.Random(5)
    # made-up words of equal length from two halves of the same range of letters
    words = {lang: ["".join(chr(0x4E00 + 2 * rng.randrange(600) + odd) for _ in range(2)) for _ in range(300)]
             for odd, lang in enumerate(["even", "odd"])}
    model = LanguageModel({"en": [" ".join(WORDS["en"])]} | {lang: [" ".join(w)] for lang, w in words.items()})
    texts = [" ".join(rng.choices(words[lang], k=30)) for lang in ["even", "odd"] * 20]
    assert model.predict(texts)[0] == ["even", "odd"] * 20
    assert len({bytes(model.alphabet.encode(chr(c))) for c in range(0x4E00, 0x4E00 + 1200)}) > 1000


def test_languages(spark):
    rng = random.Random(3)
    langs = ["en", "de"] * 60
    texts = [" ".join(rng.choices(WORDS[lang], k=rng.randint(5, 800))) for lang in langs]
    docs = documents(spark, [*texts, None, "", "12 + 3!", "鍋"], langs=[*langs, None, "en", None, "de"], extra=True)
    model = learn_languages(docs.where("doc_id < 40"))
    found = [r[0] for r in docs.orderBy("doc_id").select(language_column(model, "text")).collect()]
    assert [f["lang"] for f in found[40:120]] == langs[40:] and all(0 <= f["score"] <= 1 for f in found)
    assert [f["lang"] for f in found[120:123]] == ["und"] * 3 and found[123]["lang"] in ("en", "de")
    nothing = learn_languages(docs.where("lang is null"))
    assert docs.select(language_column(nothing, "text")["lang"]).distinct().collect() == [("und",)]


def toxic_texts(rng, n):
    """Made-up sentences; in toxic texts one of them has an insult."""
    for _ in range(n):
        toxic = rng.random() < 0.3
        sentences = [" ".join(rng.choices(WORDS["en"], k=8)) for _ in range(rng.randint(1, 12))]
        if toxic:
            k = rng.randrange(len(sentences))
            sentences[k] += rng.choice([" you fool", " such rubbish", " foolish thing"])
        yield ". ".join(sentences) + ".", int(toxic)


def test_toxicity_is_learned_from_documents_and_found_in_sentences(spark):
    rows = list(toxic_texts(random.Random(4), 600))
    texts = [t for t, _ in rows]
    docs = documents(spark, [*texts, None, ""], extra=True)
    labels = spark.createDataFrame([(k, y) for k, (_, y) in enumerate(rows)] + [(600, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels.where("doc_id < 400 or doc_id is null"))
    found = [r[0] for r in docs.orderBy("doc_id").select(toxicity_column(model, "text")).collect()]
    right = [(f["score"] >= 0.5) == bool(y) for f, (_, y) in zip(found[400:600], rows[400:])]
    assert np.mean(right) > 0.97
    assert found[600]["score"] == found[601]["score"] < 0.5
    for text, f in zip(texts, found):
        for s in f["sentences"]:
            assert any(w in text[s["start"]:s["end"]] for w in ("fool", "rubbish")) and "." not in text[s["start"]:s["end"] - 1]
    assert learn_toxicity(docs, labels.limit(0)).score("you fool") < 0.01
    assert learn_toxicity(docs.limit(0), labels).score("you fool") < 0.01


def test_noisy_or_of_sentences():
    model = fit(["good lamp. bad lamp"] * 20 + ["good lamp. good lamp"] * 20, np.repeat([1, 0], 20), np.ones(40))
    odds, _ = model.sentences("bad one. Bad two! good")
    # the more sentences a text has, the less likely each is toxic from the outset
    chances = 1 / (1 + np.exp(-odds) * (1 + len(odds) / USUAL_SENTENCES))
    assert len(odds) == 3 and model.score("bad one. Bad two! good") == pytest.approx(1 - np.prod(1 - chances))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_as_the_models_own_library(model_file):
    own, library = read_transducer(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(6)
    parts = ["a", " ", "  ", "\n", "the", "ing", " re", "é", "🙂", "\t", "▁", "aaa", "1", "你", "     ", "\0", "<s>", "x" * 60, "鍋鍋"]
    for text in ["", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500))]:
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == text.replace("▁", " ")


def scored_model(rng):
    """A made-up scoring model in the library's file format: its pieces are parts of words, their scores random."""
    def field(number, value):
        return bytes([number << 3 | 2, *([len(value)] if len(value) < 128 else [len(value) & 127 | 128, len(value) >> 7])]) + value

    words = [f"▁{w}" for lang in WORDS.values() for w in lang]
    parts = sorted({w[a:b] for w in words for a in range(len(w)) for b in range(a + 1, len(w) + 1)})
    pieces = [("<unk>", 0.0, 2), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)),
              *((p, -rng.uniform(2, 12), 1) for p in [*parts, "▁▁", "▁▁▁▁"] if p != "k")]
    rows = [field(1, field(1, p.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind])) for p, score, kind in pieces]
    # scored pieces with bytes for unknown letters; text as it is
    return b"".join(rows) + field(2, b"\x18\x01\x98\x02\x01") + field(3, b"\x20\x00")


def test_scored_pieces_and_normalisers_as_the_library(model_file):
    with open(model_file, "rb") as file:
        merging = file.read()
    rng = random.Random(8)
    scoring = scored_model(rng)
    # settings behind a model replace its own
    one_space = b"\x1a\x02\x20\x01"
    folding = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    parts = [*WORDS["en"], *WORDS["de"], *["a", " ", "  ", "\n", "ing", " re", "É", "🙂", "\t", "▁", "ﬁ", "ｶﾞ", "①", "e\u0301",
                                           "\u3000", "The ", "lamp" * 20, "鍋", "\u200b"] * 2]
    for changed in (scoring, scoring + one_space, merging + one_space, merging + folding, scoring + folding):
        own, library = PieceTransducer(changed), sentencepiece.SentencePieceProcessor(model_proto=changed)
        for text in ["", " ", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600))]:
            found, expected = own.encode(text).tolist(), library.encode(text)
            if found != expected:
                # the same pieces in another order cost the same; the library then goes by rounding
                assert not own.merging and Counter(found) == Counter(expected), text


def test_columns_of_pieces(spark, model_file):
    docs = documents(spark, ["A lamp.\n  Two", None, "", " "], extra=True)
    model = read_transducer(model_file)
    coded = docs.select("doc_id", encoded_column(model, "text").alias("e")).select("doc_id", "e.*")
    back = coded.select("*", decoded_column(model, "ids").alias("text")).orderBy("doc_id").collect()
    assert [r["text"] for r in back] == ["A lamp.\n  Two", "", "", " "] and all(r["restored"] for r in back)
    assert coded.where(F.size("ids") == 0).count() == 2


def test_encoding_hands_few_whole_texts_to_python_at_once(spark, model_file, capsys):
    spark.createDataFrame([("a b",)], "text string").select(encoded_column(read_transducer(model_file), "text")).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_a_long_clean_text_stays_clean_and_its_toxic_sentence_is_found():
    # made-up sentences, some with an insult
    rows = list(toxic_texts(random.Random(6), 600))
    toxic = np.array([y for _, y in rows])
    model = fit([t for t, _ in rows], toxic, np.ones(len(rows)))
    clean = " ".join(t for t, y in rows if not y)
    book = " ".join([clean] * (1 + 1_000_000 // len(clean)))
    assert len(book) >= 1_000_000 and model.score(book) < 0.5
    insult = max((t for t, y in rows if y), key=model.score)
    found = model.offending(f"{book} {insult} {book}")
    assert model.score(f"{book} {insult} {book}") > model.score(f"{book} {book}")
    assert any(len(book) < s["start"] <= len(book) + len(insult) for s in found)
