"""Counts of the quality rules against plain Python; bands that reject what doesn't read as its language."""

import os
import random
import re

import pyarrow as pa
import pytest

from ledgerline.llm.fertility import judged, kept_documents, text_measures
from ledgerline.llm.vocabularies import ByteBpe, PieceBpe

TEXTS = [
    None, "", " \n\t", "one", "a b c a b c a b", "x\n\nx\n x\nx", "é中文 |#|  <b>\r\n\x0bq", "a a a a", " wide  blanks  ",
    "\n".join(["the same line"] * 4 + ["another one"]), "tail \n tail ", "1 2 3 4 1 2 3",
]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)]


def test_counts_and_measures():
    found = text_measures(pa.array(TEXTS), [PieceBpe(), ByteBpe()])
    for i, text in enumerate(TEXTS):
        assert [found[c][i] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == plain(text), text
    words = "a b c a b c a b".split()
    assert found["bytes_tokens_per_word"][4] == 1 and found["entropy"][4] == pytest.approx(1.5613, abs=1e-3), words
    assert found["piece_byte_share"][TEXTS.index("one")] == 0


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose of two languages, with symbols or capitals in some texts."""
    r = random.Random(4)
    known = {"en": "the of and house water under people never morning garden little reading".split(), "de": "der und nicht Haus Wasser unter Leute niemals Morgen Garten wenig lesen".split()}
    rows = []
    for i in range(600):
        lang = r.choice(["en", "de"])
        words = [r.choice(known[lang]) + str(r.randrange(90)) * (r.random() < 0.3) for _ in range(r.randrange(60, 400))]
        if i % 20 == 0:
            words = [w.upper() + "!!" for w in words]
        if i % 20 == 1:
            words = [w + r.choice(["***", "$$$", "&&&"]) for w in words]
        rows.append((i, " ".join(words), lang, "s", 0))
    rows += [(1000, None, None, None, None), (1001, "short", "en", "s", 0), (1002, "same words here " * 40, "en", "s", 0), (None, rows[2][1], None, "s", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, language string, n_words long")


def test_verdicts(corpus):
    rows = {r.doc_id: r for r in judged(corpus).collect()}
    assert len(rows) == 604
    junk = [i for i in range(600) if i % 20 < 2]
    assert sum(not rows[i].kept for i in junk) >= 0.9 * len(junk)
    assert sum(rows[i].kept for i in range(600) if i not in junk) >= 0.97 * (600 - len(junk))
    assert [rows[i].base_failed for i in (1000, 1001, 1002, 5)] == [True, True, True, False]


def test_copies_of_one_text_leave_the_bands_wide(spark):
    """Made-up prose of which a third of the rows are copies of one text."""
    r = random.Random(6)
    known = "the of and house water under people never morning garden little reading".split()
    texts = [" ".join(r.choice(known) + str(r.randrange(90)) * (r.random() < 0.3) for _ in range(r.randrange(60, 400))) for _ in range(300)]
    rows = list(enumerate(texts + [texts[0]] * 150))
    kept = {r.doc_id for r in judged(spark.createDataFrame(rows, "doc_id long, text string"), language_col=None).where("kept").collect()}
    assert len(kept & set(range(300))) >= 0.97 * 300


@pytest.mark.parametrize("common", [0, 400])
def test_small_languages_keep_their_clean_texts(spark, common):
    """Made-up prose of 20 languages with five texts each, alone or beside a large language."""
    r = random.Random(9)
    letters = "abcdefghijklmnoprstuvz"
    rows = []
    for i in range(100 + common):
        lang = "big" if i >= 100 else f"l{i // 5}"
        own = random.Random(lang)
        known = ["".join(own.choice(letters) for _ in range(own.randrange(2, 9))) for _ in range(300)]
        rows.append((i, " ".join(r.choice(known) for _ in range(r.randrange(60, 400))), lang))
    kept = judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").count()
    assert kept >= 0.97 * len(rows)


def test_filter_keeps_whole_rows(corpus):
    kept = kept_documents(corpus)
    assert kept.columns == corpus.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in judged(corpus).where("kept").collect()}
    assert kept_documents(corpus.limit(0)).count() == 0
    assert os.environ["TOKENIZER_DIR"]
