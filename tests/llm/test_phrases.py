"""Phrase mining against a plain restatement, on texts made up for the test."""

import collections
import random
import re

import pytest

from velomart.llm import phrases
from velomart.llm.phrases import mine_phrases


def restated(docs, longest, least, top, percent):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    covered = {}
    for (lang, *words), n in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, *words[i : i + size])
                covered[inner] = max(n, covered.get(inner, 0))
    by_lang = collections.defaultdict(list)
    for p, a in found.items():
        if 100 * covered.get(p, -1) >= percent * a:
            continue
        cuts = []
        for k in range(2, len(p)):
            l, r = counts[p[:k]], counts[(p[0], *p[k:])]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        by_lang[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return sorted(
        (lang, i + 1, name.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in by_lang.items() for i, (score, a, name, l, r) in enumerate(sorted(rows)[:top])
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    common = "new york city of the and a é ö x1 \xa0 ab\x00c".split(" ") + [f"w{i}" for i in range(300)]
    weights = [40 / (i + 1) for i in range(len(common))]
    marks = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "!", "\r\n", " \x0b"]
    made = ["".join(w + rng.choice(marks) for w in rng.choices(common, weights, k=rng.randint(0, 80))) for _ in range(300)]
    made += ["New York City " * 15, "the new york. city", None, "", " \n ", "z z z z " * 30, "a b c d " * 4000]
    return [(t, rng.choice(["en", "de", None, "und", ""])) for t in made] + [("same row again " * 5, "en")] * 4


@pytest.mark.parametrize("longest,least,top,numbered", [(3, 10, 2000, 1_000_000), (4, 3, 25, 20), (2, 10, 2000, 0)])
def test_equals_a_restatement(spark, monkeypatch, texts, longest, least, top, numbered):
    monkeypatch.setattr(phrases, "NUMBERED_WORDS", numbered)  # the words beyond are known by their hashes
    docs = spark.createDataFrame([(t, lang, 1, "p", 5) for t, lang in texts], "text string, lang string, n int, phrase string, size int")
    found = mine_phrases(docs.repartition(5), longest=longest, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == restated(texts, longest, least, top, 50)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_very_frequent_phrases_score_exactly(spark):
    """Counts whose products pass 64 bits."""
    a, l, r = 3_000_000_019, 4_000_000_007, 5_000_000_029
    rows = [(bytearray(b"1" * 8), 1, l), (bytearray(b"2" * 8), 1, r), (bytearray(b"1" * 8 + b"2" * 8), 2, a)]
    found = phrases._scored(spark.createDataFrame(rows, "phrase binary, size int, n long")).collect()
    assert [(x.a, x.l, x.r, x.score) for x in found] == [(a, l, r, 1_000_000 * a * a // (l * r))]
