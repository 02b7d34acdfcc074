"""Token alignment against a plain restatement with sets, on texts made up for the test."""

import collections
import hashlib
import itertools
import os
import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velomart.llm import alignment
from velomart.llm.alignment import align_tokens, common_ends

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")]
LETTERS = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
LETTERS |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in LETTERS)}


def restated(texts):
    bpe, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    bpe.encode_special_tokens = True
    back = {c: b for b, c in LETTERS.items()}
    out, links = [], []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(back[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") and pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            out.append((0, 0, 0, ""))
            links.append([])
            continue
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for i, token in side:
                at += len(token)
                found[at] = i
            ends.append(found)
        both = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(i) for e, i in side.items() if s < e <= t) for side in ends) for s, t in zip([0, *both], both)]
        out.append((len(a), len(b), len(both), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append([(ends[0][e], ends[1][e]) for e in both])
    counts = collections.Counter(x for own in links for x in own)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*o, sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own)) for o, own in zip(out, links)]


def test_equals_a_restatement(spark):
    rng = random.Random(3)
    base = "the of and Haanth stblewh thonre naïve 東京都 12345 don't ... <s> <|endoftext|> ▁x 🙂 á https://x.y/z?q=1".split(" ")
    texts = [" ".join(rng.choices(base, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "  a  b ", "\n\n x\t\ty ", "a▁b", "x" * 5000, "\x00\x7f", " ".join(rng.choices(base[:5], k=3000)), texts[0], texts[0]]
    docs = spark.createDataFrame([(i // 2, t, 1, "b") for i, t in enumerate(texts)], "doc_id long, text string, row int, a string")
    expected = sorted((i // 2, *r) for i, r in enumerate(restated(texts)))
    for common in (500_000, 20, 0):  # with few common pairs most counts come from the join
        found = align_tokens(docs, *FILES, common_pairs=common).collect()
        assert all(r.n_links == r.n_groups == len(r.a) == len(r.b) for r in found)
        assert sorted((r.id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_best, r.count_sum) for r in found) == expected
    assert align_tokens(docs.limit(0), *FILES).count() == 0


def test_galloping_finds_all_common_values():
    rng = np.random.default_rng(5)
    for sizes in ((1, 1), (1, 5000), (3000, 50), (2000, 2000), (0, 5)):
        a, b = (np.unique(rng.integers(0, 8000, n)) for n in sizes)
        at_a, at_b = common_ends(a, b)
        assert (a[at_a] == b[at_b]).all() and set(a[at_a]) == set(a) & set(b)


def test_encoders_remember_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 1000)
    first = alignment.ByteTokenizer(FILES[0])
    names = ["".join(x) for x in itertools.product("abcdefghijklmnop", repeat=3)]
    for at in range(0, len(names), 100):
        first.encode([" ".join(names[at : at + 100])])
        assert len(first.encoder) + len(first.encoder.older) <= 1000 + 100


def test_long_texts_are_aligned_in_small_batches(spark, monkeypatch):
    aligned = alignment._aligned

    def checked(*files):
        align = aligned(*files)

        def run(batches):
            def small():
                for batch in batches:
                    assert batch.nbytes < 5_000_000
                    yield batch

            return align(small())

        return run

    monkeypatch.setattr(alignment, "_aligned", checked)
    docs = spark.newSession().range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))
    assert align_tokens(docs, *FILES).count() == 100
