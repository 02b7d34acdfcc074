"""Corpus operators against brute force, exact round trips and held-out accuracy, on texts made up for the tests."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from velomart.llm import elias_fano, quality, segmentations
from velomart.llm.bitmaps import hash_bits, may_hold, with_listed
from velomart.llm.components import connected_components
from velomart.llm.exact_copies import exact_copies
from velomart.llm.language_model import score_documents
from velomart.llm.line_templates import drop_recurring_lines
from velomart.llm.mixing import mix_sources
from velomart.llm.near_copies import near_copies
from velomart.llm.repeated_passages import remove_repeated_passages
from velomart.llm.similar_vectors import similar_vectors
from velomart.llm.token_files import ByteLevelEncoder, TokenFile, read_token_index, write_token_files
from velomart.llm.words import mix64, text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, id string, size int, row int, part string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, odd blanks, nulls, empty and long texts."""
    rng = random.Random(4)
    base = [words(rng, n) for n in (60, 80, 120, 3, 1, 19, 20, 21, 6000)]
    shared = words(rng, 30)
    near = base[1].split()
    near[40] = "other"
    found = base + [base[0].upper(), base[0], " ".join(near), shared + " " + words(rng, 20), words(rng, 9) + "\n" + shared, shared]
    return found + [None, "", "  \n", "é\xa0x  y\tz", base[2] + " " + base[2], None, "", base[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beyond the needed ones have names that the operators use inside."""
    return spark.createDataFrame([(i * 3, t, None if i % 5 == 0 else f"s{i % 3}", i, "x", 1, 2, "p") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, empty, texts):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower(t)].append(i * 3)
    found = exact_copies(docs, digest_all=True).collect()
    assert len(found) == len(texts)
    for r in found:
        own = groups[lower(texts[r.id // 3])]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.id == max(own))
        assert r.digest == hashlib.sha256(lower(texts[r.id // 3]).encode()).hexdigest()
    assert exact_copies(empty).count() == 0


def components(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("limit", [2_000_000, 60])
def test_near_copies(docs, empty, texts, limit):
    sets = {}
    for i, t in enumerate(texts):
        w = WORD.findall(lower(t))
        sets[i * 3] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = near_copies(docs, group_shingles=limit).collect()
    assert {r.id: (r.size, r.component, r.kept) for r in found} == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}
    assert near_copies(empty).count() == 0


def test_pipeline_drops_near_duplicates_from_80_percent_on(spark):
    """One changed word in 54 leaves a similarity of 45/55, one in 40 leaves 31/41."""
    rng, rows = random.Random(6), []
    for i, n in enumerate([54, 40]):
        text = words(rng, n).split()
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join([*text[:20], "other", *text[21:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {0, 2, 3}


def test_repeated_passages(docs, empty, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        gone = [False] * len(w)
        for p in range(len(w) - 19):
            run = tuple(w[p : p + 20])
            if run in seen:
                gone[p : p + 20] = [True] * 20
            seen.add(run)
        expected[i * 3] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()} == expected
    assert remove_repeated_passages(empty).count() == 0


def test_chain_is_one_component(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


@pytest.mark.parametrize("block", [2000, 3])
def test_similar_vectors(spark, block):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(6, 16))
    rows = [(i, (base[i % 6] + rng.normal(size=16) * 0.05).tolist(), i % 2) for i in range(60)]
    rows += [(60, rows[0][1], 0), (61, rows[0][1], None), (62, None, 0), (63, [0.0] * 16, 0), (64, [float("nan")] * 16, 0), (65, [], 0), (66, [None] * 16, 0), (67, [1.0], 0)]
    usable = [(i, np.array(v), label) for i, v, label in rows if i < 61]
    links = [(a, b) for (a, x, k), (b, y, m) in itertools.combinations(usable, 2) if k == m and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98]
    counts, expected = collections.Counter(itertools.chain(*links)), components([r[0] for r in rows], links)
    assert links
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.id: (r.n_links, r.component) for r in similar_vectors(vectors, block_rows=block).collect()}
    assert found == {i: (counts[i], c) for i, c in expected.items()}
    assert similar_vectors(vectors.limit(0)).count() == 0


def test_recurring_lines(spark):
    line = "The northern office has signed in user {} from host {} at last"
    rows = [(i, f"own text {'abcdef'[i]}\n" + line.format("abcdef"[i] * 3, i) + "\n\nAll rights reserved.", "k") for i in range(5)]
    rows += [(9, None, "k"), (10, "", "k"), (11, "nothing recurs  here\n ", "k")]
    found = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()}
    assert found[0].text == rows[0][1]  # the first document keeps its lines
    assert [(found[i].text, found[i]._n_dropped) for i in range(1, 5)] == [(f"own text {'abcdef'[i]}\n", 2) for i in range(1, 5)]
    assert (found[9].text, found[10].text, found[11].text) == (None, "", rows[-1][1])


@pytest.mark.parametrize("count", [100, 1000, 20_000])
def test_fields_with_recurring_values_stay_variable(spark, count):
    """One template with two fields of 200 values each, and a rarer one that starts alike."""
    value = lambda salt: F.translate(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(200)).cast("string"), "0123456789", "abcdefghij")
    usual = F.concat(F.lit("The northern office has signed in user "), value(1), F.lit(" from host "), value(2), F.lit(" at last"))
    rare = F.concat(F.lit("The northern office has sent one more letter to "), value(1), F.lit(" this very week"))
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 20 == 1, rare).otherwise(usual).alias("text"))
    assert drop_recurring_lines(docs).agg(F.sum("_n_dropped")).first()[0] == count - 2


@pytest.mark.parametrize("line", ["Posted by {} in Sports", "Filed under news {} by the northern office desk", "Sent\tover to {}\tat  the\tnorthern office\tthis week"])
def test_short_and_tabbed_lines_and_early_fields_recur(spark, line):
    rows = [(i, line.format(name)) for i, name in enumerate(["Anna", "Bert", "Cleo", "Dora"])]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r._n_dropped for r in found} == {0: 0, 1: 1, 2: 1, 3: 1}


def test_source_mix(spark, empty):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), "a" if i % 3 else rng.choice(["b", "c", None])) for i in range(900)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total = sum(r.size for r in found)
    sources = collections.defaultdict(list)
    for r in found:
        assert r.taken <= 2 * r.size
        sources[r.source].append(r)
    assert sum(own[0].target for own in sources.values()) == pytest.approx(1.5 * total)
    for own in sources.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert mix_sources(empty).count() == 0


def test_elias_fano():
    rng = np.random.default_rng(1)
    for count, top in ((0, 1), (1, 5), (1000, 10**9), (5000, 700), (3, 0)):
        values = np.sort(rng.integers(0, top + 1, count))
        read = elias_fano.EliasFano(elias_fano.encode(values))
        assert read.all().tolist() == values.tolist() == [read.select(i) for i in range(count)]


def test_token_files(docs, empty, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    files = write_token_files(docs, scratch, path)
    read = {}
    for f in files.collect():
        file = TokenFile(scratch, f.name)
        read |= {int(d): file[i].tolist() for i, d in enumerate(file.doc_ids)}
    assert read == {i * 3: [*tokenizer.encode(t or "").ids, 0] for i, t in enumerate(texts)}
    index = sorted(read_token_index(files, scratch).collect())
    assert [r.start for r in index] == [0, *itertools.accumulate(r.n_tokens for r in index[:-1])]
    assert write_token_files(empty, f"{scratch}/none", path).count() == 0


def test_encoder_equals_the_tokenizers_library():
    encoder = ByteLevelEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a'b's don't  x", "'", " ", "a \n b\n", "x.\ny,z 3.5% \u00e9\u0301 R&D's it's'", "foo!?\u2026 bar...", "end <|endoftext|> of", "\u4e2d\u6587 \u4e2d\u6587,"]
    for text in odd:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_segmentations_restore_texts_and_repeat(docs, empty, texts):
    model = segmentations.default_model()
    pieces = segmentations.read_pieces(model)
    found = segmentations.sample_segmentations(docs, model, samples=3).collect()
    by = collections.defaultdict(list)
    for r in found:
        assert segmentations.decode(r.pieces, pieces) == (texts[r.id // 3] or "") and 0 <= r.inclusion <= 1
        by[r.id].append(tuple(r.pieces))
    assert len(by) == len(texts) and all(len(set(x)) == len(x) for x in by.values())
    again = segmentations.sample_segmentations(docs.repartition(5), model, samples=3).collect()
    assert sorted((r.id, r.sample, r.pieces) for r in again) == sorted((r.id, r.sample, r.pieces) for r in found)
    assert segmentations.sample_segmentations(empty, model).count() == 0


def test_document_segmentations_hold_their_pieces(spark, scratch):
    texts = {1: "some words, some more", 2: "", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    pieces = segmentations.read_pieces(segmentations.default_model())
    found = segmentations.document_segmentations(spark, scratch).collect()
    assert collections.Counter(r.doc_id for r in found) == {1: 2, 2: 1, 3: 1}
    for r in found:
        assert segmentations.decode(r.pieces, pieces) == (texts[r.doc_id] or "") and r.restored
        assert r.n_pieces == len(r.pieces) and r.pieces_crc32 == zlib.crc32(np.array(r.pieces, np.int32))


def test_segmentations_are_drawn_without_replacement():
    """With equal weights all 8 ways to cut " ab c" are equally likely, and so are all ordered pairs of them."""
    pieces = segmentations.read_pieces(segmentations.default_model())
    pieces = pieces._replace(weights=np.ones(len(pieces.weights)))
    pairs, count = collections.Counter(), 20_000
    for part in text_slices(pa.array(["ab c"] * count)):
        data, offsets = segmentations.with_leading_blank(part)
        keys = mix64(np.arange(part.first, part.first + part.rows, dtype=np.uint64))
        (one, two), _ = segmentations.sample_paths(segmentations.build_lattices(data, offsets, pieces), data, offsets, keys, 2)
        pairs.update(zip(map(bytes, one.path.reshape(-1, 5)), map(bytes, two.path.reshape(-1, 5))))
    common = [n for n in pairs.values() if n > 20]
    assert len(common) == 56 and max(abs(n - count / 56) for n in common) < 6 * (count / 56) ** 0.5


@pytest.mark.parametrize("text", ["\u4e2d\u6587\u7684\u4eba" * 400, "https://example.org/" + "station/status" * 300, "=" * 5000, "\U00010380" * 300])
def test_pieces_cross_any_place_of_a_long_word(text):
    """Chances of all steps equal those of a plain sum over the whole text, in logarithms."""
    pieces = segmentations.read_pieces(segmentations.default_model())
    (part,) = text_slices(pa.array([text]))
    data, offsets = segmentations.with_leading_blank(part)
    lattices = segmentations.build_lattices(data, offsets, pieces)
    raw, weights = data.tobytes(), {pieces.texts[i]: w for i, w in zip(pieces.ids, pieces.weights)}
    total = np.zeros(len(raw) + 1)
    for i in range(len(raw) - 1, -1, -1):
        steps = {n: weights[raw[i : i + n]] for n in range(1, min(pieces.longest, len(raw) - i) + 1) if raw[i : i + n] in weights}
        steps.setdefault(1, segmentations.BYTE_WEIGHT)
        logs = {n: np.log(w) + total[i + n] for n, w in steps.items()}
        total[i] = np.logaddexp.reduce(list(logs.values()))
        row = lattices.row[i]
        found = {int(n): c for n, c in zip(lattices.sizes[row], lattices.chances[row]) if n}
        assert found == pytest.approx({n: np.exp(x - total[i]) for n, x in logs.items()}, rel=1e-4, abs=1e-30)


def test_quality_and_language_scores(spark, empty):
    rng = random.Random(8)
    good = [words(rng, rng.randint(5, 80)) for _ in range(300)]
    bad = [re.sub(r"(?<=\w) ", "### ", words(rng, rng.randint(5, 80))).upper() for _ in range(100)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, quality int")
    labels = docs.where("doc_id % 2 = 0 and doc_id < 900").select("doc_id", "quality")
    model = quality.train_quality(docs.drop("quality"), labels)
    scores = {r.id: r.score for r in quality.score_quality(docs, model).collect()}
    held = [(scores[i] >= 0.7) == bool(label) for i, _, label in rows if i % 2]
    assert sum(held) / len(held) > 0.95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 402
    kept = quality.accept_quality(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}
    assert quality.score_quality(empty, model).count() == 0

    found = {r.id: r for r in score_documents(docs, labels.where("quality = 1")).collect()}
    assert found[900].difference is None and found[901].n_words == 0
    mean = lambda ids: sum(found[i].difference for i in ids) / len(ids)
    assert mean(range(300)) < mean(range(300, 400))
    assert score_documents(empty, labels).count() == 0


@pytest.mark.parametrize("chunk_bytes", [1, 3000, 4 << 20])
def test_language_model_losses_equal_brute_force(spark, docs, texts, chunk_bytes):
    """However small the chunks are, each document is scored by all words of all others."""
    split = [WORD.findall(lower(t)) for t in texts]
    wanted = {i for i in range(len(texts)) if i % 3 == 0}
    distinct = len({w for found in split for w in found})

    def loss(i, members):
        single, double = collections.Counter(), collections.Counter()
        for j in members - {i}:
            single.update(split[j])
            double.update(itertools.pairwise(split[j]))
        total, size = 0, max(single.total(), 1)
        for before, word in zip([None, *split[i]], split[i]):
            total -= np.log(0.6 * double[before, word] / max(single[before], 1) + 0.39 * single[word] / size + 0.01 / distinct)
        return total / len(split[i])

    ids = spark.createDataFrame([(i * 3,) for i in [*wanted, 0]], "doc_id long")
    found = {r.id // 3: r for r in score_documents(docs, ids, chunk_bytes=chunk_bytes).collect()}
    assert len(found) == len(texts)
    for i, row in found.items():
        assert row.n_words == len(split[i])
        if not split[i]:
            assert row.target_loss is row.background_loss is row.difference is None
            continue
        target, background = loss(i, wanted), loss(i, set(range(len(texts))))
        assert (row.target_loss, row.background_loss, row.difference) == pytest.approx((target, background, target - background), abs=1e-9)


def test_language_scores_of_repeated_and_null_rows(spark):
    """Rows that repeat an id and text see each other's words; null ids are scored like others."""
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None), (2, "x y z"), (2, "q")]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1,)], "doc_id long")).collect()
    assert len(found) == len(rows)
    same = [r for r in found if r.id == 1]
    assert same[0] == same[1]
    [alone] = [r for r in found if r.id == 2 and r.n_words == 3]
    assert same[0].background_loss < alone.background_loss


def test_bitmap_grows_with_its_hashes(spark):
    few, many = (spark.range(n).selectExpr("xxhash64(id) h") for n in (10, 3_000_000))
    assert len(hash_bits(few, "h")) < len(hash_bits(many, "h"))
    bits = hash_bits(many, "h")
    inside = many.limit(1000).toArrow()["h"].to_numpy()
    outside = spark.range(4_000_000, 4_100_000).selectExpr("xxhash64(id) h").toArrow()["h"].to_numpy()
    assert may_hold(bits, inside).all() and may_hold(bits, outside).mean() < 0.07


def test_listed_ids_are_told_exactly(spark):
    ids = [-(2**63), -32768, -1, 0, 1, 7, 32768, 32769, 2**62]
    near = sorted({i + d for i in ids for d in (-1, 0, 1, 32768) if i + d >= -(2**63)})
    rows = spark.createDataFrame([(i,) for i in [*near, None]], "doc_id long")
    listed = spark.createDataFrame([(i,) for i in [*ids, 7, None]], "doc_id long")
    found = with_listed(rows, "doc_id", listed, "listed").collect()
    assert {r.doc_id for r in found if r.listed} == set(ids) and len(found) == len(near) + 1
