"""Sampling distinct SentencePiece segmentations of whole texts, with inclusion scores.

All ways to cut a text into vocabulary pieces form a lattice. A path is as likely as the product of its
pieces' weights, and sums over the lattice turn these into a probability for every step. The ``k``
segmentations of a text are its top ``k`` after adding Gumbel noise to the log-probabilities, which draws
them without replacement. They are found best first, without listing paths: each open node stands for all
paths that leave a found one at a certain step; its noisy maximum is drawn given its parent's, and the
node with the highest is followed down to one path. Noise is a hash of the row's key and the place in
the text, so a row gives the same samples wherever it is processed.

No piece crosses the start of a word, so lattice tables are built once for each distinct word of a slice
of texts, and all texts of the slice are walked together by numpy.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.stages import bound_batches
from velomart.llm.words import Slice, byte_sums, mix64, span_hashes, span_scales, text_slices
from velomart.sources.tables import read_table

SAMPLES = 2
# Weight of a piece is 1 / (rank + RANK_OFFSET); a byte spelled out weighs BYTE_WEIGHT.
RANK_OFFSET = 100.0
BYTE_WEIGHT = 1e-6
# Keeps sums over words near 1; a factor per byte changes no path's probability.
BYTE_SCALE = 12.0
# Sums over longer words are brought back to 1 after each so many bytes.
RESCALE_BYTES = 16
# Longer words are cut wherever no piece crosses, which changes no path and saves steps.
LONG_WORD = 128

_CUTS = np.zeros(256, bool)
_CUTS[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Pieces(NamedTuple):
    """A vocabulary as UTF-8 bytes, blanks as spaces: hashes in order, their ids and weights, and the ids of single bytes.

    ``seen`` tells which first 20 bits occur among the hashes, ``first`` where, and at most ``shared`` hashes begin alike.
    """

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    first: np.ndarray
    shared: int
    bytes: np.ndarray
    longest: int
    texts: list[bytes]


def _hash_all(texts: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    return span_hashes(byte_sums(data), starts, ends)


def read_pieces(path: str) -> Pieces:
    """The normal and byte pieces of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    single, texts, known = np.zeros(256, np.int64), [b""] * count, []
    for i in range(count):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = i
            texts[i] = bytes([int(piece[3:5], 16)])
        elif not model.is_control(i) and not model.is_unknown(i):
            texts[i] = piece.replace("▁", " ").encode()
            known.append(i)
    ids = np.array(known)
    hashes = _hash_all([texts[i] for i in known])
    # Scores of a merge vocabulary are negative ranks.
    weights = 1 / (RANK_OFFSET - np.array([model.get_score(i) for i in known]))
    order = np.argsort(hashes)
    alike = np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
    first = np.cumsum(alike) - alike
    return Pieces(hashes[order], ids[order], weights[order], alike > 0, first.astype(np.int32), int(alike.max()), single, max(len(texts[i]) for i in known), texts)


class Lattices(NamedTuple):
    """Steps from every byte of a slice: the ``row`` of each byte, and per row a few slots, each with the length
    and id of a piece that may start there, its chance, and that of all other pieces together. ``running`` adds
    the chances up over the slots, and ``last`` is the last slot with a chance. No piece crosses the bounds of the
    words from ``starts`` to ``ends``."""

    row: np.ndarray
    chances: np.ndarray
    running: np.ndarray
    last: np.ndarray
    others: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _find(found: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Which of some hashes are pieces, and their places in the vocabulary."""
    front = (found >> np.uint64(44)).astype(np.int64)
    maybe = np.flatnonzero(pieces.seen[front])
    found, place = found[maybe], pieces.first[front[maybe]]
    for _ in range(pieces.shared - 1):
        place = np.minimum(place + (pieces.hashes[place] < found), len(pieces.hashes) - 1)
    known = pieces.hashes[place] == found
    return maybe[known], place[known]


def _units(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words with the blanks before them; line ends and tabs stand alone."""
    opens = np.zeros(len(data), bool)
    blank, cut = data == 0x20, _CUTS[data]
    opens[1:] = (blank[1:] & ~blank[:-1]) | cut[1:] | cut[:-1]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts, len(data))[1:]
    long = ends - starts > LONG_WORD
    if long.any():
        sizes = (ends - starts)[long]
        inside = np.arange(sizes.sum()) + np.repeat(starts[long] - np.cumsum(sizes) + sizes, sizes)
        end = np.repeat(ends[long], sizes)
        crossed = np.zeros(len(data) + 1, np.int64)
        for size in range(2, pieces.longest + 1):
            at = inside[inside + size <= end]
            at = at[_find(span_hashes(sums, at, at + size), pieces)[0]]
            crossed[at + 1] += 1
            crossed[at + size] -= 1
        opens[inside[np.cumsum(crossed)[inside] == 0]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts, len(data))[1:]
    return starts, ends


def build_lattices(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> Lattices:
    """Tables of the steps from each byte of some texts, each with its probability given all ways to go on.

    Distinct words are ordered from long to short and their bytes by distance to the end of the word, so
    the bytes at one distance are neighbours and every sum below runs over contiguous memory.
    """
    sums = byte_sums(data)
    starts, ends = _units(data, offsets, sums, pieces)
    _, one, kind = np.unique(span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
    order = np.argsort(starts[one] - ends[one], kind="stable")
    one, rank = one[order], np.argsort(order)
    sizes = (ends - starts)[one]
    longest = int(sizes[0]) if len(sizes) else 0
    width = min(pieces.longest, max(longest, 1))
    alive = np.searchsorted(-sizes, -np.arange(longest + 2), side="right")  # words with at least so many bytes
    base = np.concatenate(([0, 0], np.cumsum(alive[1:-1])))  # first row at each distance
    rows = int(base[-1])
    source = np.concatenate([ends[one[: alive[k]]] - k for k in range(1, longest + 1)]) if longest else np.zeros(0, np.int64)

    before, scale = sums[source], span_scales(source)
    steps = []  # per piece length: rows where such a piece starts, its ids and weights
    for size in range(1, width + 1):
        some = slice(base[size], None)
        found = mix64((sums[source[some] + size] - before[some]) * scale[some])
        at, place = _find(found, pieces)
        at = at + base[size]
        ids, weights = pieces.ids[place], pieces.weights[place] * BYTE_SCALE**size
        if size == 1:  # any byte can be spelled out
            every, heavy = pieces.bytes[data[source]], np.full(rows, BYTE_WEIGHT * BYTE_SCALE)
            every[at], heavy[at] = ids, weights
            at, ids, weights = np.arange(rows), every, heavy
        steps.append((at, ids, weights, np.searchsorted(at, base[1:]).tolist()))
    # Sums over all ways from a byte to the end of its word, from the last byte on.
    total, values = [np.ones(len(one))], []
    for k in range(1, longest + 1):
        value = np.zeros(alive[k])
        for size in range(1, min(k, width) + 1):
            at, _, weights, bounds = steps[size - 1]
            a, b = bounds[k - 1], bounds[k]
            if a < b:
                word = at[a:b] - base[k]
                weights[a:b] *= total[k - size][word]
                value[word] += weights[a:b]
        total.append(value)
        values.append(value)
        if k % RESCALE_BYTES == 0:  # chances are ratios, so all sums that later ones build on may shrink alike
            for back in range(max(k - width + 1, 0), k + 1):
                total[back] = total[back][: alive[k]] / value
    value = np.concatenate(values) if longest else np.zeros(0)
    filled = np.zeros(rows, np.int64)
    for at, *_ in steps:
        filled[at] += 1
    slots = int(filled.max(initial=1))
    chances, others = np.zeros((rows, slots), np.float32), np.zeros((rows, slots), np.float32)
    sizes, names = np.zeros((rows, slots), np.uint8), np.zeros((rows, slots), np.uint16 if len(pieces.texts) <= 1 << 16 else np.int32)
    filled[:] = 0
    for size, (at, ids, weights, _) in enumerate(steps, 1):
        cell = at * slots + filled[at]
        chances.ravel()[cell], others.ravel()[cell] = weights / value[at], (value[at] - weights) / value[at]
        sizes.ravel()[cell], names.ravel()[cell] = size, ids
        filled[at] += 1
    distance = np.repeat(ends, ends - starts) - np.arange(len(data))
    row = base[distance] + np.repeat(rank[kind], ends - starts)
    return Lattices(row, chances, *_running(chances), others, sizes, names, starts, ends)


def _uniform(keys: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
    """Numbers in (0, 1) from a row's key, a place in its text and the number of the draw."""
    mixed = mix64(keys ^ mix64(place.astype(np.uint64) * np.uint64(64) + np.uint64(draw + 0x5851F42D4C957F2D)))
    return ((mixed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _running(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of each row of chances, and its last slot with a chance."""
    return np.cumsum(chances, axis=1), chances.shape[1] - 1 - (chances[:, ::-1] > 0).argmax(axis=1)


def _step(running: np.ndarray, last: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Draw a slot, counted from 1, from each row of running sums of chances, which need not add up to 1."""
    drawn = np.count_nonzero(running < (noise * running[:, -1])[:, None], axis=1)
    return np.minimum(drawn, last) + 1  # rounding may point past the last possible slot


def _walk(lattices: Lattices, path: np.ndarray, at: np.ndarray, stop: np.ndarray, keys: np.ndarray, offset: np.ndarray, draw: int) -> None:
    """Write a random path from each position ``at`` up to ``stop`` into ``path``: slots where pieces start."""
    alive = np.flatnonzero(at < stop)
    at = at.copy()
    while len(alive):
        here = at[alive]
        row = lattices.row[here]
        slot = _step(lattices.running[row], lattices.last[row], _uniform(keys[alive], here - offset[alive], draw))
        path[here] = slot
        at[alive] = here + lattices.sizes[row, slot - 1]
        alive = alive[at[alive] < stop[alive]]


class Sample(NamedTuple):
    """One segmentation of every text of a slice: slots where pieces start, log-probabilities and noisy values."""

    path: np.ndarray
    chance: np.ndarray
    value: np.ndarray


def sample_paths(lattices: Lattices, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, count: int) -> tuple[list[Sample], np.ndarray]:
    """Up to ``count`` distinct segmentations of each text, best noisy value first, and the value of the next one.

    A text with fewer segmentations has the value minus infinity from then on.
    """
    texts, starts = len(offsets) - 1, offsets[:-1]
    filled = np.diff(offsets) > 0
    unit_starts, unit_ends = lattices.starts, lattices.ends
    owner = np.repeat(np.arange(texts), np.diff(np.searchsorted(unit_starts, offsets)))
    unit_at = np.repeat(np.arange(len(unit_starts)), unit_ends - unit_starts)
    path = np.zeros(len(data), np.uint8)
    _walk(lattices, path, unit_starts, unit_ends, keys[owner], starts[owner], 0)
    value = -np.log(-np.log(_uniform(keys, np.zeros(texts), 1)))  # of the whole lattice, whose probability is 1
    samples: list[Sample] = []
    banned: list[np.ndarray] = []  # per sample and text: slots that its first free step may not take
    free = starts.copy()
    ban = np.zeros((texts, lattices.chances.shape[1]), bool)
    nodes: list[tuple[np.ndarray, np.ndarray]] = []  # per sample: place and noisy value of its open nodes
    for draw in range(count + 1):
        if draw:
            # The best open node of each text, over all samples so far.
            best, which, where = np.full(texts, -np.inf), np.zeros(texts, np.int64), starts.copy()
            for s, (place, noisy) in enumerate(nodes):
                bounds = np.searchsorted(place, offsets)
                top = np.full(texts, -np.inf)
                full = np.diff(bounds) > 0
                if full.any():
                    top[full] = np.maximum.reduceat(noisy, bounds[:-1][full])
                hit = np.flatnonzero(noisy == np.repeat(top, np.diff(bounds)))
                text = np.searchsorted(offsets, place[hit], side="right") - 1
                better = top[text] > best[text]
                best[text[better]], which[text[better]], where[text[better]] = top[text[better]], s, place[hit[better]]
            if draw == count:
                return samples, best
            value, able = best, np.isfinite(best)
            # Follow each node down: its parent's path up to it, another piece there, and new steps after.
            path = np.zeros(len(data), np.uint8)
            late = unit_starts > where[owner]
            _walk(lattices, path, unit_starts[late], unit_ends[late], keys[owner[late]], starts[owner[late]], 2 * draw)
            sides = np.stack((where - starts, offsets[1:] - where), axis=1).ravel()  # bytes before and after the node
            unit_end = unit_ends[unit_at[np.minimum(where, len(data) - 1)]] if len(data) else where
            ban = np.zeros_like(ban)
            for s in range(draw):
                from_s = able & (which == s)
                path |= samples[s].path * np.repeat(np.stack((from_s, np.zeros(texts, bool)), axis=1).ravel(), sides)
                taken = np.flatnonzero(from_s)
                ban[taken] = banned[s][taken] & (free_steps[s][taken] == where[taken])[:, None]
                ban[taken, samples[s].path[where[taken]].astype(np.int64) - 1] = True
                place, noisy = nodes[s]
                noisy[np.searchsorted(place, where[taken])] = -np.inf
            taken = np.flatnonzero(able)
            row = lattices.row[where[taken]]
            slot = _step(*_running(lattices.chances[row] * ~ban[taken]), _uniform(keys[taken], where[taken] - starts[taken], 2 * draw + 1))
            path[where[taken]] = slot
            size = lattices.sizes[row, slot - 1]
            _walk(lattices, path, where[taken] + size, unit_end[taken], keys[taken], starts[taken], 2 * draw)
            free = where
        else:
            free_steps: list[np.ndarray] = []
        place = np.flatnonzero(path)
        bounds = np.searchsorted(place, offsets)
        text = np.repeat(np.arange(texts), np.diff(bounds))
        rows = lattices.row[place]
        slots = path[place].astype(np.int64) - 1
        step = lattices.chances[rows, slots].astype(np.float64)
        logs = np.log(np.maximum(step, 1e-300))
        running = np.concatenate(([0.0], np.cumsum(logs)))
        before = running[:-1] - running[bounds[:-1]][text]
        # Open nodes: paths that leave this one at a step, from its first free step on.
        other = lattices.others[rows, slots].astype(np.float64)
        again = np.flatnonzero((place == free[text]) & ban[text].any(axis=1)) if draw else np.zeros(0, np.int64)
        left = lattices.chances[rows[again]] * ~ban[text[again]]
        left[np.arange(len(again)), slots[again]] = 0
        other[again] = left.sum(axis=1)
        usable = (place >= free[text]) & (other > 0)
        mass = before + np.log(np.maximum(other, 1e-300))
        noise = -np.log(-np.log(_uniform(keys[text], place - starts[text], 32 + draw))) + mass
        # Given the parent's value v and the largest possible noise over the node, the value is cut off at v.
        limit = value[text]
        with np.errstate(over="ignore", invalid="ignore"):
            noisy = limit - np.maximum(0, limit - noise) - np.log1p(np.exp(-np.abs(limit - noise)))
        noisy[~usable | ~np.isfinite(limit)] = -np.inf
        nodes.append((place, noisy))
        free_steps.append(free.copy())
        banned.append(ban.copy())
        samples.append(Sample(path, np.where(filled, running[bounds[1:]] - running[bounds[:-1]], 0.0), value))
    raise AssertionError("unreachable")


def with_leading_blank(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slice with a space before every non-empty text, as the model's normaliser adds it."""
    filled = np.diff(part.offsets) > 0
    return np.insert(part.data, part.offsets[:-1][filled], 0x20), part.offsets + np.concatenate(([0], np.cumsum(filled)))


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that piece ids stand for."""
    return b"".join([pieces.texts[i] for i in ids])[1:].decode("utf-8", "replace")


def _sampled(model_path: str, count: int, digest: bool):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(model_path)
        sizes = np.array([len(t) for t in pieces.texts])
        flat = np.frombuffer(b"".join(pieces.texts), np.uint8)
        at = np.cumsum(sizes) - sizes
        for batch in batches:
            keys = mix64(batch.column("seed").to_numpy(zero_copy_only=False).view(np.uint64))
            for part in text_slices(batch.column("text")):
                data, offsets = with_leading_blank(part)
                lattices = build_lattices(data, offsets, pieces)
                found, following = sample_paths(lattices, data, offsets, keys[part.first : part.first + part.rows], count)
                for rank, one in enumerate(found):
                    place = np.flatnonzero(one.path)
                    ids = lattices.ids[lattices.row[place], one.path[place].astype(np.int64) - 1].astype(np.int32)
                    bounds = np.searchsorted(place, offsets)
                    # Chance that a text's threshold, the first value left out, lets this segmentation in.
                    with np.errstate(over="ignore", invalid="ignore"):
                        inclusion = -np.expm1(-np.exp(one.chance - following))
                    inclusion = np.where(np.isfinite(following), inclusion, 1.0)
                    keep = np.flatnonzero(np.isfinite(one.value))
                    columns = [batch.column("id").slice(part.first, part.rows).take(pa.array(keep)), pa.array(np.full(len(keep), rank + 1, np.int32))]
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                    columns += [pa.array(np.diff(bounds)[keep]), pa.array(one.chance[keep]), pa.array(inclusion[keep]), lists.take(pa.array(keep))]
                    names = ["id", "sample", "n_pieces", "log_probability", "inclusion", "pieces"]
                    if digest:
                        lengths = sizes[ids]
                        spelled = flat[np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - at[ids], lengths)]
                        ends = np.concatenate(([0], np.cumsum(lengths)))[bounds]
                        same = [bool(np.array_equal(spelled[ends[i] : ends[i + 1]], data[offsets[i] : offsets[i + 1]])) for i in keep]
                        sums = [zlib.crc32(ids[bounds[i] : bounds[i + 1]]) for i in keep]
                        columns += [pa.array(sums, pa.int64()), pa.array(same, pa.bool_())]
                        names += ["pieces_crc32", "restored"]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return sample


def sample_segmentations(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES, digest: bool = False
) -> DataFrame:
    """Up to ``samples`` (at most 15) distinct segmentations per input row, one row each: ``id``, ``sample`` (from 1),
    ``n_pieces``, ``log_probability``, ``inclusion`` (the chance to be among the samples, for weighted
    estimates) and ``pieces`` (the ids).

    With ``digest``, ``pieces_crc32`` and ``restored`` (whether decoding gives back the exact text) follow. Null and empty texts have one segmentation without pieces. Rows that repeat an id
    and text get equal samples; other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col).cast("string")).alias("seed"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    schema = f"id {kind}, sample int, n_pieces long, log_probability double, inclusion double, pieces array<int>"
    if digest:
        schema += ", pieces_crc32 long, restored boolean"
    bound_batches(docs.sparkSession)
    return rows.mapInArrow(_sampled(model_path, samples, digest), schema)


def default_model(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document: their pieces, scores and digests."""
    found = sample_segmentations(read_table(spark, tables_dir, "documents"), default_model(), digest=True)
    return found.withColumnRenamed("id", "doc_id")
