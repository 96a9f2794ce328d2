"""Sampled subword segmentations with a SentencePiece vocabulary, and decoding.

A text can be cut into pieces of the vocabulary in many ways, which form a lattice. Each piece has a probability, and a
segmentation that of its pieces. The sampler draws the first k segmentations without replacement: every segmentation gets
its log-probability plus Gumbel noise, and those with the largest sums are returned, largest first. They are found by A-star
search without listing the rest. The sum of probabilities behind each node of the lattice is known, so the largest noisy
value behind a node can be drawn first and then handed down to one of its branches; the other branches draw theirs below
it and wait in a queue.

Pieces don't go on from a word into the space after it, so lattices are built once for each different word of a batch,
taken with the spaces before it.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import re
from collections import defaultdict
from collections.abc import Generator, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import limit_batches

SPACE = "▁"
WORD = re.compile(" +[^ ]*")
#: Words of more characters are split wherever no piece could join the parts.
LONG = 40
#: A SPACE sign that is part of the text; no piece contains it.
LITERAL_SPACE_SIGN = 0x110000
#: Stands after a word's last character; no piece contains it either.
WORD_END = 0x110001
BATCH_CHARS = 700_000
#: Probability of a character that no piece covers; it is written as bytes.
UNKNOWN = 1e-6


class Vocabulary:
    """The pieces of a model and their beginnings by length.

    The model ranks its pieces; their probabilities follow Zipf's law in that rank.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        written = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for b, i in enumerate(self.byte_ids.tolist()):
            written[i] = bytes([b])
        #: What the pieces decode to, end to end, and where each one's part is.
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.sizes = np.array([len(w) for w in written])
        self.begin = np.cumsum(self.sizes) - self.sizes
        rank = {i: r for r, i in enumerate(sorted(plain, key=model.get_score, reverse=True), 2)}
        total = sum(1 / r for r in rank.values())
        self.by_length = []
        texts = [self.pieces[i].replace(SPACE, " ") for i in plain]
        #: Neighbouring characters that some piece holds together.
        self.joined = {p[k : k + 2] for p in texts for k in range(len(p) - 1)}
        begun: dict[str, int] = {}
        for length in range(max(map(len, texts)), 0, -1):
            # Beginnings of longer pieces are listed as well, with a score of 0 if they aren't pieces themselves.
            begun = {p[:length]: -1 for p in begun} | {self.pieces[i]: i for i in plain if len(self.pieces[i]) == length}
            hashes = np.zeros(len(begun), dtype=np.uint64)
            for k in range(length):
                hashes = _extend(hashes, np.array([ord(p[k]) for p in begun], dtype=np.uint64))
            order = np.argsort(hashes)
            ids = np.array(list(begun.values()), dtype=np.int64)
            scores = np.array([1 / (rank[i] * total) if i >= 0 else 0.0 for i in begun.values()])
            self.by_length.insert(0, (hashes[order], ids[order], scores[order]))
        #: For each length, where the hashes with each value of the first 16 bits begin, and the most that share one.
        self.sections = []
        for hashes, _, _ in self.by_length:
            sizes = np.bincount((hashes >> np.uint64(48)).astype(np.int64), minlength=2**16)
            self.sections.append((np.cumsum(sizes) - sizes, int(sizes.max())))

    def entries(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """The only places where ``by_length`` could list the given hashes of beginnings of that length."""
        known, (begin, most) = self.by_length[length - 1][0], self.sections[length - 1]
        at = begin.take((hashes >> np.uint64(48)).view(np.int64))
        for _ in range(most - 1):
            at += known.take(at, mode="clip") < hashes
        return at.clip(max=len(known) - 1)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded as ``ids``."""
        sizes = self.sizes.take(ids)
        places = np.repeat(self.begin.take(ids) - np.cumsum(sizes) + sizes, sizes)
        return self.written.take(places + np.arange(len(places))).tobytes().decode()[1:]


def _extend(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    x = (hashes * np.uint64(3) + chars + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@functools.lru_cache(maxsize=1)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


class Lattice:
    """The lattices of some words. A node is a place before a character; a word's end has a node as well.

    Nodes are numbered by their distance to the word's end, so the ends come first. Each piece that begins at a node is a
    way on from there. A node's ways stand together, from ``first[node]`` on, by the length of the piece. ``target`` is the
    node that a way leads to, ``chance`` the probability of taking it, ``up_to`` adds those of the node's shorter pieces, and
    ``ids`` has the piece. Where no piece covers a character, the id is that of its byte, or -1 - the character's code if it
    has several bytes.
    """

    def __init__(self, words: list[str], vocab: Vocabulary):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rank = np.empty_like(sizes)
        rank[np.argsort(-sizes, kind="stable")] = np.arange(len(words))
        # How many words have a node at each distance, and the first of those nodes.
        reaching = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        begin = np.concatenate([[0], np.cumsum(reaching)])
        self.start = begin[sizes] + rank
        self.n_ends = len(words)

        written = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        chars = np.full(begin[-1], WORD_END, dtype=np.uint64)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(written))
        chars[begin[left] + np.repeat(rank, sizes)] = written
        chars[chars == ord(SPACE)] = LITERAL_SPACE_SIGN
        chars[chars == ord(" ")] = ord(SPACE)
        following = np.arange(len(chars)) - np.repeat(np.concatenate([[0], reaching[:-1]]), reaching)

        # Every node has a way over one character, be it known or not.
        n_ways = np.ones(len(chars), dtype=np.int64)
        n_ways[: self.n_ends] = 0
        nodes = at = np.arange(self.n_ends, len(chars))
        hashes, found = np.zeros(len(nodes), dtype=np.uint64), []
        for length, (known, ids, scores) in enumerate(vocab.by_length, 1):
            hashes = _extend(hashes, chars.take(at))
            entry = vocab.entries(length, hashes)
            match = np.flatnonzero(known.take(entry) == hashes)
            nodes, hashes, entry = nodes.take(match), hashes.take(match), entry.take(match)
            at = following.take(at.take(match))
            whole = np.flatnonzero(ids.take(entry) >= 0)
            sources, entry = nodes.take(whole), entry.take(whole)
            turn = n_ways.take(sources) if length > 1 else 0
            if length > 1:
                n_ways[sources] += 1
            found.append((sources, turn, at.take(whole), ids.take(entry), scores.take(entry)))
        self.first = np.concatenate([[0], np.cumsum(n_ways)])
        single = self.first[self.n_ends : -1]
        self.target = np.empty(self.first[-1], dtype=np.int64)
        self.ids = np.empty(self.first[-1], dtype=np.int32)
        chance = np.empty(self.first[-1])
        self.target[single] = following[self.n_ends :]
        codes = chars[self.n_ends :].astype(np.int64)
        self.ids[single] = np.where(codes < 128, vocab.byte_ids.take(codes, mode="clip"), -1 - codes)
        chance[single] = UNKNOWN
        for sources, turn, targets, ids, scores in found:
            ways = self.first.take(sources) + turn
            self.target[ways], self.ids[ways], chance[ways] = targets, ids, scores

        # The total probability behind each node, from the words' ends backwards. Only ratios of nearby nodes count, so
        # before the numbers of a long word get too small, those still needed are scaled up.
        behind = np.ones(len(chars))
        longest = len(vocab.by_length)
        for distance in range(1, len(reaching)):
            a, b = begin[distance], begin[distance + 1]
            here = slice(self.first[a], self.first[b])
            ways = chance[here] * behind.take(self.target[here])
            total = np.add.reduceat(ways, self.first[a:b] - self.first[a])
            chance[here] = ways / np.repeat(total, n_ways[a:b])
            behind[a:b] = total
            if distance >= longest and total.min() < 1e-100:
                small = np.flatnonzero(total < 1e-100)
                behind[begin[distance - longest + 1 : distance + 1, None] + small] /= total[small]
        self.chance = chance.astype(np.float32)
        nodes, turn = np.flatnonzero(n_ways > 1), 1
        while len(nodes):
            ways = self.first.take(nodes) + turn
            chance[ways] += chance.take(ways - 1)
            turn += 1
            nodes = nodes[n_ways.take(nodes) > turn]
        self.up_to = chance.astype(np.float32)
        # Rounding must not leave a gap below 1, which would lead to a piece that isn't there.
        self.up_to[self.up_to > 1 - 1e-6] = 2.0


def _descend(lattice: Lattice, starts: list[np.ndarray], randoms: list[np.random.Generator]) -> list[np.ndarray]:
    """For each text, a random path from the given nodes to the ends of their words: its ways in order of the text.

    Texts are followed together, but each one has its own random numbers.
    """
    nodes = np.concatenate(starts)
    bounds = np.cumsum([0, *map(len, starts)])
    sizes, steps = np.zeros(len(nodes), dtype=np.int64), []
    words = np.flatnonzero(nodes >= lattice.n_ends)
    nodes = nodes.take(words)
    while len(words):
        drawn = np.empty(len(words))
        parts = np.searchsorted(words, bounds).tolist()
        for random, a, b in zip(randoms, parts, parts[1:], strict=False):
            if a < b:
                random.random(out=drawn[a:b])
        drawn = drawn.astype(np.float32)
        ways = lattice.first.take(nodes)
        beyond = np.flatnonzero(lattice.up_to.take(ways) <= drawn)
        while len(beyond):
            ways[beyond] += 1
            beyond = beyond[lattice.up_to.take(ways.take(beyond)) <= drawn.take(beyond)]
        steps.append((words, ways))
        sizes[words] = len(steps)
        nodes = lattice.target.take(ways)
        going = np.flatnonzero(nodes >= lattice.n_ends)
        nodes, words = nodes.take(going), words.take(going)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    path = np.empty(ends[-1], dtype=np.int64)
    for n, (words, ways) in enumerate(steps):
        path[ends.take(words) + n] = ways
    cuts = ends[bounds].tolist()
    return [path[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _noise_below(race: np.ndarray, limit: float) -> np.ndarray:
    """The largest noisy value of branches, given that it is below ``limit``.

    ``race`` is the logarithm of an exponential random number less the branch's log-probability.
    """
    return -np.logaddexp(-limit, race)


def _search(
    lattice: Lattice, words: np.ndarray, k: int, random: np.random.Generator
) -> Generator[np.ndarray, np.ndarray, list[tuple]]:
    """The search in one text. It hands out nodes and is sent a random path from them to the ends of their words."""
    found: list[tuple] = []
    # A branch: (-its largest noisy value, order of entry, ways before it, ways ruled out at its first node).
    queue: list[tuple] = [(-random.gumbel(), 0, np.zeros(0, dtype=np.int64), ())]
    entered = 1
    while queue and len(found) < k:
        value, _, path, ruled_out = heapq.heappop(queue)
        value, fresh = -value, len(path)
        nodes = lattice.start.take(words)
        if ruled_out:
            node = int(np.searchsorted(lattice.first, ruled_out[0], side="right")) - 1
            first = int(lattice.first[node])
            chances = lattice.chance[first : lattice.first[node + 1]].astype(float)
            chances[np.array(ruled_out) - first] = 0
            up_to = np.cumsum(chances)
            choice = int(np.searchsorted(up_to / up_to[-1], random.random(), side="right"))
            rest = chances.sum() - chances[choice]
            if rest > 1e-6:
                mass = np.log(lattice.chance.take(path), dtype=float).sum() + np.log(rest)
                noisy = float(_noise_below(np.log(random.exponential()) - mass, value))
                heapq.heappush(queue, (-noisy, entered, path, (*ruled_out, first + choice)))
                entered += 1
            done = np.count_nonzero(lattice.target.take(path) < lattice.n_ends)
            path, fresh = np.append(path, first + choice), fresh + 1
            nodes = nodes[done:]
            nodes[0] = lattice.target[first + choice]
        path = np.concatenate([path, (yield nodes)])
        chances = lattice.chance.take(path).astype(float)
        taken = np.log(chances)
        before = np.cumsum(taken) - taken
        found.append((path, float(taken.sum()), value))
        # At each new step, all the other pieces together are one branch.
        others = 1 - chances[fresh:]
        open_steps = np.flatnonzero(others > 1e-6)
        race = np.log(random.exponential(size=len(open_steps)) / others.take(open_steps)) - before[fresh:].take(open_steps)
        wanted = k + 1 - len(found)
        best = np.argpartition(race, wanted)[:wanted] if len(race) > wanted else np.arange(len(race))
        for at, noisy in zip((fresh + open_steps[best]).tolist(), _noise_below(race[best], value).tolist(), strict=True):
            heapq.heappush(queue, (-noisy, entered, path[:at], (int(path[at]),)))
            entered += 1
    limit = -queue[0][0] if queue else -np.inf
    return [(path, p, value, _log_inclusion(p - limit)) for path, p, value in found]


def sample_texts(lattice: Lattice, texts: list[np.ndarray], k: int, randoms: list[np.random.Generator]) -> list[list[tuple]]:
    """``sample_segmentations`` for many texts, which is faster than one by one and gives the same."""
    samples: list[list[tuple]] = [[] for _ in texts]
    searches = [_search(lattice, words, k, random) for words, random in zip(texts, randoms, strict=True)]
    sent: dict[int, np.ndarray | None] = dict.fromkeys(range(len(texts)))
    while sent:
        starts = {}
        for i, path in sent.items():
            try:
                starts[i] = searches[i].send(path)
            except StopIteration as end:
                samples[i] = end.value
        paths = _descend(lattice, list(starts.values()), [randoms[i] for i in starts]) if starts else []
        sent = dict(zip(starts, paths, strict=True))
    return samples


def sample_segmentations(lattice: Lattice, words: np.ndarray, k: int, random: np.random.Generator) -> list[tuple]:
    """Up to ``k`` different segmentations of a text, given as numbers of lattice words.

    Returns (path, log_prob, noisy value, log of the inclusion probability), by falling noisy value. The inclusion
    probability is that of a segmentation to exceed the noisy value of the first one that was left out.
    """
    return sample_texts(lattice, [words], k, [random])[0]


def piece_ids(lattice: Lattice, path: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """The ids along a path, with the bytes of characters that have no piece."""
    ids = lattice.ids.take(path)
    unknown = np.flatnonzero(ids < 0)
    if not len(unknown):
        return ids
    codes = [-1 - int(i) for i in ids[unknown]]
    written = [list((SPACE if c == LITERAL_SPACE_SIGN else chr(c)).encode()) for c in codes]
    sizes = np.ones(len(ids), dtype=np.int64)
    sizes[unknown] = [len(x) for x in written]
    out, begin = np.repeat(ids, sizes), np.cumsum(sizes) - sizes
    places = np.repeat(begin[unknown] - np.cumsum(sizes[unknown]) + sizes[unknown], sizes[unknown])
    out[places + np.arange(len(places))] = vocab.byte_ids[[b for x in written for b in x]]
    return out


def _log_inclusion(x: float) -> float:
    """log(1 - exp(-exp(x))), also where it is next to x or to 0."""
    return x if x < -30 else 0.0 if x > 5 else float(np.log(-np.expm1(-np.exp(x))))


def _words(text: str) -> list[str]:
    """The text's words, each with the spaces before it. The first one has a space more than the text."""
    return WORD.findall(f" {text}")


def _parts(word: str, joined: set[str]) -> list[str]:
    """A word split between all characters that no piece holds together, which leaves its segmentations the same."""
    cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined]
    return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]


def sampled_encodings(docs: DataFrame, model_file: str, k: int = 2) -> DataFrame:
    """``k`` different random segmentations of every text, or all if there are fewer.

    Returns doc_id, sample (from 1), ids (piece ids, little-endian 32-bit), log_prob, noisy_log_prob and log_inclusion. The
    random numbers follow from doc_id, so a text's samples are the same in every run. A null text is an empty one, which
    is a single space; rows that repeat a doc_id each get samples, and those with a null one are passed over.
    """
    limit_batches(docs.sparkSession)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(model_file)
        for batch in batches:
            groups = (batch.text.str.len().cumsum() // BATCH_CHARS).to_numpy()
            for _, rows in batch.groupby(groups):
                numbers: defaultdict[str, int] = defaultdict(itertools.count().__next__)
                coded = []
                for text in rows.text:
                    words = _words(text)
                    if max(map(len, words)) > LONG:
                        words = [p for w in words for p in (_parts(w, vocab.joined) if len(w) > LONG else [w])]
                    coded.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                lattice, out = Lattice(list(numbers), vocab), []
                randoms = [np.random.default_rng(doc_id % 2**64) for doc_id in rows.doc_id]
                for doc_id, samples in zip(rows.doc_id, sample_texts(lattice, coded, k, randoms), strict=True):
                    for n, (path, *scores) in enumerate(samples, 1):
                        out.append((doc_id, n, piece_ids(lattice, path, vocab).astype("<i4").tobytes(), *scores))
                yield pd.DataFrame(out, columns=["doc_id", "sample", "ids", "log_prob", "noisy_log_prob", "log_inclusion"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    schema = "doc_id long, sample int, ids binary, log_prob double, noisy_log_prob double, log_inclusion double"
    return texts.mapInPandas(encode, schema)


def decoded(ids: Column, model_file: str) -> Column:
    """The texts of encoded piece ids."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        vocab = vocabulary(model_file)
        return column.map(lambda ids: None if ids is None else vocab.decode(np.frombuffer(ids, "<i4")))

    return decode(ids)


def model_file(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
