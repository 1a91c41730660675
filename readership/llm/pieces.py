"""SentencePiece encoding with sampled segmentations, and lossless decoding.

All ways to write a word as vocabulary pieces form a lattice.  Filtering
forward sums, for each position, the chances of all ways to get there.
Sampling backward from the end then draws each last piece in proportion to the
ways it leaves open, so a segmentation comes up exactly as often as its chance
says.  The draws depend only on the row's key and the place in the text: the
same row gets the same pieces in every run and on every cluster.

A space belongs to the front of the word after it and is written as the meta
symbol, with one more before the first word.  A character that the vocabulary
lacks is written as the pieces of its UTF-8 bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from itertools import count as count_up
from math import ldexp

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from readership.llm.shared import SPREAD, mixed

META = "▁"
#: Stands for a meta symbol in the text itself; a lone surrogate can't occur there.
_LITERAL_META = "\ud800"

#: Words whose lattices are built and sampled at once.
WORDS_AT_ONCE = 20_000
#: Ids that leave the Python worker at once, give or take a text.
IDS_AT_ONCE = 200_000
#: All words are sampled side by side this far; what is left of longer ones, one after the other.
_SIDE_BY_SIDE = 100
#: Symbols of such a long word that are looked at together.
_BLOCK = 10_000
#: The symbol for byte b, where the vocabulary lacks a character, is this plus b.
_BYTE = 0x110000
_SIEVE_BITS = 20
#: A power of two, and so an exact factor, that keeps the chances of very long words away from zero.
_LIFT = 400


def _longer(numbers: np.ndarray, symbols: np.ndarray, length: int) -> np.ndarray:
    """The numbers for runs of ``length`` symbols, from those for runs one shorter at the same starts."""
    factor = np.uint64(pow(SPREAD, length, 2**64))
    count = max(0, len(symbols) - length + 1)
    return numbers[:count] + symbols[length - 1 :].astype(np.uint64) * factor


class Vocabulary:
    """Pieces with their ids and chances, read from a SentencePiece model file.

    A BPE model scores pieces by the order of their merges, not by chance.
    The n-th merge counts as having a chance of 1/(n + 1), which is how word
    frequencies commonly fall off.  A unigram model's scores are logarithms of
    chances.  ``smoothing`` is a power for all chances: below 1 it evens them
    out and gives more varied segmentations.
    """

    def __init__(self, model_file: str, smoothing: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
        byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(byte_ids) < 256:
            raise ValueError("lossless encoding needs a vocabulary with a piece for every byte")
        plain = sorted(set(ids) - set(special) - set(byte_ids.values()))
        scores = {i: model.get_score(i) for i in plain}
        is_bpe = all(score == int(score) for score in scores.values())
        self.chances = {
            model.id_to_piece(i): (i, float((1 / (1 - score) if is_bpe else np.exp(score)) ** smoothing))
            for i, score in scores.items()
        }
        self.written = [b""] * len(ids)
        runs = []
        for piece, (i, chance) in self.chances.items():
            self.written[i] = piece.replace(META, " ").encode()
            runs.append((list(map(ord, piece)), i, chance))
        for byte, i in byte_ids.items():
            self.written[i] = bytes([byte])
            runs.append(([_BYTE + byte], i, 1.0))

        self.longest = max(map(len, self.chances))
        self.has_character = np.zeros(_BYTE, bool)
        self.has_character[[run[0] for run, i, _ in runs if len(run) == 1 and run[0] < _BYTE]] = True
        numbers = []
        for run, _, _ in runs:
            number = np.zeros(len(run), np.uint64)
            for length in range(1, len(run) + 1):
                number = _longer(number, np.array(run), length)
            numbers.append(number[0])
        order = np.argsort(numbers)
        self.number = np.array(numbers, np.uint64)[order]
        self.piece = np.array([i for _, i, _ in runs], np.int32)[order]
        self.chance = np.array([chance for _, _, chance in runs])[order]
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.number >> np.uint64(64 - _SIEVE_BITS)] = True

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The characters of all words in a row, unknown ones as their bytes, and each word's number of symbols."""
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        unknown = ~self.has_character[characters]
        if unknown.any():
            text = "".join(map(chr, characters[unknown])).replace(_LITERAL_META, META)
            sizes = np.where(unknown, 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF), 1)
            characters, word, unknown = (np.repeat(x, sizes) for x in (characters, word, unknown))
            characters[unknown] = np.frombuffer(text.encode(), np.uint8) + np.uint32(_BYTE)
        return characters, np.bincount(word, minlength=len(words))


class Lattices:
    """The lattices of many words, side by side in tables with a column for each symbol.

    Row n - 1 of ``piece`` and ``chance`` tells which piece of n symbols ends
    with that symbol and its chance, 0 if there is none.  ``ways`` sums up the
    chances of all ways to write the word up to that symbol, times 2 to the
    power of ``_LIFT`` for each of the symbol's ``lifts``.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        symbols, sizes = vocabulary.symbols(words)
        self.end = np.cumsum(sizes) - 1
        first = self.end - sizes + 1
        self.place = np.arange(len(symbols)) - np.repeat(first, sizes)
        self.piece = np.zeros((vocabulary.longest, len(symbols)), np.int32)
        self.chance = np.zeros((vocabulary.longest, len(symbols)))
        numbers = np.zeros(len(symbols), np.uint64)
        for length in range(1, vocabulary.longest + 1):
            numbers = _longer(numbers, symbols, length)
            start = np.flatnonzero(vocabulary.sieve[numbers >> np.uint64(64 - _SIEVE_BITS)])
            start = start[self.place[start + length - 1] >= length - 1]
            found = np.minimum(np.searchsorted(vocabulary.number, numbers[start]), len(vocabulary.number) - 1)
            same = vocabulary.number[found] == numbers[start]
            self.piece[length - 1, start[same] + length - 1] = vocabulary.piece[found[same]]
            self.chance[length - 1, start[same] + length - 1] = vocabulary.chance[found[same]]
        self.ways = np.zeros(len(symbols))
        self.lifts = np.zeros(len(symbols), np.int32)
        self.lifted = False
        here = first[sizes > 0]
        last = self.end[sizes > 0]
        done = 0
        while len(here) and done < _SIDE_BY_SIDE:
            if self.lifted:
                self.lifts[here] = self.lifts[here - 1]
            done += 1
            for length in range(1, min(done, vocabulary.longest) + 1):
                self.ways[here] += self._through(here, length)
            small = here[self.ways[here] < 2.0**-_LIFT]
            if len(small):
                self.lifted = True
                self.ways[small] *= 2.0**_LIFT
                self.lifts[small] += 1
            here, last = here[here < last] + 1, last[here < last]
        for start, end in zip(here.tolist(), last.tolist()):
            self._go_on(start, end)

    def _go_on(self, start: int, end: int) -> None:
        """Sum up the ways to the symbols from ``start`` to ``end`` of one long word."""
        ways, lifts = memoryview(self.ways), memoryview(self.lifts)
        for block in range(start, end + 1, _BLOCK):
            chances = self.chance[:, block : min(end + 1, block + _BLOCK)].T.tolist()
            for at, of_length in enumerate(chances, block):
                lift, total = lifts[at - 1], 0.0
                for length, chance in enumerate(of_length, 1):
                    if chance:
                        total += chance * ldexp(ways[at - length], _LIFT * (lift - lifts[at - length]))
                if total < 2.0**-_LIFT:
                    self.lifted = True
                    total, lift = total * 2.0**_LIFT, lift + 1
                ways[at], lifts[at] = total, lift

    def _through(self, at: np.ndarray, length: int) -> np.ndarray:
        """The chances of all ways to each symbol whose last piece has ``length`` symbols."""
        inside, back = self.place[at] >= length, np.maximum(at - length, 0)
        before = np.where(inside, self.ways[back], self.place[at] == length - 1)
        if self.lifted:
            before = np.ldexp(before, _LIFT * (self.lifts[at] - np.where(inside, self.lifts[back], 0)))
        return self.chance[length - 1, at] * before

    def sample(self, word: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One segmentation for each entry of ``word``: all pieces in a row, and how many each has."""
        row, at = np.arange(len(word)), self.end[word]
        steps = []
        count = np.zeros(len(word), np.int64)
        while len(row) and len(steps) < _SIDE_BY_SIDE:
            chance = 1 - (mixed(seeds[row] + np.uint64(len(steps) + 1)) >> np.uint64(11)) * 2.0**-53
            left = chance * self.ways[at]
            length = np.zeros(len(row), np.int64)
            reached = np.zeros(len(row))
            open_rows = np.arange(len(row))
            for size in range(1, len(self.chance) + 1):
                reached[open_rows] += self._through(at[open_rows], size)
                done = reached[open_rows] >= left[open_rows]
                length[open_rows[done]] = size
                open_rows = open_rows[~done]
                if not len(open_rows):
                    break
            steps.append((row, self.piece[length - 1, at]))
            count[row] += 1
            more = self.place[at] >= length
            row, at = row[more], (at - length)[more]
        rests = [self._rest(end, seeds[of], len(steps)) for of, end in zip(row.tolist(), at.tolist())]
        count[row] += np.fromiter(map(len, rests), np.int64, len(rests))
        ends = np.cumsum(count)
        pieces = np.empty(count.sum(), np.int32)
        for of, rest in zip(row.tolist(), rests):
            start = ends[of] - count[of]
            pieces[start : start + len(rest)] = rest[::-1]
        for step, (row, taken) in enumerate(steps, 1):
            pieces[ends[row] - step] = taken
        return pieces, count

    def _rest(self, at: int, seed: np.uint64, done: int) -> list[int]:
        """The pieces of one long word up to symbol ``at``, the last first; ``done`` pieces follow them."""
        ways, lifts, taken = memoryview(self.ways), memoryview(self.lifts), []
        first = at - int(self.place[at])
        while at >= first:
            block = max(first, at + 1 - _BLOCK)
            chances = self.chance[:, block : at + 1].T.tolist()
            steps = np.arange(len(chances), dtype=np.uint64) + np.uint64(done + len(taken) + 1)
            for draw in (1 - (mixed(seed + steps) >> np.uint64(11)) * 2.0**-53).tolist():
                left, reached = draw * ways[at], 0.0
                for length, chance in enumerate(chances[at - block], 1):
                    if chance:
                        back = at - length
                        before, lift = (ways[back], lifts[back]) if back >= first else (1.0, 0)
                        reached += chance * ldexp(before, _LIFT * (lifts[at] - lift))
                        if reached >= left:
                            break
                taken.append(int(self.piece[length - 1, at]))
                at -= length
                if at < block:
                    break
        return taken


def words_of(text: str) -> list[str]:
    """The text as words that each start with their space; line ends stand alone."""
    if META in text:
        text = text.replace(META, _LITERAL_META)
    marked = (META + text.replace(" ", " " + META)).replace("\n", " \n ")
    return [word for word in marked.split(" ") if word]


def encode_texts(texts: Iterable[str | None], keys: Iterable, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The pieces of each text (none for a null one); many texts are sampled together."""
    waiting: list[list[str]] = []
    waiting_keys: list = []

    def flush() -> Iterator[np.ndarray]:
        sizes = np.array([len(words) for words in waiting], np.int64)
        key = np.array([xxhash.xxh64_intdigest(str(key)) for key in waiting_keys], np.uint64)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = mixed(np.repeat(key, sizes) + place.astype(np.uint64) * np.uint64(SPREAD))
        numbered = dict(zip(dict.fromkeys(chain.from_iterable(waiting)), count_up()))
        word = np.fromiter(map(numbered.__getitem__, chain.from_iterable(waiting)), np.int64, sizes.sum())
        pieces, count = Lattices(vocabulary, list(numbered)).sample(word, seeds)
        before = np.concatenate([[0], np.cumsum(count)])
        yield from np.split(pieces, before[np.cumsum(sizes)[:-1]])
        waiting.clear()
        waiting_keys.clear()

    held = 0
    for text, key in zip(texts, keys, strict=True):
        waiting.append([] if text is None else words_of(text))
        waiting_keys.append(key)
        held += len(waiting[-1])
        if held >= WORDS_AT_ONCE:
            yield from flush()
            held = 0
    if waiting:
        yield from flush()


def _grouped(batches: Iterator[tuple[pa.Array, pa.Array]], vocabulary: Vocabulary) -> Iterator[tuple[list, list]]:
    """Texts beside their pieces (null for null), in groups of about ``IDS_AT_ONCE`` pieces."""
    for texts, keys in batches:
        group: tuple[list, list] = [], []
        held = 0
        pieces_of_each = encode_texts((text.as_py() for text in texts), (key.as_py() for key in keys), vocabulary)
        for text, pieces in zip((text.as_py() for text in texts), pieces_of_each, strict=True):
            group[0].append(text)
            group[1].append(None if text is None else pieces)
            held += len(pieces)
            if held >= IDS_AT_ONCE:
                yield group
                group, held = ([], []), 0
        if group[0]:
            yield group


def _written(ids: np.ndarray, written: list[bytes]) -> str:
    return b"".join(map(written.__getitem__, ids.tolist()))[1:].decode()


def encode(spark: SparkSession, text: Column, key: Column, model_file: str, smoothing: float = 1.0) -> Column:
    """The ids of one sampled segmentation of a text, seeded by ``key``.

    An empty text is the lone piece for its leading space; a null text has no
    pieces: null.  Rows with equal keys and texts get equal pieces.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file, smoothing))

    @F.arrow_udf("array<int>")
    def of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for _, pieces in _grouped(batches, vocabulary.value):
            yield pa.array(pieces, pa.list_(pa.int32()))

    return of(text, key.cast("string"))


def encode_and_decode(spark: SparkSession, text: Column, key: Column, model_file: str, smoothing: float = 1.0) -> Column:
    """A struct of the ``pieces`` that ``encode`` gives and ``lossless``: whether they decode to the same text.

    Both happen in one pass over the text, so a task needs one Python worker
    and one vocabulary.  A null text has null pieces and counts as lossless.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file, smoothing))

    @F.arrow_udf("pieces array<int>, lossless boolean")
    def of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        written = vocabulary.value.written
        for texts, pieces in _grouped(batches, vocabulary.value):
            same = [text is None or _written(ids, written) == text for text, ids in zip(texts, pieces)]
            yield pa.StructArray.from_arrays([pa.array(pieces, pa.list_(pa.int32())), pa.array(same)], ["pieces", "lossless"])

    return of(text, key.cast("string"))


def decode(spark: SparkSession, pieces: Column, model_file: str) -> Column:
    """The text behind the ids; null for null."""
    written = spark.sparkContext.broadcast(Vocabulary(model_file).written)

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield rows.map(lambda ids: _written(ids, written.value), na_action="ignore")

    return of(pieces)
