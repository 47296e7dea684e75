"""Byte-pair encoding as a stream, and decoding back to text, from a public tokenizer file.

The encoder is a transducer: it reads a word's bytes window by window and
emits a token as soon as no later byte can change it. How far such a change
can reach follows from the merge list alone (``sufficient_lookahead``), so a
word of any length needs the same small window. Words are independent of each
other, so a different word is encoded once and then looked up.
"""

from __future__ import annotations

import json
import re
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

BASE = 512  # symbols below: a byte inside a word, then the same bytes at a word's end
NEVER = np.iinfo(np.int64).max

#: Characters outside these ranges go through the tokenizer's own Unicode tables.
_UNUSUAL = re.compile("[^\x00-\u052f\u2000-\u206f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabularies of this kind."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int]], lengths: list[int]) -> int:
    """How many symbols after a token can still change it, for merges listed from first to last.

    A longer text changes earlier tokens only step by step: a merge takes the
    last unchanged symbol to the changed side, and only a later merge, whose
    right part begins with that symbol, takes the next one. The longest such
    chain bounds the reach.
    """
    reach = [0] * (BASE + len(merges))
    longest = 0
    for left, right in merges:
        spread, part = reach[right], right
        while part >= BASE:
            part = merges[part - BASE][0]
            spread = max(spread, reach[part])
        reach[left] = max(reach[left], spread + lengths[left])
        longest = max(longest, reach[left])
    return longest


class StreamEncoder:
    """Encodes texts with a BPE tokenizer that drops white space and marks word ends.

    Pieces between spaces that were seen before are remembered, up to ``MAX_KNOWN``.
    """

    MAX_KNOWN, AT_ONCE = 300_000, 10_000

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        self._read_splitting(spec)
        self._read_merges(spec["model"])
        self.known: dict[str, bytes] = {}

    def _read_splitting(self, spec: dict) -> None:
        from tokenizers import Regex, normalizers, pre_tokenizers
        steps = spec["pre_tokenizer"]["pretokenizers"]
        split = steps[0]
        kinds = [step["type"] for step in spec["normalizer"]["normalizers"]], [step["type"] for step in steps]
        if (kinds != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) or steps[1]["use_regex"]
                or steps[1]["add_prefix_space"] or (split["behavior"], split["invert"]) != ("Removed", True)
                or any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])):
            raise ValueError("not a lower-casing tokenizer of whole words")
        self.words = regex.compile(split["pattern"]["Regex"] + r"|\n").findall
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.splitter = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.specials = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in spec["added_tokens"]}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _read_merges(self, model: dict) -> None:
        end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not end or model["dropout"] or model["ignore_merges"]:
            raise ValueError("not a BPE model with word ends")
        letters = byte_letters()
        names = letters + [letter + end for letter in letters]
        numbers = {name: k for k, name in enumerate(names)}
        merges, lengths = [], [1] * BASE
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            if left not in numbers or right not in numbers or left + right in numbers:
                raise ValueError(f"merge {left} {right} doesn't build on earlier merges")
            merges.append((numbers[left], numbers[right]))
            lengths.append(lengths[numbers[left]] + lengths[numbers[right]])
            numbers[left + right] = len(names)
            names.append(left + right)
        self.ids = np.array([model["vocab"][name] for name in names], "<i4")
        self.lengths = np.array(lengths)
        self.lookahead = sufficient_lookahead(merges, lengths)
        self.window = 2 * self.lookahead + max(lengths)
        left, right = np.array(merges).reshape(-1, 2).T
        keys = left * len(names) + right
        self.order = np.r_[np.argsort(keys), -1]
        self.keys = np.r_[np.sort(keys), -1]  # sorted but for the last, which a key beyond the others meets

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in the merge list of each pair, or NEVER."""
        keys = left * len(self.ids) + right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)

    def _merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many short runs of symbols at once; ``owner`` numbers the runs from 0."""
        done = []
        ranks = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            least = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, len(symbols)]))
            open_runs = least != NEVER
            done.append((symbols[~open_runs], owner[~open_runs]))
            symbols, owner, ranks, least = (x[open_runs] for x in (symbols, owner, ranks, least))
            at = np.flatnonzero(ranks == least)
            if not len(at):
                break
            begins = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], at, 0))
            at = at[(at - begins) % 2 == 0]  # of equal symbols in a row, the first two join
            symbols[at] = BASE + ranks[at]
            ranks[at] = ranks[at + 1]  # the end of a run stays its end
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
            at -= np.arange(len(at))
            for near in (at, at[at > 0] - 1):  # pairs with a new symbol
                near = near[near + 1 < len(symbols)]
                near = near[owner[near] == owner[near + 1]]
                ranks[near] = self._ranks(symbols[near], symbols[near + 1])
        tokens, owner = (np.concatenate(x) for x in zip(*done)) if done else (symbols, owner)
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and how many each word has."""
        coded = [word.encode() for word in words]
        text = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
        text[ends - 1] += 256
        at, pending = np.r_[0, ends[:-1]], np.arange(len(words))
        emitted = []
        while len(pending):
            begin, stop = at[pending], np.minimum(at[pending] + self.window, ends[pending])
            sizes = stop - begin
            owner = np.repeat(np.arange(len(pending)), sizes)
            places = np.arange(len(owner)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
            tokens, owner = self._merge(text[places], owner)
            token_ends = np.cumsum(self.lengths[tokens])  # within all windows together
            behind = np.cumsum(sizes)[owner] - token_ends
            stable = (stop == ends[pending])[owner] | (behind >= self.lookahead)
            emitted.append((pending[owner[stable]], self.ids[tokens[stable]]))
            at[pending] += np.bincount(owner[stable], self.lengths[tokens[stable]], len(pending)).astype(np.int64)
            pending = pending[at[pending] < ends[pending]]
        owner, ids = (np.concatenate(x) for x in zip(*emitted))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _is_odd(self, text: str) -> bool:
        """Whether ``text`` has special tokens or characters beyond the common ranges."""
        return bool(_UNUSUAL.search(text) or self.special.search(text))

    def _encode_odd(self, text: str) -> bytes:
        """The ids of a piece with special tokens, or letters that only the tokenizer's own tables know."""
        ids = []
        for part in self.special.split(text):
            if part in self.specials:
                ids.append(self.specials[part])
            elif words := [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]:
                ids.append(self.encode_words(words)[0].tobytes())
        return b"".join(ids)

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces of text that no word crosses, as little-endian 32-bit numbers."""
        found: dict[str, bytes] = {}
        lines = "\n".join(pieces)
        if self._is_odd(lines):
            found = {piece: self._encode_odd(piece) for piece in pieces if self._is_odd(piece)}
            pieces = [piece for piece in pieces if piece not in found]
            lines = "\n".join(pieces)
        if not lines.isascii():
            lines = normalize("NFC", lines).replace("\u03a3", "\u03c3")  # the tokenizer knows no final sigma
        words = self.words(lines.lower() + "\n")
        ids, sizes = self.encode_words(words)
        ends, buffer = 4 * np.cumsum(sizes), ids.tobytes()
        breaks = ends[[k for k, word in enumerate(words) if word == "\n"]].tolist()
        found.update(zip(pieces, [buffer[a:b - 4] for a, b in zip([0, *breaks], breaks)]))  # without the line break's id
        return found

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > self.MAX_KNOWN:
            self.known.clear()
        new = [piece for piece in pieces if piece not in self.known]
        for low in range(0, len(new), self.AT_ONCE):
            self.known.update(self._encode_pieces(new[low:low + self.AT_ONCE]))
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        entries = self._look_up(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        entry = coded.indices.to_numpy()
        starts, lengths = (np.cumsum(sizes) - sizes)[entry], sizes[entry]
        ends = np.r_[0, np.cumsum(lengths)]
        ids = np.frombuffer(b"".join(entries), "<i4")[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        return pa.ListArray.from_arrays(pa.array(ends[split.offsets.to_numpy()].astype(np.int32)), pa.array(ids))


class StreamDecoder:
    """Turns token ids back into text: a byte-to-text state machine fed block by block.

    Tokens of a byte-level decoder may end inside a character; its first bytes
    wait in the machine's state for the next token. Bytes that form no
    character become U+FFFD. Without a decoder in the file, a text is its
    tokens' names with a space between. Ids outside the vocabulary are skipped.
    """

    BLOCK = 10_000

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        kind = (spec["decoder"] or {"type": None})["type"]
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"unknown decoder {kind}")
        self.between = b"" if kind else b" "
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.names = {i: bytes(map(byte.__getitem__, name)) if kind else name.encode()
                      for name, i in spec["model"]["vocab"].items()}
        self.names |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}

    def decode(self, ids: np.ndarray) -> str:
        machine = getincrementaldecoder("utf-8")("replace")
        text, lead = [], b""
        for low in range(0, len(ids), self.BLOCK):
            names = [name for name in map(self.names.get, ids[low:low + self.BLOCK].tolist()) if name is not None]
            if names:
                text.append(machine.decode(lead + self.between.join(names)))
                lead = self.between
        return "".join(text) + machine.decode(b"", True)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the array ``into``: the token ids of each whole text; a null or empty text has none.

    A column that is already named ``into`` is replaced.
    """
    @F.arrow_udf(ArrayType(IntegerType(), False))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = StreamEncoder(tokenizer_file)
        for batch in batches:
            yield encoder.encode(batch)

    return docs.withColumn(into, encode(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text ``into`` that each array of token ids stands for; null stands for the empty text."""
    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(tokenizer_file)
        for batch in batches:
            bounds, values = batch.offsets.to_numpy(), batch.values.to_numpy(zero_copy_only=False)
            yield pa.array([decoder.decode(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string())

    return docs.withColumn(into, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
