"""Token ids of texts from a public tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tessera.llm.bpe import byte_letters

#: A space between other white space: there it doesn't begin a piece of its own.
_INSIDE_RUN = r"[\s\v\x{85}\pZ] [\s\v\x{85}\pZ]"
#: Words of common letters or digits, perhaps with marks behind them, and single line breaks between: plain to split.
_WORD = "(?:[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԧ]+|[0-9]+)[.,;:!?]*"
_WORDS = re.compile(f"{_WORD}(?:\n{_WORD})*")
_BEFORE_MARKS = re.compile("(?<![.,;:!?])(?=[.,;:!?])")
#: What stands for the bytes beyond ASCII in vocabularies of this kind, where it isn't the Latin-1 character.
_LETTERS = [(chr(b), letter) for b, letter in enumerate(byte_letters()) if b > 127 and ord(letter) != b]


def _spelled(pieces: list[str]) -> str:
    """Pieces of words with a space in front of each, in a byte-level vocabulary's letters; spaces stand where to split."""
    text = " ".join(pieces)
    if not text.isascii():
        text = text.encode().decode("latin-1")
        for byte, letter in _LETTERS:
            text = text.replace(byte, letter)
    return _BEFORE_MARKS.sub(" ", "\u0120" + text.replace(" ", " \u0120").replace("\n", " \u010a "))


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each different piece only once.

    Such a tokenizer never joins a space to what stands before it, unless white
    space surrounds it. So the ids of a text are those of its pieces between
    spaces, which repeat a lot and are remembered from batch to batch.
    """

    #: Pieces seen once stay for a while; those seen again stay for good, as long as there is room.
    MAX_NEW, MAX_KNOWN = 200_000, 200_000
    SLICE = 500

    def __init__(self, tokenizer_file: str, plain_specials: bool = False):
        from tokenizers import Tokenizer, pre_tokenizers
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; each thread would hold memory of its own
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain_specials
        self.word_tokenizer = None
        among_words = [t for t in self.tokenizer.get_added_tokens_decoder().values() if re.fullmatch(r"[\w\s.,;:!?]*", t.content)]
        if (self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
                and not among_words):
            # The same model for words that are split and spelled in its letters already: that takes half the time.
            self.word_tokenizer = Tokenizer(self.tokenizer.model)
            self.word_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)  # ids of tokens that begin with a space
        self.begins[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}
        self.new: dict[str, bytes] = {}

    def _encode_each(self, texts: list[str], tokenizer=None) -> list[np.ndarray]:
        tokenizer = tokenizer or self.tokenizer
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, pieces: list[str], join, tokenizer=None) -> dict[str, bytes]:
        """The ids of pieces with a space in front, many to a text; without those whose ids can't be told apart."""
        found: dict[str, bytes] = {}
        parts = [pieces[low:low + 256] for low in range(0, len(pieces), 256)]
        for part, ids in zip(parts, self._encode_each([join(part) for part in parts], tokenizer)):
            starts = np.flatnonzero(self.begins[ids])
            if len(starts) == len(part):
                buffer, cuts = ids.tobytes(), (4 * starts).tolist() + [4 * len(ids)]
                found.update(zip(part, [buffer[a:b] for a, b in zip(cuts, cuts[1:])]))
        return found

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece with a space in front, many to a call of the tokenizer."""
        found: dict[str, bytes] = {}
        if self.word_tokenizer:
            found = self._encode_joined(list(filter(_WORDS.fullmatch, pieces)), _spelled, self.word_tokenizer)
            pieces = [p for p in pieces if p not in found]
        plain = [p for p in pieces if p and not p[0].isspace() and not p[-1].isspace()]
        found.update(self._encode_joined(plain, lambda part: " " + " ".join(part)))
        rest = [p for p in pieces if p not in found]
        found.update(zip(rest, [ids.tobytes() for ids in self._encode_each([" " + p for p in rest])]))
        return found

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > self.MAX_KNOWN:
            self.known.clear()
        ids = list(map(self.known.get, pieces))
        missing = [k for k, found in enumerate(ids) if found is None]
        fresh = []
        for k in missing:
            ids[k] = self.new.pop(pieces[k], None)
            if ids[k] is None:
                fresh.append(k)
            else:
                self.known[pieces[k]] = ids[k]
        if len(self.new) > self.MAX_NEW:
            self.new.clear()
        found = self._encode_pieces([pieces[k] for k in fresh])
        for k in fresh:
            ids[k] = found[pieces[k]]
        self.new.update(found)
        return ids

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts in a row, and how many each text has."""
        whole = pc.match_substring_regex(texts, _INSIDE_RUN)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        firsts = pc.if_else(whole, texts, pc.list_element(split, 0)).to_pylist()
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        entry = coded.indices.to_numpy().astype(np.int64)
        entry[bounds[:-1]] = len(pieces) + np.arange(len(texts))  # no space before the first piece
        entries = self._lookup(pieces) + [ids.tobytes() for ids in self._encode_each(firsts)]
        table = np.frombuffer(b"".join(entries), "<u4")
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        starts, lengths = (np.cumsum(sizes) - sizes)[entry], sizes[entry]
        ends = np.cumsum(lengths)
        ids = table[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]
        return ids, np.diff(np.r_[0, ends][bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids begin and the last one's end."""
        slices = [self._encode_slice(texts.slice(low, self.SLICE)) for low in range(0, len(texts), self.SLICE)]
        ids, sizes = zip(*slices) if slices else ([np.zeros(0, np.uint32)], [np.zeros(0, np.int64)])
        return np.concatenate(ids), np.r_[0, np.cumsum(np.concatenate(sizes))]


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, plain_specials: bool = False,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids): the ids of each whole text and then ``end_id``, as little-endian unsigned 32-bit numbers.

    Null text has only the end id. ``plain_specials`` encodes the strings of
    special tokens like any other text.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def encode(batches):
        encoder = TextEncoder(tokenizer_file, plain_specials)  # gone when the task ends, with all that it remembers
        for batch in batches:
            for low in range(0, len(batch), encoder.SLICE):  # small batches bound the memory
                part = batch.slice(low, encoder.SLICE)
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], np.uint32(end_id))
                offsets = (4 * (bounds + np.arange(len(bounds)))).astype(np.int32)
                column = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), column], ["doc_id", "ids"])

    return source.mapInArrow(encode, StructType([source.schema["doc_id"], StructField("ids", BinaryType())]))
