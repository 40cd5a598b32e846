"""Token ids of whole texts from a ``tokenizers`` file, with each frequent word encoded once.

Encoding a text word by word gives the same ids as encoding it whole if the tokenizer cuts texts into words first
and never looks across their borders.  ``Encoder`` does so for the arrangement of steps in ``WORDWISE`` and for
texts in which Arrow's lower-casing and character classes agree with the tokenizer's.  All else goes through
the tokenizer whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

# The steps before the vocabulary is used: white space dropped, lower case, words cut by a pattern.
WORDWISE = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {
            "Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
WORD = WORDWISE["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
# ASCII and Latin letters, without fractions and powers.
PLAIN = re.compile(r"[\t-\r -~¡-±´-¸º»¿-ɏ]*")
BORDER = "\x01"  # put between words that are encoded together
# The border, and characters on which Arrow and the tokenizer disagree about white space or lower case.
ODD = [BORDER, "\x1c", "\x1d", "\x1e", "\x1f", "İ"]
PORTION_ROWS, PORTION_BYTES = 2_000, 16 << 20
CACHED = 800_000  # words that are remembered,
LONGEST_CACHED = 64  # unless they are longer than this


class Encoder:
    """Texts are split into words column by column, and the ids of words are remembered."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        steps = json.loads(self.whole.to_str())
        border = self.whole.encode(BORDER, add_special_tokens=False).ids
        self.border = border[0] if border else -1
        self.wordwise = len(border) == 1 and all(steps[k] == v for k, v in WORDWISE.items())
        self.apart = ODD + [t["content"] for t in steps["added_tokens"]]
        self.words = Tokenizer.from_file(path)
        self.words.normalizer = normalizers.Sequence([])  # words come normalised
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> list[memoryview | bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        given = [t or "" for t in texts.to_pylist()]
        apart = {k: self._encode_whole(t) for k, t in enumerate(given) if not self._is_plain(t)}
        words_in = pa.array(["" if k in apart else t for k, t in enumerate(given)], pa.large_string())
        data, ends = self._encode_column(words_in)
        return [apart.get(k, data[a:b]) for k, (a, b) in enumerate(zip(ends, ends[1:]))]

    def _encode_column(self, texts: pa.LargeStringArray) -> tuple[memoryview, list[int]]:
        """Ids of all texts in a row, and the bytes before each."""
        # Each different string between white space is cut into words once, and each different word is looked up once.
        lists = pc.ascii_split_whitespace(texts)
        strings = lists.values.dictionary_encode()
        cut = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(strings.dictionary), WORD, r"\0 "))
        words = cut.values.dictionary_encode()
        ids = pa.array(self._encode_words(words.dictionary.to_pylist()), pa.large_binary())
        by_string = _joined(ids.take(words.indices), cut.offsets)
        by_text = _joined(by_string.take(strings.indices), lists.offsets)
        _, ends, data = by_text.buffers()
        return memoryview(data or b""), np.frombuffer(ends, np.int64)[:len(texts) + 1].tolist()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w and w not in self.known]
        ids = dict(zip(new, self._encode_new(new)))
        found = [self.known.get(w) or ids.get(w, b"") for w in words]
        if len(self.known) < CACHED:
            self.known.update((w, i) for w, i in ids.items() if len(w) <= LONGEST_CACHED)
        return found

    def _is_plain(self, text: str) -> bool:
        return self.wordwise and bool(text.isascii() or PLAIN.fullmatch(text)) and not any(t in text for t in self.apart)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_new(self, words: list[str]) -> list[bytes]:
        joined = self.words.encode_batch_fast([f" {BORDER} ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        borders = 4 * np.flatnonzero(ids == self.border)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(borders + 4).tolist()], [*borders.tolist(), len(data)])]


def portions(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces whose texts in ``column`` are encoded at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        fit = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PORTION_BYTES, "right")) - at
        some = batch.slice(at, min(max(fit, 1), PORTION_ROWS))
        yield some
        at += some.num_rows


def _joined(values: pa.LargeBinaryArray, offsets: pa.Array) -> pa.LargeBinaryArray:
    """One value for each list that ``offsets`` marks, its values in a row."""
    _, ends, data = values.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(values) + 1][offsets.to_numpy()]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process, with the words that it has met in earlier tasks."""
    return Encoder(path)
