"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

``compile_model`` turns a model file into a transducer: the normaliser (its rules for characters, white space marks, leading
mark), an arc for each piece, and byte arcs for characters that no piece covers.  Encoding composes it with the text, which gives a
lattice of all ways to cut the text into pieces, and takes the path of least weight (the tropical semiring: weights add
up along a path, the smallest total wins).

* Unigram models: an arc weighs the negative score of its piece.
* BPE models: what counts is not a score but whether merging would have left two pieces side by side.  The state
  after an arc is its piece, and an arc is free if it may follow that piece, and otherwise impossible.  Exactly one path
  through the lattice is then free, the one that merging by rank yields.

Pieces never reach across certain places, such as the space before a word, so texts are composed in parts between
them, and each distinct part is composed once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from episodia.llm.tables import read

MARK = "▁"  # stands for a space
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
CACHED_PARTS = 500_000  # parts that are remembered,
LONGEST_CACHED = 64  # unless they are longer than this

# Units of the trie that holds a model's normaliser rules: a flag for a value, the label, and where the children start.
LEAF, LABEL = 1 << 8, 1 << 31 | 0xFF


def _normaliser_rules(charsmap: bytes) -> dict[str, str]:
    """Texts and what each becomes, from a double-array trie followed by the results, each ended by a zero byte."""
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units, results = np.frombuffer(charsmap, "<u4", size // 4, 4), charsmap[4 + size:]
    below = lambda at: at ^ ((units[at] >> 10) << ((units[at] & 1 << 9) >> 6)).astype(np.int64)
    nodes, keys, rules, labels = below(np.zeros(1, np.int64)), [b""], {}, np.arange(1, 256)
    while len(nodes):
        at = nodes[:, None] ^ labels
        inside = at < len(units)
        found = inside & (units[np.where(inside, at, 0)] & np.uint32(LABEL) == labels)
        rows, columns = np.nonzero(found)
        at = at[rows, columns]
        nodes, keys = below(at), [keys[r] + bytes([labels[c]]) for r, c in zip(rows.tolist(), columns.tolist())]
        for k in np.flatnonzero(units[at] & LEAF).tolist():
            start = int(units[nodes[k]]) & 0x7FFFFFFF
            rules[keys[k].decode()] = results[start:results.index(b"\0", start)].decode()
    return rules


# Parts composed by this Python process, for each model; tasks that follow in the same process find them.
_KNOWN: dict[str, dict[str, bytes]] = {}


class Transducer:
    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if not rules.escape_whitespaces:
            raise ValueError("only models that mark white space can be compiled")
        if kind not in (UNIGRAM, BPE) or proto.trainer_spec.treat_whitespace_as_suffix or any(
                p.type == USER for p in proto.pieces):
            raise ValueError("only plain unigram and BPE models can be compiled")
        self.rules = _normaliser_rules(rules.precompiled_charsmap)
        self.ruled = re.compile(f"[{re.escape(''.join({r[0] for r in self.rules}))}]") if self.rules else None
        self.longest_rule = max(map(len, self.rules), default=0)
        self.one_space = rules.remove_extra_whitespaces
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.bpe = kind == BPE
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.weight = [-p.score for p in proto.pieces]
        self.byte = {int(p.piece[1:-1], 16): k for k, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.surface = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
                        else proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
                        else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        self.longest = max(map(len, self.ids))
        self.uncovered = max(self.weight[k] for k in self.ids.values()) + 10  # weight of a character without a piece
        self.parts = self._parts()
        self.key = hashlib.sha1(model).hexdigest()
        if self.bpe:
            # Ranks of equal scores are equal; then the merge further left comes first.
            order = {s: k for k, s in enumerate(sorted(set(self.weight)))}
            self.rank = {p: order[self.weight[k]] for p, k in self.ids.items()}
            self.split = {p: self._last_merge(p) for p in self.ids if len(p) > 1}

    def _parts(self) -> re.Pattern:
        """Pattern of the parts that no piece reaches across."""
        pieces = [p.lstrip(MARK) for p in self.ids if len(p) > 1]
        if any(MARK in p for p in pieces):
            return re.compile(r".+", re.S)
        if all(p.isalpha() or not any(map(str.isalpha, p)) for p in pieces):
            # \w also has some signs, such as powers, that are no letters.
            signs = re.escape("".join({c for p in pieces for c in p if re.match(r"[^\W\d_]", c) and not c.isalpha()}))
            return re.compile(rf"{MARK}*[^\W\d_{signs}]+|{MARK}*(?:[^\w{MARK}]|[\d_{signs}])+|{MARK}+|.", re.S)
        return re.compile(rf"{MARK}*[^{MARK}]+|{MARK}+", re.S)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that were merged last when merging by rank builds ``piece``; None if it never does."""
        symbols = list(piece)
        while len(symbols) > 1:
            rank, k = min(((self.rank.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(symbols, symbols[1:]))))
            if rank == np.inf:
                return None
            if len(symbols) == 2:
                return symbols[0], symbols[1]
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
        return None

    def _may_follow(self, a: str, b: str) -> bool:
        """Whether merging by rank leaves ``a`` and ``b`` apart: no merge across their border comes in time."""
        rank, split, before = self.rank, self.split, np.inf
        while True:
            if rank.get(a + b, np.inf) < before:
                return False
            # Undo the later of the merges that made the two.
            left, right = (rank[a] if len(a) > 1 else -1), (rank[b] if len(b) > 1 else -1)
            if left < 0 and right < 0:
                return True
            if left > right:
                before, a = left, split[a][1]
            else:
                before, b = right + 1, split[b][0]

    def _path(self, part: str) -> list[str]:
        """Pieces (or uncovered characters) on the path of least weight."""
        ids, n = self.ids, len(part)
        best: list[str | None] = [""] + [None] * n
        total = [0.0] + [np.inf] * n
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                piece = part[start:end]
                if best[start] is None or piece not in ids:
                    continue
                if self.bpe:
                    if len(piece) > 1 and self.split[piece] is None:
                        continue
                    before = best[start]
                    if not before or before not in ids or self._may_follow(before, piece):
                        best[end] = piece
                        break
                elif total[start] + self.weight[ids[piece]] < total[end]:
                    total[end], best[end] = total[start] + self.weight[ids[piece]], piece
            if best[end] is None or part[end - 1] not in ids and not self.bpe:
                # No piece covers this character.
                cost = 0 if self.bpe else total[end - 1] + self.uncovered
                if best[end] is None or cost < total[end]:
                    best[end], total[end] = part[end - 1], cost
        path, at = [], n
        while at:
            path.append(best[at])
            at -= len(best[at])
        return path[::-1]

    def _encode_part(self, part: str) -> bytes:
        out: list[int] = []
        for piece in self._path(part):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.byte:
                out.extend(self.byte[b] for b in piece.encode())
            else:
                out.append(self.unknown)
        return np.array(out, "<i4").tobytes()

    def normalise(self, text: str) -> str:
        """``text`` by the model's rules, of which the longest that fits applies at each place."""
        if self.ruled:
            out, at = [], 0
            while found := self.ruled.search(text, at):
                start = found.start()
                fits = (text[start:start + n] for n in range(self.longest_rule, 0, -1))
                source = next((t for t in fits if t in self.rules), None)
                out += [text[at:start], text[start] if source is None else self.rules[source]]
                at = start + len(source or " ")
            text = "".join([*out, text[at:]])
        return re.sub(" +", " ", text).strip(" ") if self.one_space else text

    def encode(self, text: str) -> bytes:
        """Piece ids as little-endian 32-bit integers."""
        text = self.normalise(text)
        if not text:
            return b""
        known = _KNOWN.setdefault(self.key, {})
        parts = self.parts.findall(self.prefix + text.replace(" ", MARK))
        new = set(parts).difference(known)
        for part in new:
            known[part] = self._encode_part(part)
        ids = b"".join(map(known.__getitem__, parts))
        full = len(known) > CACHED_PARTS
        for part in new:
            if full or len(part) > LONGEST_CACHED:
                del known[part]
        if not self.byte:  # characters in a row that no piece covers are one unknown piece
            unknown = np.frombuffer(ids, "<i4") == self.unknown
            ids = np.frombuffer(ids, "<i4")[~(unknown & np.append(False, unknown[:-1]))].tobytes()
        return ids

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<i4").tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def compile_model(path: str) -> Transducer:
    with open(path, "rb") as file:
        return Transducer(file.read())


def _encode(batches: Iterator[pa.RecordBatch], model: Transducer) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            texts = [t or "" for t in some.column(1).to_pylist()]
            ids = [model.encode(t) for t in texts]
            back = [model.decode(i) == t for i, t in zip(ids, texts)]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.record_batch([some.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                                   pa.array(np.diff(ends)), pa.array(back, pa.bool_())],
                                  ["doc_id", "ids", "n_ids", "restored"])


def encode(docs: DataFrame, model: Transducer) -> DataFrame:
    """``doc_id``, piece ``ids``, ``n_ids`` and whether decoding them gives the text back (``restored``).

    A null text counts as empty and has no ids.  A text that holds the white space mark itself is not restored, as the mark
    comes back as a space, nor is one that the model's normaliser changes.  Repeated rows get equal ids.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_encode, model=model), "doc_id long, ids array<int>, n_ids long, restored boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, decoded again as a check."""
    model = compile_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode(read(spark, data_dir, "documents"), model)
