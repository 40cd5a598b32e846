"""The functions over whole tables, and the pipeline, on a small folder that the tests make up."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from test_corpus import PIECE_FILE, WORD_FILE, prose
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from episodia.llm import (maxscore, packing, page_text, passages, quality_rules, repeats, resampling, shard_table, simhash,
                          token_files, transducer, url_filter)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, shard string, row int",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
}
QUERIES = [repeats.shared_passages, simhash.document_groups, token_files.document_tokens, page_text.page_texts,
           passages.document_scores, packing.packed_documents, maxscore.nearest_vectors, shard_table.document_shards,
           transducer.document_pieces, quality_rules.document_verdicts, url_filter.page_verdicts, resampling.document_draws]


def write(spark, folder: str, **tables) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: prose, copies, a passage in two of them, junk, and texts without words."""
    passage = prose(900, 80)
    some = {k: " ".join(prose(k, 150)) for k in range(60)}
    some |= {60: some[3], 61: some[3].upper(), 62: None, 63: "", 64: "### $$$ " * 40, 65: " ".join(prose(65) + passage),
             66: " ".join(prose(66) + passage + prose(67))}
    return some


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    docs = [(k, t, "en", None, len(t or ""), "x", k) for k, t in texts.items()]
    labels = [(k, int(k != 64), 0) for k in texts]
    return write(spark, str(tmp_path_factory.mktemp("corpus")), documents=docs, labels=labels)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, query):
    assert query(spark, write(spark, str(tmp_path))).count() == 0


def test_fingerprints_and_groups(spark, folder, texts):
    rows = {r.doc_id: r for r in simhash.document_groups(spark, folder).collect()}
    for k, text in texts.items():
        words = (text or "").lower().split()
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        assert int(rows[k].fingerprint, 16) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(runs))
        assert len(rows[k].fingerprint) == 16
    assert [rows[k].component_id for k in (3, 60, 61, 62, 63, 5)] == [3, 3, 3, 62, 62, 5]


def test_checksums_of_token_ids(spark, folder, texts):
    whole, start, want, ids = Tokenizer.from_file(WORD_FILE), 0, set(), {}
    for k in sorted(texts):
        ids[k] = np.array(whole.encode(texts[k] or "", add_special_tokens=False).ids + [2], "<u4")
        want.add((k, start, len(ids[k]), zlib.crc32(ids[k].tobytes())))
        start += len(ids[k])
    assert {tuple(r)[:4] for r in token_files.document_tokens(spark, folder).collect()} == want
    pieces = defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
    for k, parts in pieces.items():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) == len(ids[k])
    library = SentencePieceProcessor(model_file=PIECE_FILE)
    got = {r.doc_id: list(r.ids) for r in transducer.document_pieces(spark, folder).select("doc_id", "ids").collect()}
    assert got == {k: library.encode(t or "") for k, t in texts.items()}


def test_scores_and_verdicts(spark, folder, texts):
    rows = passages.document_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    rows = {r.doc_id: r for r in quality_rules.document_verdicts(spark, folder).collect()}
    for k, text in texts.items():
        words = (text or "").split()
        assert (rows[k].n_words, rows[k].word_chars) == (len(words), sum(map(len, words)))
        assert rows[k].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert not (rows[k].kept and rows[k].base_failed)


def test_pipeline_keeps_clean_documents_once(spark, texts, tmp_path):
    docs = [(k, t, "en", None, len(t or ""), "x", k) for k, t in texts.items()]
    docs += [docs[7], docs[7], (None, texts[8], "en", None, 0, "x", 1)]  # repeated rows, and a copy without an id
    data_dir = write(spark, str(tmp_path), documents=docs, labels=[(k, int(k != 64), 0) for k in texts])
    rows = corpus_pipeline.run(spark, data_dir).collect()
    held = Counter()
    for r in rows:
        held[r.doc_id] += r.length
    whole = Tokenizer.from_file(WORD_FILE)
    n = {k: len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in texts.items()}
    assert set(held) == {*range(60), 65, 66}
    assert all(held[k] == n[k] for k in [*range(60), 65]) and held[66] < n[66]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        given = spark.read.parquet(f"{data_dir}/documents.parquet")
        assert stage(spark, given, data_dir).dtypes == given.dtypes
