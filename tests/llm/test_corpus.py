"""Corpus steps against brute force, on small rows that each test makes up."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from episodia.llm import (components, encoding, maxscore, packing, page_text, passages, quality_rules, repeats,
                          shard_table, simhash, token_files, transducer)

# The columns after source clash with names that the steps use themselves.
SCHEMA = "doc_id long, text string, source string, row string, score double, kept boolean, n_words int, id int"
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed: int, n: int = 120) -> list[str]:
    """Made-up words with the function words of running text among them."""
    draw = random.Random(seed)
    return [draw.choice(["the", "of", "and", "in", "is"]) if k % 4 == 0 else
            "".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randint(3, 8))) for k in range(n)]


def frame(spark, texts: dict[int | None, str | None]):
    return spark.createDataFrame([(k, t, None, "x", 1.5, None, 7, 3) for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts() -> dict[int | None, str | None]:
    long = " ".join(prose(9, 20_000))
    return {1: None, 2: "", 3: " \n\t", 4: "word", 5: " ".join(prose(1)), 6: " ".join(prose(1)), 7: long,
            8: "é☃ <|endoftext|> 日本 ½", None: " ".join(prose(2))}


def test_quality_rules_agree_with_brute_force(spark, odd_texts):
    line = " ".join(prose(3, 12))
    texts = odd_texts | {20: "\n".join([line, " ".join(prose(4, 60)), line, "  "]), 21: "# ".join(prose(5, 60))}
    rows = {r.doc_id: r for r in quality_rules.verdicts(frame(spark, texts)).select("row.doc_id", "*").collect()}
    for key, text in texts.items():
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        r = rows[key]
        assert (r.n_words, r.n_dup_lines, r.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert [rows[k].kept for k in (1, 2, 4, 5, 21)] == [False, False, False, True, False]
    kept = quality_rules.keep_by_rules(frame(spark, texts))
    assert kept.dtypes == frame(spark, texts).dtypes and kept.where("doc_id = 5").count() == 1


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (None, 3), (9, 8), (8, 9)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(200, 260)]} | {8: 8, 9: 8}


def test_fingerprint_by_definition():
    for text in ("", "One", "One two", "A b\tC d  e a b c"):
        words = text.lower().split()
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        bits = [sum(xxhash.xxh64_intdigest(r, 42) >> b & 1 for r in runs) * 2 > len(runs) for b in range(64)]
        assert simhash.fingerprint(text.encode()) == sum(1 << b for b, on in enumerate(bits) if on)


@pytest.mark.parametrize("bucket_rows", [4096, 5])  # the small one splits buckets
def test_near_links_connect_what_brute_force_connects(spark, bucket_rows):
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:20]:
        for _ in range(8):
            base ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(base)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(k, simhash._signed(p)) for k, p in enumerate(prints)], "node long, fingerprint long")
    found = components.components(simhash.near_links(rows, bucket_rows=bucket_rows)).collect()
    got = {k: k for k in range(len(prints))} | {r.node: r.component for r in found}
    assert [got[k] for k in range(len(prints))] == group


def test_near_copies_keep_one_document(spark, odd_texts):
    groups = {r.doc_id: r.component_id for r in simhash.near_groups(frame(spark, odd_texts)).collect()}
    assert (groups[1], groups[2], groups[3], groups[5], groups[6], groups[7]) == (1, 1, 1, 5, 5, 7)
    kept = {r.doc_id for r in simhash.drop_near_copies(frame(spark, odd_texts)).collect()}
    assert kept == {1, 4, 5, 7, 8, None}
    # Repeated rows, one id for two texts, and copies without an id.
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "e f g h"), (2, "E f g h"), (None, "i j k l"), (None, "i j k l")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["a b c d", "e f g h", "i j k l"]


def test_shared_passages_agree_with_brute_force(spark, odd_texts):
    shared, part = prose(50, 90), prose(51, 49)
    texts = odd_texts | {
        30: " ".join(prose(30) + shared + prose(31)), 31: " ".join(shared[5:] + prose(32)),
        32: "\n".join(prose(33) + shared[:60]), 33: " ".join(prose(34) + part), 34: " ".join(part + prose(35)),
        35: " ".join(2 * prose(36, 80))}  # repeats itself only
    words = {k: (t or "").split() for k, t in texts.items() if k is not None}
    holders, want = defaultdict(set), defaultdict(set)
    for k, w in words.items():
        for i in range(len(w) - 49):
            holders[tuple(w[i:i + 50])].add(k)
    for k, w in words.items():
        for i in range(len(w) - 49):
            if len(held := holders[tuple(w[i:i + 50])]) > 1:
                want[k, k != min(held)].update(range(i, i + 50))
    got = {(r.doc_id, r.later): {x for a in r.ranges for x in range(a.start, a.end)}
           for r in repeats.passages(frame(spark, texts)).collect()}
    assert got == want and {k for k, _ in got} == {5, 6, 30, 31, 32}
    cut = {r.doc_id: r.text for r in repeats.cut_repeats(frame(spark, texts)).collect()}
    assert 6 not in cut and cut[33] == texts[33] and cut[1] is None
    for k in (30, 31, 32):
        assert cut[k].split() == [w for i, w in enumerate(words[k]) if i not in want.get((k, True), ())]


def test_word_by_word_ids_equal_those_of_whole_texts(odd_texts):
    whole, texts = Tokenizer.from_file(WORD_FILE), [t or "" for t in odd_texts.values()]
    texts += ["Don't  they'll 'sad x'S ²3 4½ ÀÉ_x--y İI ΑΣ", "a\x1fb\x85c\xa0d", "é ſ ǅ",
              "ÀÉ_x--y\x0b,'s 'T  Ⱥ \f ", "x" * 5000]
    got = encoding.Encoder(WORD_FILE).encode(pa.array([None, *texts]))[1:]
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_pieces_cover_every_id_once(spark, odd_texts):
    texts = odd_texts | {k: " ".join(prose(k, 10 * (k % 50) + 1)) for k in range(100, 300)}
    whole = Tokenizer.from_file(WORD_FILE)
    rows = packing.pack(frame(spark, texts).repartition(2), WORD_FILE, size=512).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in texts.items():
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(documents[key])) == ids
    sizes = [sum(n for _, n in s) for s in sequences.values()]
    for pieces in sequences.values():
        assert all(a[0] + a[1] == b[0] for a, b in zip(sorted(pieces), sorted(pieces)[1:])) and min(pieces)[0] == 0
    assert max(sizes) == 512 and sum(n < 512 for n in sizes) <= 2


def test_packer_takes_the_level_with_the_least_sum_of_squares():
    draw, packer = random.Random(2), packing.Packer(16)
    for _ in range(400):
        length = draw.randint(1, 15)
        total = {}
        for level in [0, *(h for h in range(1, 17 - length) if packer.counts[h])]:
            after = packer.counts.copy()
            if level:
                after[level] -= 1
            if level + length < 16:
                after[level + length] += 1
            total[level] = (after ** 2).sum()
        assert total[packer.level_for(length)] == min(total.values())
        packer.add(packing.Piece(1, 0, bytes(4 * length), length))


def test_token_files_round_trip_and_read_ranges(spark, odd_texts, tmp_path):
    whole, path = Tokenizer.from_file(WORD_FILE), str(tmp_path / "tokens")
    token_files.write_tokens(frame(spark, odd_texts), path, WORD_FILE)
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(odd_texts, key=lambda k: (k is not None, k))
    start = 0
    for r in rows:
        assert r.start == start and r.n_tokens == len(r.ids)
        assert r.ids == whole.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        start += r.n_tokens
    some = token_files.read_tokens(spark, path, 4, 6).collect()
    assert {r.doc_id: r.start for r in some} == {r.doc_id: r.start for r in rows if r.doc_id in (4, 5, 6)}


def test_page_text(spark):
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">We use <b>cookies</b><div>Accept</div></div><div><div class=main-text><h1>A &amp; B</h1>
        <p>First <i>para</i>graph that is long enough to count,<br>with a break<p>Second&nbsp;one</div>
        <div id="comments"><p>Nice!</p></div></div><footer>&copy;</footer>"""
    assert page_text.main_text(page) == (
        "A & B\n\nFirst paragraph that is long enough to count, with a break\n\nSecond one")
    assert page_text.main_text("<article><p>One.<form>Name</form><section><p>Two.</section></article><div>junk</div>") == (
        "One.\n\nTwo.")
    odd = [(1, None), (2, ""), (3, "<"), (4, "<div class='x"), (5, "<!-- " + "x" * 100_000), (6, "<p>" * 3000 + "deep")]
    rows = spark.createDataFrame(odd, "page_id long, html string").withColumn("url", F.lit(None))
    got = {r.page_id: r.text for r in page_text.extract(rows).collect()}
    assert [got[k] for k in (1, 2, 4, 5, 6)] == ["", "", "", "", "deep"]


def test_page_text_keeps_labelled_wrappers_of_the_article():
    one, two = " ".join(prose(60)), " ".join(prose(61))
    article, rest = f"<div><p>{one}</p><p>{two}</p></div>", "<div class=sidebar><p>About us</p></div>"
    comments = "<div id=comments>" + f"<div class=comment><p>{' '.join(prose(62, 60))}</p></div>" * 9 + "</div>"
    for page in (
            f'<body><div class="with-sidebar">{article}{rest}</div><p>Imprint</p></body>',
            f"<body><form action=/>{article}{rest}</form></body>",
            f'<body><form id=page><div class="has-menu">{article}</div>{comments}</form></body>',
            f'<article><div class="share-box">{article}</div>{rest}</article>',
            f'<body><div class="text-widget"><p>{one}</p></div><div class="text-widget"><p>{two}</p></div>{rest}</body>',
            f"<body>{article}{comments}<form>Name <input></form></body>"):
        assert page_text.main_text(page) == f"{one}\n\n{two}"


def test_page_text_leaves_long_extras_out():
    # Made-up pages: a short article beside more text that is not part of it.
    short, long = "A short article.", "".join(f"<p>{' '.join(prose(k))}</p>" for k in range(65, 70))
    comments = f"<section id=comments><article class='comment x'>{long}</article></section>"
    for page in (
            f"<body><article><p>{short}</p></article><div class=comments>{long}</div></body>",
            f"<body><div><p>{short}</p></div><div class=ad>{long}</div></body>",
            f"<body><div class='post'><p>{short}</p></div><div class='widget sidebar'>{long}</div></body>",
            f"<body><article class='post tag-social'><p>{short}</p>{comments}</article></body>",
            f"<body><nav>Menu <article><p>{short}</p></article>{comments}</body>",
            f"<body><div class='page-menu'><h1>{short}</h1></div>{comments}</body>"):
        assert page_text.main_text(page) == short
    named = f"<article><p>{short}</p><p class=related>One.</p><h2 id=search-results>Two</h2><p class=ad>Buy!</p></article>"
    assert page_text.main_text(named) == f"{short}\n\nOne.\n\nTwo"
    assert page_text.main_text("<div class=ad>" * 2000 + short) == short


def test_page_text_takes_articles_by_density():
    one, two = " ".join(prose(63)), " ".join(prose(64))
    for page in (
            f"<body><article><p>{one}</p></article><article><p>{two}</p></article><div>Imprint</div></body>",
            f"<body><div><p>{one}</p><p>{two}</p></div><article><a href=/>More</a></article></body>"):
        assert page_text.main_text(page) == f"{one}\n\n{two}"
    assert page_text.main_text(f"<body><div class=ad>{one}</div><article><h1>A</h1><p>Short.</article>") == "A\n\nShort."


def test_passage_attention_learns_from_document_labels(spark, odd_texts):
    # Made-up labels: 0 where one passage in the middle is shouted.
    texts, labels = dict(odd_texts), []
    for k in range(100, 400):
        bad = k % 3 == 0
        texts[k] = " ".join(prose(k, 150) + [w.upper() if bad else w for w in prose(k + 1, 100)] + prose(k + 2, 150))
        labels.append((k, int(not bad)))
    docs, table = frame(spark, texts), spark.createDataFrame([*labels, (5, None), (999, 1)], "doc_id long, quality int")
    model = passages.train(docs, table)
    got = {r.doc_id: r.score for r in passages.score(docs, model).select("row.doc_id", "score").collect()}
    held = [(got[k] >= 0.3) == bool(y) for k, y in labels if zlib.crc32(str(k).encode()) % 5 == 0]
    assert np.mean(held) > 0.95 and all(0 <= s <= 1 for s in got.values()) and len(got) == len(texts)
    assert passages.train(docs, table.limit(0)).score([passages.describe(b"x")])[0] == 0.5


def test_long_texts_are_scored_in_passages_of_the_same_size():
    words = prose(70, 30_000)
    words[20_000:20_100] = ["!!!!"] * 100
    bag = passages.describe(" ".join(words).encode())
    assert len(bag) == 300 and not np.any(bag[:, -1] > np.log1p(100) / 5 + 1e-6) and np.flatnonzero(bag[:, passages._KIND[ord("!")]] == 1).tolist() == [200]
    model, bags = passages.AttentionModel(), [bag[:k] for k in range(1, 301)]
    assert np.allclose(model.score(bags), [model.forward([b])["score"][0] for b in bags])


def test_search_agrees_with_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = {k: draw.normal(size=8).tolist() for k in range(400)}
    vectors |= {k: vectors[3] for k in range(400, 420)} | {500: None, 501: [1.0, None], 502: [float("nan")] * 8, 503: [0.5]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {k: [int(np.floor(256 * x)) for x in v] for k, v in vectors.items() if k < 500 or k == 503}
    got = maxscore.search(rows, F.col("vec_id") % 50 == 0, k=5, shard_rows=100, query_rows=4).collect()
    want = set()
    for q in [k for k in whole if k % 50 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(scores[:5])}
    assert {tuple(r) for r in got} == want
    assert maxscore.search(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_shards_are_even_and_stable(spark, odd_texts):
    names = [f"s{k}" for k in range(10)]
    table = shard_table.fill_table(names, 1009)
    assert set(Counter(table).values()) == {100, 101}
    assert table == [9 - s for s in shard_table.fill_table(names[::-1], 1009)]
    fewer = shard_table.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer)) < 0.2 * 1009
    docs = frame(spark, odd_texts)
    placed = shard_table.place(docs.union(docs), "doc_id", names, 1009)
    assert placed.count() == 2 * len(odd_texts)
    assert placed.groupBy("row.doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_shards_hold_whole_documents(spark, odd_texts, tmp_path):
    docs = frame(spark, odd_texts | {k: " ".join(prose(k)) for k in range(100, 200)})
    docs, names = docs.union(docs), [f"{k:03d}" for k in range(7)]
    shard_table.write_shards(docs, str(tmp_path / "shards"), "doc_id", names, 1009)
    got = shard_table.read_shards(spark, str(tmp_path / "shards"), docs.schema, "doc_id", 1009)
    want = shard_table.place(docs, "doc_id", names, 1009).select("row", "slot", "shard")
    assert Counter(map(repr, got.collect())) == Counter(map(repr, want.collect()))
    named = docs.select("doc_id", F.lit("mine").alias("shard"))
    shard_table.write_shards(named, str(tmp_path / "named"), "doc_id", names, 1009)
    got = shard_table.read_shards(spark, str(tmp_path / "named"), named.schema, "doc_id", 1009)
    assert {r.row.shard for r in got.collect()} == {"mine"} and set(names).issuperset(r.shard for r in got.collect())
    docs.withColumn("n_chars", F.length("text")).write.parquet(str(tmp_path / "documents.parquet"))
    sums = Counter((r.doc_id, r.text_crc32) for r in shard_table.document_shards(spark, str(tmp_path)).collect())
    assert sums == Counter((r.doc_id, None if r.text is None else zlib.crc32(r.text.encode())) for r in docs.collect())


def test_pieces_equal_the_librarys(spark, odd_texts):
    library, model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE), transducer.compile_model(PIECE_FILE)
    draw, pieces = random.Random(1), list(model.ids)
    texts = [t or "" for t in odd_texts.values()] + ["  a   b\n\tc ", "aaaaaaaaaaa", "x" + " " * 50, "1,234.5 don't (é²."]
    texts += ["".join(draw.choice(pieces).replace("▁", " ") for _ in range(40)) for _ in range(200)]
    for text in texts:
        ids = model.encode(text)
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text) and model.decode(ids) == text
    got = transducer.encode(frame(spark, odd_texts), model).collect()
    assert all(r.restored and r.n_ids == len(r.ids) for r in got) and len(got) == len(odd_texts)


def test_unigram_model_takes_the_best_path():
    proto = sentencepiece_model_pb2.ModelProto()  # a made-up vocabulary
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3, 1), ("a", -4, 1), ("b", -4, 1),
                               ("ab", -5, 1), ("▁a", -5, 1), ("bab", -9.5, 1), ("abab", -9, 1), ("▁ab", -7.5, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.escape_whitespaces = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    data = proto.SerializeToString()
    library, model = sentencepiece.SentencePieceProcessor(model_proto=data), transducer.Transducer(data)
    for text in ("ab", "abab ba", "b  bab", "aabbabab", "aba"):
        assert np.frombuffer(model.encode(text), "<i4").tolist() == library.encode(text)
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    for one_space in (True, False):
        proto.normalizer_spec.remove_extra_whitespaces = one_space
        data = proto.SerializeToString()
        library, model = sentencepiece.SentencePieceProcessor(model_proto=data), transducer.Transducer(data)
        for text in ("", "  ", " ＡB\u3000\tab  ", "ａｂ①㎏ ÅA\u030a bﬁ", "x\u200b\x07\n\nAb", "\u00a0a\u0308\u0323b", "가각 ㌔ ab"):
            assert np.frombuffer(model.encode(text), "<i4").tolist() == library.encode(text)
            assert model.normalise(text).replace(" ", "▁") == library.normalize(text).removeprefix("▁" * bool(model.normalise(text)))
