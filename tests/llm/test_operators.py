"""Every operator against a brute-force version, on small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rateflow.llm import byte_pairs, languages, packing, personal_data, token_files
from rateflow.llm import exact_duplicates as exact_index
from rateflow.llm.exact_duplicates import exact_duplicates
from rateflow.llm.near_duplicates import near_duplicates
from rateflow.llm.quality_rules import quality_rules
from rateflow.llm.repeated_bytes import in_shares, without_repeated_bytes
from rateflow.llm.repeated_passages import without_repeated_passages
from rateflow.session import scratch_path

# Columns that clash with names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, key long, size int, anchor long, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented texts: prose that shares passages, copies, and odd cases."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abdeiklmnorstuäé") for _ in range(draw.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passage = prose(60)
    texts = [prose(draw.randint(1, 120)) for _ in range(25)]
    texts += [f"{prose(20)} {passage}\n{prose(15)}" for _ in range(4)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", None, None, "", " \t\n ", "word", "ab" * 300, "x " * 200]
    return texts + ["Straße #1 | ÀÉ", "a\x0bb\x0cc d", "one\n\none\ntwo", prose(6000) + " " + passage, "  doubled   spaces \n\n here "]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, f"h{i % 2}" if i % 5 else None, None, i, 1, 2, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = {r.doc_id: r for r in df.collect()}
    assert set(rows) == {3 * i for i in range(len(TEXTS))}
    return rows


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[lower(text)].append(3 * i)
    rows = by_id(exact_duplicates(docs, capacity=4))
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert (rows[i].keep_id, rows[i].group_size, rows[i].text_sha256) == (max(ids), len(ids), digest)
            assert rows[i].kept == (i == max(ids))
    assert len({r.bucket for r in rows.values()}) > 1
    assert exact_duplicates(empty).count() == 0


def test_copies_are_found_by_their_bytes_on_pages_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(exact_index, "text_key", lambda text: F.length(text).cast("long"))  # makes texts collide
    texts = ["same"] * 300 + ["Same"] * 20 + ["else", "four", "four", "fives"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pages = exact_index.build_index(docs, capacity=20).groupBy("bucket", "page").agg(F.sum(F.size("doc_ids")).alias("n"))
    held = [r.n for r in pages.collect()]
    assert sum(held) == len(texts) and max(held) < 60
    rows = {r.doc_id: r for r in exact_duplicates(docs, capacity=20).collect()}
    found = Counter((r.keep_id, r.group_size) for r in rows.values())
    assert found == {(319, 320): 320, (320, 1): 1, (322, 2): 2, (323, 1): 1}
    assert {rows[i].chain for i in (0, 320, 321)} == {0, 1, 2} and rows[323].chain == 0


def test_quality_measures(docs, empty):
    rows = by_id(quality_rules(docs))
    for i, text in enumerate(TEXTS):
        text, row = text or "", rows[3 * i]
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(triples)
        repeated = {k + d for k, t in enumerate(triples) if counts[t] > 1 for d in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules(empty).where("kept").count() == 0


def test_documents_made_of_a_hosts_recurring_lines_are_rejected(spark):
    line = " ".join(f"menu{k}" for k in range(60))
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60))
    rows = [(i, f"{line}\n{own(i)[:40]}" if i < 30 else own(i), "h") for i in range(60)]
    rows += [(100 + i, own(99), "h") for i in range(40)]  # copies count as one document
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(30, 60), *range(100, 140)}


def test_recurring_lines_of_a_host_are_taken_out_of_kept_texts(spark):
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60))
    texts = [f" Home | Menu\n{own(i)}\n\nhome | menu \nHOME | MENU\n{own(-i)}\nAll rights reserved" for i in range(1, 41)]
    rows = [(i, text, "h", len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[0], "other", len(texts[0])), (101, own(0), "h", len(own(0)))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    passed = {r.doc_id: r for r in corpus_pipeline.pass_quality_rules(spark, table, "").collect()}
    want = {i: f"{own(i + 1)}\n\n{own(-i - 1)}" for i in range(40)} | {100: texts[0], 101: own(0)}
    assert {i: (r.text, r.n_chars) for i, r in passed.items()} == {i: (t, len(t)) for i, t in want.items()}


def test_near_duplicates(docs, empty):
    prints = {}
    for i, text in enumerate(TEXTS):
        words = lower(text).encode().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[3 * i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    rows = by_id(near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert near_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty):
    words = {3 * i: (t or "").encode().split() for i, t in enumerate(TEXTS)}
    counts = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    rows = by_id(without_repeated_passages(docs))
    for i, w in words.items():
        gone = {k + d for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for d in range(35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(w), len(gone), kept)
    assert without_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("many", [1000, 2])
def test_repeated_bytes(docs, empty, many):
    seen, rows = set(), by_id(without_repeated_bytes(docs, many=many))
    for i, text in enumerate(TEXTS):
        text, gone = (text or "").encode(), set()
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone |= set(range(k, k + 100))
            seen.add(text[k : k + 100])
        row = rows[3 * i]
        assert (row.n_bytes, row.n_removed) == (len(text), len(gone))
        assert bytes(row.kept_bytes) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert row.n_spans == sum(k - 1 not in gone for k in gone)
    assert without_repeated_bytes(empty).count() == 0


def test_stretches_of_a_frequent_anchor_are_sorted_in_bounded_shares():
    rows = [(1, False, b"a", 1, 0), (1, False, b"b", 2, 0)] + [(7, True, b"c", i, 0) for i in range(95)] + [(8, True, b"d", 3, 0)]
    shares = list(in_shares(rows, 10))
    assert [(frequent, len(share)) for frequent, share in shares] == [(False, 2)] + [(True, 10)] * 9 + [(True, 5), (True, 1)]
    assert [row for _, share in shares for row in share] == [row[2:] for row in rows]


def library_ids() -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encode = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
    return {3 * i: encode(t) for i, t in enumerate(TEXTS)}


def test_token_files_round_trip(spark, docs, empty):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path, start = scratch_path(spark, "tokens"), 0
    token_files.write_token_files(docs, path, tokenizer)
    rows = by_id(token_files.read_token_files(spark, path))
    for i, ids in sorted(library_ids().items()):
        assert (rows[i].start, bytes(rows[i].ids)) == (start, ids.tobytes())
        start += len(ids)
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(empty, path, tokenizer)
    assert token_files.read_token_files(spark, path).count() == 0


def test_any_range_of_compressed_ids():
    draw = np.random.default_rng(0)
    for n in (0, 1, 2, 60, 30_000):
        ids = (draw.zipf(1.5, n) % 300).astype(np.uint32)
        packed = token_files.compress(ids)
        vocabulary, rules, lengths, symbols = packed
        assert (token_files.expand(symbols, vocabulary, rules) == ids).all()
        for a, b in np.sort(draw.integers(0, n + 1, (20, 2)), axis=1):
            assert (token_files.ids_between(a, b, *packed) == ids[a:b]).all()


def test_no_pair_stays_frequent():
    draw = np.random.default_rng(1)
    passage = draw.integers(1, 5000, 700)
    ids = np.concatenate([part for _ in range(100) for part in (passage, draw.integers(0, 40, 300))]).astype(np.uint32)
    vocabulary, rules, lengths, symbols = token_files.compress(ids)
    final = {token_files.END_ID}
    for i, (_, right) in enumerate(rules.tolist(), vocabulary):
        final |= {i} if right in final else set()
    left = Counter(pair for pair in zip(symbols.tolist(), symbols[1:].tolist()) if pair[0] not in final)
    assert max(left.values()) < token_files.MIN_PAIR_COUNT
    assert lengths.max() > 500  # the passage has become few symbols


def test_packing(docs, empty):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces, ids = packing.pack_documents(docs, tokenizer).collect(), library_ids()
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    sequences, of_document = defaultdict(list), defaultdict(list)
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[p.doc_id]))
        sequences[p.sequence_id].append((p.offset, p.length))
        of_document[p.doc_id].append((p.start, p.length))
    for runs in [*sequences.values(), *of_document.values()]:
        end = 0
        for start, length in sorted(runs):
            assert start == end
            end += length
    assert all(sum(n for _, n in s) <= 1024 for s in sequences.values())
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_byte_pairs_match_the_library(docs, empty):
    import tiktoken

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_pairs.read_vocabulary(ranks)
    library = tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    rows = by_id(byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks))
    for i, text in enumerate(TEXTS):
        assert list(rows[3 * i].ids) == library.encode_ordinary(text or "")
        assert bytes(rows[3 * i].decoded) == (text or "").encode()
    assert byte_pairs.encode_documents(empty, ranks).count() == 0
    draw = random.Random(2)
    for _ in range(50):  # appends and edits give what encoding anew gives
        data = "".join(draw.choice("ab the inst") for _ in range(draw.randint(1, 150))).encode()
        edited = byte_pairs.PrefixEncoding(vocabulary, data[:40])
        edited.append(data[40:])
        start = draw.randint(0, len(data))
        stop = min(len(data), start + draw.randint(0, 5))
        edited.replace(start, stop, b"tha")
        assert edited.last == byte_pairs.PrefixEncoding(vocabulary, data[:start] + b"tha" + data[stop:]).last


def test_decoding_needs_no_merge_rules(spark, tmp_path):
    ranks = tmp_path / "ranks"  # ids 2 and 4 have no token; "ab" comes without its parts, which only an encoder needs
    ranks.write_text("YQ== 0\nYWI= 1\n4oI= 3\nrA== 5\n")
    rows = [(1, [1, 0, 3, 5]), (2, []), (3, [2, 0])]
    found = byte_pairs.decode_documents(spark.createDataFrame(rows, "doc_id long, ids array<int>"), str(ranks))
    assert {r.doc_id: bytes(r.decoded) for r in found.collect()} == {1: "aba€".encode(), 2: b"", 3: b"a"}


def test_personal_data(spark, empty):
    # Made up for the test: no real person's data.
    texts = [
        "Mail ann.b+c@mail.example.com, call +1 (017) 555-7713 or 192.168.0.1.",
        "Card 4111 1111 1111 1111 is valid, 4111 1111 1111 1112 isn't, nor is 999.1.1.1",
        None,
        "",
        "nothing here",
    ] * 8
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tagger = personal_data.learn_tagger(table, steps=20)
    rows = {r.doc_id: r.spans for r in personal_data.personal_data(table, tagger).collect()}
    fixed = lambda i: [(s.kind, texts[i][s.start : s.end]) for s in rows[i] if not s.learned]
    assert fixed(0) == [("email", "ann.b+c@mail.example.com"), ("ip", "192.168.0.1"), ("phone", "+1 (017) 555-7713")]
    assert rows[2] == rows[3] == rows[4] == []
    clean = {r.doc_id: r.clean for r in table.select("doc_id", personal_data.redacted(table["text"], None).alias("clean")).collect()}
    assert clean[0] == "Mail <EMAIL>, call <PHONE> or <IP>." and clean[2] is None and clean[4] == "nothing here"
    assert personal_data.learn_tagger(empty) is None


def test_word_languages_beyond_the_first_128():
    scores = np.zeros((6, 200), dtype=np.float32)
    scores[:3, 150] = scores[3:, 190] = 100
    assert languages.best_paths([scores], 12.0)[0].tolist() == [150] * 3 + [190] * 3


def test_languages_on_held_out_documents(spark, data_root, empty):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    held_out = languages.is_held_out()
    model = languages.learn_languages(docs.where(~held_out))
    found = languages.identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    english, german = (next(r.text for r in docs.where(f"lang = '{x}'").take(1))[:400] for x in ("en", "de"))
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, f"{english} {german}")], "doc_id long, text string")
    rows = {r.doc_id: r for r in languages.identify_languages(odd, model).collect()}
    assert rows[1].lang_pred == rows[2].lang_pred == "und"
    assert {s.lang for s in rows[3].spans} == {"en", "de"}
    assert languages.learn_languages(empty) is None
