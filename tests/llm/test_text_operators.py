"""Text operators against plain versions of what they do.

All texts are made up for the tests: words from a small invented vocabulary, with copies, edits
and odd rows."""

from __future__ import annotations

import gc
import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from visitlens.llm import (bwt_merge, chat_format, copied_passages, decontamination, fingerprints, language_id, near_duplicates,
                           packing, quality, repeated_bytes, shared_windows, token_counts, token_pieces)

SCHEMA = "doc_id LONG, text STRING, lang STRING, n_words STRING, block STRING, range STRING"


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    passage = some(60)
    out: list[str | None] = [None, "", "  \n", "one", "ONE", "a b c", "A b C", "word " * 400, "x" * 900, "- 12 !"]
    for n in (20, 40, 80, 200, 300):
        base = some(n)
        out += [" ".join(base)] * 2
        for _ in range(6):
            edited = list(base)
            edited[rng.randrange(n)] = "changed"
            out.append(" ".join(edited))
        out.append("\n".join([" ".join(some(10)), " ".join(passage), " ".join(some(15))]))
    out.append(" ".join(some(30_000)))
    return out


TEXTS = texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", "old", "old", "old") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(shared_windows, "BLOCK_BYTES", 20_000)


def words(text, pattern=r"[^ \t-\r]+", fold=True):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if fold else text or "")


@pytest.mark.parametrize("pivots", [near_duplicates.PIVOTS, 0])
def test_near_duplicates(spark, docs, empty, monkeypatch, pivots):
    """Without central members, the second search finds all links by itself."""
    monkeypatch.setattr(near_duplicates, "PIVOTS", pivots)
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset() for w in map(words, TEXTS)]
    parent = list(range(len(sets)))
    for _ in sets:
        for i, x in enumerate(sets):
            for j in range(i):
                if x and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(x), parent[i], parent[i] == i) for i, x in enumerate(sets)}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(p == i for i, p in enumerate(parent))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_without_ids(spark):
    rows = [(None, "a b", "", "", "", ""), (3, "a b", "", "", "", ""), (3, "a b", "", "", "", "")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [("3", "3", True)] * 2 + [("None", "None", True)]


def test_near_duplicates_with_unlike_sketches(spark):
    """Pairs at 75 percent whose smallest hashes happen to agree in 14 of 32 only."""
    text = lambda k, m: " ".join(f"{k}.{i}" for i in [*range(304), *range(m, m + 50)])
    rows = [(1, text(13852, 400)), (2, text(13852, 500)), (3, text(18918, 400)), (4, text(18918, 500))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3, 4: 3}


def test_copied_passages(docs, empty, small_blocks):
    first: dict[tuple, int] = {}
    want = {}
    for i, text in enumerate(TEXTS):
        own = words(text, fold=False)
        gone = [False] * len(own)
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        want[i] = (len(own), sum(gone), [w for w, g in zip(own, gone, strict=True) if not g])
    got = {r.doc_id: (r.n_words, r.n_removed, words(r.text, fold=False)) for r in copied_passages.remove_copied_passages(docs).collect()}
    assert got == want
    assert copied_passages.remove_copied_passages(empty).count() == 0


def test_memory_of_copied_passages():
    """Parsing a block takes a small multiple of its text, whose words are hashed some at a time."""
    rng = random.Random(4)
    some = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(5_000)]
    table = pa.table({"block": pa.array([0] * 400, pa.int32()), "doc_id": range(400),
                      "text": [" ".join(rng.choices(some, k=3_000)) for _ in range(400)]})
    copied_passages._ask_pieces(table.slice(0, 9))
    tracemalloc.start()
    copied_passages._ask_pieces(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 9 * table["text"].nbytes


@pytest.mark.parametrize("merged", [256, 2])
def test_repeated_bytes(docs, empty, small_blocks, monkeypatch, merged):
    monkeypatch.setattr(shared_windows, "MERGED_PIECES", merged)
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[k:k + 200] for b in data for k in range(len(b) - 199))
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert bytes(got[i].kept) == bytes(np.frombuffer(b, np.uint8)[~gone])
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), gone.sum())
        assert got[i].n_spans == (np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum()
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_merged_transforms_find_windows_of_all_shards(monkeypatch):
    monkeypatch.setattr(bwt_merge, "SHARD_BYTES", 1000)
    rng = np.random.default_rng(3)
    base = rng.integers(97, 100, 600).astype(np.uint8)
    parts = [np.concatenate((rng.integers(65, 90, 50).astype(np.uint8), base[a:a + 250])) for a in range(0, 350, 50)]
    sizes, data = np.array([len(p) for p in parts]), np.concatenate(parts)
    seen = Counter(p[i:i + 200].tobytes() for p in parts for i in range(len(p) - 199))
    want = np.concatenate([[i + 200 <= len(p) and seen[p[i:i + 200].tobytes()] > 1 for i in range(len(p))] for p in parts])
    assert want.any() and (bwt_merge.repeated_windows(data, sizes, 200) == want).all()


def test_benchmark_spans(spark, docs, empty):
    long = words(TEXTS[26])
    items = [(1, " ".join(long[3:40])), (2, "ONE"), (3, None), (4, "...") , (None, "a b c"), (5, " ".join(long[5:20]).upper())]
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for name, text in items:
        own = words(text, pattern)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k:k + 13])] |= {str(name)} if name is not None else set()
    for block in (1 << 24, 60):
        got = {r.doc_id: r for r in decontamination.benchmark_spans(docs, benchmark, block_bytes=block).collect()}
        for i, text in enumerate(TEXTS):
            own, hit, found = words(text, pattern), set(), set()
            for n in {len(w) for w in windows}:
                for k in range(len(own) - n + 1):
                    if tuple(own[k:k + n]) in windows:
                        hit |= set(range(k, k + n))
                        found |= windows[tuple(own[k:k + n])]
            assert got[i].n_words == len(own) and set(got[i].found_items) == found
            assert {k for s in got[i].found_spans for k in range(s["first"], s.past)} == hit
    assert decontamination.benchmark_spans(docs, benchmark.limit(0)).where("size(found_spans) > 0").count() == 0
    assert decontamination.benchmark_spans(empty, benchmark).count() == 0


def test_packing_is_a_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_pieces.vocabulary_path())
    rows = packing.pack_documents(docs).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert list(own.ids_crc32) == [zlib.crc32(ids[a:a + 2048].tobytes()) for a in range(0, len(ids), 2048)]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 2048) + 1
    assert packing.pack_documents(empty).count() == 0


def test_exchanges_empty_a_bin():
    lengths = [6, 3, 5, 4, 4, 2]
    assert len(packing.exchange([[0, 1], [2, 3], [4], [5]], lengths, 12)) == 2


def test_exchanges_go_on_after_the_emptiest_bin():
    """Lengths of which best fit puts only two in many bins."""
    lengths = random.Random(2).choices(range(500, 901), k=600)
    first = packing.best_fit(lengths, 2048)
    bins = packing.exchange(first, lengths, 2048)
    assert sorted(p for b in bins for p in b) == list(range(600))
    assert max(sum(lengths[p] for p in b) for b in bins) <= 2048
    assert len(bins) <= len(first) - 8


def test_token_histogram(docs, empty):
    encode = token_pieces.WordEncoder(open(token_pieces.vocabulary_path(), "rb").read())
    sizes = np.array([len(encode(t or "")) // 4 for t in TEXTS])
    for r in token_counts.length_histogram(docs, by="lang").collect():
        assert (r.documents, r.documents_within) == ((sizes == r.tokens).sum(), (sizes <= r.tokens).sum())
        assert (r.tokens_within, r.tokens_truncated) == (sizes[sizes <= r.tokens].sum(), np.minimum(sizes, r.tokens).sum())
    assert token_counts.length_histogram(empty, by="lang").count() == 0


def test_workers_free_the_encoder(spark, docs):
    """A Python worker that turns to other work keeps no encoded words."""

    def held(batches):
        n = sum(isinstance(x, token_pieces.WordEncoder) for x in gc.get_objects())
        yield from (pa.RecordBatch.from_arrays([pa.array([n] * b.num_rows, pa.int64())], names=["n"]) for b in batches)

    assert token_pieces.token_pieces(docs).count() >= len(TEXTS)
    assert {r.n for r in spark.range(0, 64, 1, 8).mapInArrow(held, "n long").collect()} == {0}


def test_fingerprints(docs, empty):
    got = {r.doc_id: r for r in fingerprints.edited_likeness(docs).collect()}
    own = [t or "" for t in TEXTS]
    for i, text in enumerate(own):
        following, half = own[i - 1], len(text) // 2
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
        assert got[i].n_chars == len(text) and 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert len({(own[i], r.fingerprint) for i, r in got.items()}) == len(set(own))
    long = [i for i, t in enumerate(own) if len(t) > 900 and len(set(t.split())) > 50]
    assert np.mean([got[i].near_edited for i in long]) > 0.3
    assert fingerprints.edited_likeness(empty).count() == 0


def test_fingerprints_over_several_ranges(spark, monkeypatch):
    """Ranges change no row, and no Python worker is taken up for finding them."""
    rows = [(None if i % 40 == 7 else i // 2, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    one = fingerprints.edited_likeness(docs).collect()
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 5_000)
    several = fingerprints.edited_likeness(docs)
    assert fingerprints.in_ranges(docs).select("range").distinct().count() > 5
    assert sorted(map(repr, several.collect())) == sorted(map(repr, one))
    assert "ArrowEvalPython" not in several._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_of_short_texts(spark):
    """A half-replaced short text stays more like its original than an unrelated one."""
    rng = random.Random(8)
    letters = "etaoinshrdlucmfwyp"
    rows = [" ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(40))[:n] for n in range(60, 160, 2)]
    got = fingerprints.edited_likeness(spark.createDataFrame(list(enumerate(rows)), "doc_id LONG, text STRING")).collect()
    assert np.mean([r.near_edited > r.near_next for r in got]) > 0.95
    assert np.mean([r.near_edited for r in got]) > 0.3 > 0.15 > np.mean([r.near_next for r in got])


def test_languages(spark, empty):
    rng = random.Random(2)
    kinds = {"aa": ["lorim", "banto", "kel"], "bb": ["üsto", "wrek", "plonk"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=12)), k, "", "", "") for i in range(80) for k in [rng.choice("ab") * 2]]
    model = language_id.fit_language_filter(spark.createDataFrame([*rows, (99, None, "aa", "", "", ""), (98, "wrek", None, "", "", "")], SCHEMA))
    asked = spark.createDataFrame([(1, "kel banto", "", "", "", ""), (2, "Plonk!", "", "", "", ""), (3, None, "", "", "", ""), (4, "12 -", "", "", "", "")], SCHEMA)
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in language_id.identify_languages(asked, model).collect()}
    assert got == {1: ("aa", True), 2: ("bb", True), 3: ("und", False), 4: ("und", False)}
    nothing = language_id.fit_language_filter(empty)
    assert {r.lang_pred for r in language_id.identify_languages(asked, nothing).collect()} == {"und"}


def test_quality(spark, empty):
    rng = random.Random(4)
    good = lambda: "\n".join(" ".join(rng.choices(["some", "plain", "words", "here"], k=9)) + "." for _ in range(4))
    bad = lambda: "\n".join(" | ".join(rng.choices(["SOME", "@@", "##"], k=9)) for _ in range(4))
    rows = [(i, (good if i % 2 else bad)(), i % 2) for i in range(120)]
    model = quality.fit_quality_model(spark.createDataFrame([*rows, (999, None, None)], "doc_id LONG, text STRING, quality INT"))
    asked = spark.createDataFrame([(1, good()), (2, bad()), (3, None), (4, "")], "doc_id LONG, text STRING")
    got = {r.doc_id: r.score for r in quality.score_quality(asked, model).collect()}
    assert got[1] > 0.7 and got[2] < 0.3 and got[3] == got[4] and 0 <= got[3] <= 1
    assert quality.score_quality(empty, model).count() == 0


def test_quality_sample_is_bounded(spark, monkeypatch):
    """A text that a third of the rows share has about that part in the sample."""
    seen = []
    monkeypatch.setattr(quality.LineModel, "fit", lambda self, made, sizes, lines, labels: seen.append(labels) or self)
    rows = [(i, "the same text" if i % 3 == 0 else f"text {i}", int(i % 3 == 0)) for i in range(1500)]
    quality.fit_quality_model(spark.createDataFrame(rows, "doc_id LONG, text STRING, quality INT"), training_documents=200)
    assert len(seen[0]) <= 200 and 0.2 < np.mean(seen[0]) < 0.5


def test_chats(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
            (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (4, 1, "assistant", "no"), (5, 0, None, None), (None, 0, "user", "x"), (6, None, "user", "x")]
    rows += [(7, i, "user", str(i)) for i in range(600)] + [(8, i, "user", str(i)) for i in range(599)]
    turns = spark.createDataFrame(rows, "conv_id LONG, turn LONG, role STRING, text STRING")
    got = {(r.conv_id, r.part): r.text for r in chat_format.render_conversations(turns).collect()}
    assert set(got) == {(1, 0), (4, 0), (5, 0), (7, 0), (7, 1), (7, 2)}
    assert got[4, 0] == "<|user|>\nhi\n<|assistant|>\nno\n" and got[5, 0] == "<|unknown|>\n\n"
    assert got[7, 2].startswith("<|user|>\n512\n")
    assert chat_format.render_conversations(turns.limit(0)).count() == 0
