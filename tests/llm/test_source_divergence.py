"""Word use of sources against a plain version in Python integers.

All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from visitlens.llm import source_divergence
from visitlens.llm.hashing import text_buffers
from visitlens.llm.term_sort import count_terms

SCHEMA = "text STRING, lang STRING, source STRING, term STRING, held STRING, sources STRING"


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcÄé", k=rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 30]))) for _ in range(50)]
    words += ["A", "AB", "abcdefgh", "ABCDEFGHi", "x1y", "--"]
    return [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(n)]


def test_count_terms():
    texts = [*made_up_texts(60), "", "É" * 5000, "É" * 5000 + "x"]
    group = np.arange(len(texts)) % 3
    term, own, n, documents = count_terms(*text_buffers(pa.array(texts)), group)
    occurrences, held = Counter(), Counter()
    for text, g in zip(texts, group, strict=True):
        occurrences.update((w, g) for w in terms(text))
        held.update((w, g) for w in set(terms(text)))
    assert len(term) == len(occurrences)
    assert {(t, g): (a, b) for t, g, a, b in zip(term.to_pylist(), own, n, documents, strict=True)} == {
        k: (occurrences[k], held[k]) for k in occurrences}


def plain(rows) -> set:
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        documents[lang or ""].update(set(terms(text)))
        counts[lang or ""][source or ""].update(terms(text))
    out = set()
    far = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in counts.items():
        kept = [w for w, n in documents[lang].items() if n >= 10]

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10 ** 9 * (count[w] + 2) // total for w in kept}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(far(own[s][w], own[o][w]) for w in kept), o.encode()) for o in sources if o != s)
            most = sorted((-far(own[s][w], whole[w]), w.encode()) for w in kept if sources[s][w] and own[s][w] > whole[w])
            for part, ranked in (("pair", pairs), ("term", most[:10])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_audit(spark):
    rng = random.Random(4)
    rows = [(t, rng.choice(["x", "y", None]), rng.choice(["a", "b", "é", "", None])) for t in made_up_texts(300)]
    rows += [(None, "x", "only null"), ("few words", "z", "a"), ("few words", "z", "b"), ("alone", "u", "a")]
    docs = spark.createDataFrame([(*r, "-", "-", "-") for r in rows], SCHEMA)
    got = source_divergence.audit_sources(docs).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows)


def test_text_in_slices(spark, monkeypatch):
    """Where a document is sorted makes no difference."""
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 500)
    rows = [(t, "x", "ab"[i % 2]) for i, t in enumerate(made_up_texts(80))]
    docs = spark.createDataFrame(rows, "text STRING, lang STRING, source STRING").repartition(3)
    assert {tuple(r) for r in source_divergence.audit_sources(docs).collect()} == plain(rows)


def test_no_documents(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
