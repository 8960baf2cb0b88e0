"""Repeated passages, benchmark phrases, periodic runs and collocations against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.conftest import make_words
from tillroll.llm.collocations import collocations
from tillroll.llm.corpus import U64, mix
from tillroll.llm.decontamination import benchmark_hits, remove_benchmark_text
from tillroll.llm.line_dedup import remove_repeated_passages
from tillroll.llm.periodic_runs import SquareCatchers, periodic_runs, run_report

SPACE = "[ \t\n\v\f\r]+"
SCHEMA = "doc_id long, text string, lang string, hits string, `_text` int"


def words_in(text: str | None) -> list[str]:
    return [w for w in re.split(SPACE, text or "") if w]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, rows):
    """Rows of id and text with extra columns, two repeated rows and one without an id."""
    rows = [*rows, rows[0], rows[0], (None, rows[0][1]), (None, None)]
    return spark.createDataFrame([(i, t, "en", "h", 1) for i, t in rows], SCHEMA), rows


def without_repeats(rows, size=50) -> dict:
    first, kept = {}, {}
    for doc_id, text in sorted((i, t or "") for i, t in rows if i is not None):
        w = lower(text).encode().split()
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), doc_id)
    for doc_id, text in ((i, t or "") for i, t in rows if i is not None):
        w, own = lower(text).encode().split(), {}
        gone = [False] * len(w)
        for k in range(len(w) - size + 1):
            run = tuple(w[k : k + size])
            if first[run] < doc_id or k - own.setdefault(run, k) >= size:
                gone[k : k + size] = [True] * size
        kept[doc_id] = ([x for x, g in zip(words_in(text), gone) if not g], sum(gone))
    return kept


def test_repeated_passages(spark, texts):
    shared, other = make_words(55, 21), make_words(60, 22)
    more = {
        # a short quote comes first, the whole passage twice after it
        20: " ".join(make_words(30, 23) + shared[3:52]), 21: " ".join(make_words(30, 24) + shared + ["x"]),
        22: " ".join(make_words(10, 25) + shared + make_words(9, 26)), 23: " ".join(other + ["between"] * 3 + other), 24: " ".join(shared),
    }
    docs, rows = table(spark, list((texts | more).items()))
    expected = without_repeats(rows)
    assert expected[22][1] == 55 and expected[23][1] == 60
    found = remove_repeated_passages(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.removed_words == 0
        else:
            assert (words_in(r.text), r.removed_words) == expected[r.doc_id]
    assert {(r.hits, r["_text"]) for r in found} == {("h", 1)}


def test_rows_that_share_an_id(spark):
    long = " ".join(make_words(120, 31))
    docs = spark.createDataFrame([(1, long), (2, "short"), (2, None), (2, long), (2, long + " end")], "doc_id long, text string")
    found = sorted((r.doc_id, r.text or "", r.removed_words) for r in remove_repeated_passages(docs).collect())
    assert found == [(1, long, 0), (2, "", 0), (2, "", 120), (2, "end", 120), (2, "short", 0)]


def test_benchmark_phrases(spark, texts):
    item = make_words(14, 41)
    items = [(1, " ".join(item)), (2, "Tail, ONE"), (3, "?!"), (4, None), (None, "c"), (5, " ".join(item[2:])), (5, " ".join(item[2:]))]
    more = {30: "A " + "-".join(item).upper().replace("É", "é").replace("SS", "ß") + "! b", 31: " ".join(item[:9]), 32: " ".join(item[3:13]) + ", rest."}
    docs, rows = table(spark, list((texts | more).items()))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    known = defaultdict(set)
    for i, t in items:
        w = cut(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            known[tuple(w[k : k + 10])].add(i)
    found = benchmark_hits(docs, benchmark).collect()
    assert len(found) == len(rows)
    expected = {}
    for doc_id, text in rows:
        w, hit, ids = cut(text), set(), set()
        for phrase, owners in known.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    ids |= {str(i) for i in owners if i is not None}
        expected[doc_id, text] = (len(w), sorted(hit), sorted(ids))
    assert {(r.doc_id, r.text): (r.n_words, r.hit_words, r.hit_items) for r in found} == expected
    assert {(r.hits, r["_text"]) for r in found} == {("h", 1)}
    cleaned = {r.doc_id: r.text for r in remove_benchmark_text(docs, benchmark).collect()}
    assert cleaned[30] == "A b" and cleaned[32] == "rest." and cleaned[31] == more[31] and cleaned[7] == ""
    whole = remove_benchmark_text(docs, benchmark, whole=True)
    assert {r.doc_id for r in whole.collect()} == {i for (i, _), e in expected.items() if not e[1]}
    assert benchmark_hits(docs, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0


def runs_of(w: list[str], repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    best = {}
    for q in range(1, len(w) // repeats + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, repeats * q):
                best.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in best.items())


def repeating_texts() -> list[str]:
    rnd, out = random.Random(51), []
    for _ in range(400):
        w = rnd.choices("abc", k=rnd.randint(0, 40))
        for _ in range(rnd.randint(0, 3)):
            w += (rnd.choices("abcd", k=rnd.randint(1, 25)) * 8)[: rnd.randint(1, 150)]
        out.append(" ".join(w))
    return out


def test_periodic_runs(spark):
    docs, rows = table(spark, [(1, ""), *enumerate(repeating_texts(), 2)])
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    texts = dict(rows[:-2])
    for r in found:
        if r.doc_id is None:
            continue
        w = words_in(texts[r.doc_id])
        runs = runs_of(w)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert sorted(map(tuple, r.runs)) == runs
        assert r.collapsed == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert run_report(docs).where("n_runs = 0 AND start IS NULL AND runs_sha256 IS NOT NULL AND collapsed_sha256 IS NOT NULL").count() > 0
    assert periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_do_not_depend_on_how_words_arrive(repeats):
    for text in repeating_texts()[:60]:
        w, catchers = text.split(), SquareCatchers(repeats)
        for word in w:
            catchers.append(mix(np.array([ord(word)], U64)))
        assert sorted(map(tuple, catchers.runs(6).tolist())) == runs_of(w, repeats)


def test_collocations(spark):
    rnd, rows = random.Random(61), [("en", None), ("en", ""), (None, "a, b")]
    for _ in range(700):
        text = " ".join(rnd.choices(["New  York", "new york city", "the", "of\tthe", "a b c d", "x,", "y.\n", "é"], k=12))
        rows.append((rnd.choice(["en", None]), text))
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text)):
            w = [x for x in re.split("[ \t]+", piece) if x]
            total[lang or "und"] += len(w)
            for n in range(1, 5):
                for i in range(len(w) - n + 1):
                    counts[lang or "und"][tuple(w[i : i + n])] += 1
    expected = []
    for lang, f in counts.items():
        often, scored = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}, []
        for p, a in often.items():
            holds = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and holds(q) for q, b in often.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        expected += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:20], 1)]
    docs = spark.createDataFrame([(lang, text, 7) for lang, text in rows], "lang string, text string, n int")
    assert sorted(map(tuple, collocations(docs, top=20).collect())) == sorted(expected)
    assert collocations(docs.limit(0)).count() == 0
