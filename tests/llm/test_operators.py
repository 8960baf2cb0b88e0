"""The corpus operators against brute force, exact round trips and planted cases."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import near_dedup
from tillroll.llm.components import connected_components
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.fingerprints import edited_fingerprints, fingerprint, lexicon, likeness, terms
from tillroll.llm.line_dedup import remove_repeated_passages
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.packing import hilbert_key, pack_documents
from tillroll.llm.sharding import admitted, propagate, shard_documents
from tillroll.llm.token_files import decode_block, encode_block, read_token_files, write_token_files
from tillroll.llm.tokens import BYTE_BPE, WORD_BPE, piece_encoder, tokenizer_path
from tillroll.llm.toxicity import score, train
from tillroll.llm.tree_encoding import encode_documents, encode_with_borders, join_all
from tillroll.llm.url_filter import filter_urls


def encoded(name: str, texts: dict) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.mark.parametrize("clashing", [False, True])
def test_exact_duplicates(docs, texts, clashing):
    import pyspark.sql.functions as F

    # a hash of one character makes different texts share a hash
    options = {"hash_of": lambda sha: F.substring(sha, 1, 1)} if clashing else {}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, **options).collect()}
    for i, t in texts.items():
        same = [j for j, u in texts.items() if ascii_lower(u) == ascii_lower(t)]
        assert found[i] == (min(same), len(same), i == min(same))


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(text):
        w = ascii_lower(text).split()
        k = min(5, len(w))
        return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i, j in itertools.combinations(texts, 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in texts}


def test_links_far_from_the_centre_of_a_large_bucket(spark, monkeypatch):
    # every bucket counts as large, so that a small family of edited copies behaves like a huge one
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 1)
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    rnd, template, rows = random.Random(11), [f"w{i}" for i in range(200)], []
    for family in range(60):
        edited = list(template)
        for at in rnd.sample(range(200), 11):
            edited[at] = f"f{family}x{at}"
        for copy in range(2):
            again = list(edited)
            for at in rnd.sample(range(200), 10):
                again[at] = f"f{family}c{copy}x{at}"
            rows.append((len(rows), " ".join(again)))
    sets = [{tuple(t.split()[i : i + 3]) for i in range(198)} for _, t in rows]
    linked = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if 2 * len(sets[i] & sets[j]) >= len(sets[i] | sets[j])]
    group = list(range(len(sets)))
    for _ in sets:
        for i, j in linked:
            group[i] = group[j] = min(group[i], group[j])
    assert len(set(group)) > 20 and len(linked) > 40
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 if i <= 40 else 100 for i in [*range(41), *range(100, 140)]}


def test_later_passages_go_and_everything_else_stays(docs, texts):
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found[5].text.split() == texts[5].split()[:2] + texts[5].split()[62:]
    assert found[14].text == "" and found[14].removed_words == 300
    for i in (1, 4, 6, 7, 8, 9, 10, 11, 12):
        assert (found[i].text, found[i].removed_words) == (texts[i], 0)
    assert found[1].hash == "h"


def test_tree_encoding_equals_the_library(docs, texts):
    expected, tokenizer = encoded(WORD_BPE, texts), Tokenizer.from_file(tokenizer_path(WORD_BPE))
    for r in encode_documents(docs, tokenizer_path(WORD_BPE), part_chars=700).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id]
        assert r.decoded == tokenizer.decode(expected[r.doc_id], skip_special_tokens=False)


def test_joins_inside_unsplit_text():
    encoder, rnd = piece_encoder(tokenizer_path(WORD_BPE), False), random.Random(5)
    for letters in ("ab", "thaerin", "'s tre!.", "éüa b", "01a "):
        for _ in range(20):
            text = "".join(rnd.choices(letters, k=rnd.randint(1, 2000)))
            parts = [encode_with_borders(encoder, text[i : i + 130]) for i in range(0, len(text), 130)]
            assert join_all(encoder, text, parts).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_blocks_round_trip():
    for tokens in ([], [5], [0, 70_000, 3, 3, 3], list(range(70_000)) + [1] * 9):
        by_rank, control, data = encode_block(np.array(tokens, np.uint32))
        assert decode_block(by_rank, control, data, len(tokens)).tolist() == tokens


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    expected, start = encoded(BYTE_BPE, texts), 0
    write_token_files(docs, str(tmp_path / "files"), tokenizer_path(BYTE_BPE), block_tokens=500)
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        assert np.frombuffer(r.tokens, "<u4").tolist() == expected[r.doc_id] + [0] and r.start == start
        start += r.n_tokens


def test_packing_keeps_every_token_once(docs, texts):
    expected, found, filled = encoded(BYTE_BPE, texts), {}, {}
    pieces = pack_documents(docs, tokenizer_path(BYTE_BPE)).collect()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        found.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert found == {i: ids + [0] for i, ids in expected.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in filled.values())


def test_pipeline_ends_in_sequences_of_tokens(spark, docs, texts):
    expected, found = encoded(BYTE_BPE, texts), {}
    for p in sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda p: (p.doc_id, p.start)):
        found.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        assert p.ids_crc32 == zlib.crc32(p.ids)
    assert found == {i: ids + [0] for i, ids in expected.items()}


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    ordered = points[np.argsort(hilbert_key(points, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_hold_equal_texts_together(spark):
    rows = [(i, f"text {i // 3}") for i in range(900)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [128] * 3 + [129] * 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r.doc_id: r.shard for r in found}
    assert sum(len({shard[3 * g + k] for k in range(3)}) == 1 for g in range(300)) > 270


def test_moves_respect_the_room():
    # shard 0 is full and loses 3 rows; of the two portions of 2 that ask for it, it can take one
    moves = np.zeros((3, 3, 2), int)
    moves[0, 1, 0], moves[1, 0, 0], moves[2, 0, 1] = 3, 2, 2
    taken = admitted(moves, load=np.array([10, 5, 5]), room=np.array([10, 10, 10]))
    assert taken.tolist() == [1, 2, 2]


def test_propagation_brings_groups_together_within_the_room(spark):
    members = [(f"group {i % 500}", i) for i in range(2000)]
    room = np.array([300, 900, 0, 1200])
    found = propagate(spark.createDataFrame(members, "link string, `row` long"), room).collect()
    held = np.bincount([r.shard for r in found], minlength=4) * 4
    assert len(found) == len({r.link for r in found}) > 400 and (held <= room).all()


def test_groups_that_fit_a_shard_stay_whole(spark):
    # one group larger than a shard, one that nearly fills one, many small ones, and unlinked texts
    names = ["huge"] * 7000 + ["big"] * 2900 + [f"small {i // 4}" for i in range(5000)] + [f"alone {i}" for i in range(6100)]
    random.Random(2).shuffle(names)
    found = shard_documents(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string"), shards=7).collect()
    places, slots = {}, {}
    for r in found:
        places.setdefault(names[r.doc_id], set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(places.pop("huge")) == 3 and all(len(x) == 1 for x in places.values())
    assert all(sorted(slots[s]) == list(range(3000)) for s in range(7))


def test_fingerprints_follow_edits(docs, texts):
    rows = {r.doc_id: r for r in edited_fingerprints(docs, lexicon(docs, (0.0, 1.0))).collect()}
    assert set(rows) == set(texts) and rows[1].fingerprint == rows[14].fingerprint
    assert rows[14].near_next == 1.0 and rows[14].near_edited > rows[5].near_next


def test_copies_do_not_empty_the_lexicon(spark):
    rnd = random.Random(8)
    texts = [" ".join(f"t{rnd.randrange(3000)}" for _ in range(60)) for _ in range(200)]
    rows = [*enumerate(texts), *((i, texts[0]) for i in range(200, 300))]
    copied = spark.createDataFrame(rows, "doc_id long, text string")
    single = spark.createDataFrame(rows[:200], "doc_id long, text string")
    known = lexicon(copied)
    assert len(known) and known.tolist() == lexicon(single).tolist()
    assert np.isin(next(terms(texts[:1])), known).any()


def test_text_without_lexicon_terms_has_a_fingerprint():
    own, edited, known = terms(
        ["one two three four five six seven eight", "one two three four five six new words", "other terms"]
    )
    assert 0 < likeness(fingerprint(own, known), fingerprint(edited, known)) < 1


def test_toxic_words_are_learned(spark):
    rnd = random.Random(3)
    plain = ["sun", "tree", "walk", "river", "stone", "cloud", "bread", "house"]
    # "grumbleworth" stands for an insult
    rows = [(" ".join(rnd.choices(plain, k=20) + ["grumbleworth"] * (i % 2)), i % 2) for i in range(400)]
    model = train(spark.createDataFrame(rows, "text string, label int"))
    asked = spark.createDataFrame([(1, "a Grumbleworth! by the river"), (2, "a house by the river"), (3, None)], "doc_id long, text string")
    chance = {r.doc_id: r.score for r in score(asked, model).collect()}
    assert chance[1] > 0.5 > chance[2] and 0 <= chance[3] <= 1


@pytest.mark.parametrize("toxic_of_8", [1, 4])
def test_scores_do_not_follow_the_class_mix(spark, toxic_of_8):
    rnd = random.Random(4)
    plain = [f"plain{i}" for i in range(40)]
    # "grumbleworth" stands for an insult that two of three toxic texts hold
    rows = []
    for i in range(1600):
        label = int(i % 8 < toxic_of_8)
        rows.append((" ".join(rnd.choices(plain, k=20) + ["grumbleworth"] * (label and i % 3 > 0)), label))
    model = train(spark.createDataFrame(rows, "text string, label int"))
    asked = spark.createDataFrame([(1, " ".join(plain[:20])), (2, plain[3] + " grumbleworth")], "doc_id long, text string")
    chance = {r.doc_id: r.score for r in score(asked, model).collect()}
    assert chance[1] < 0.35 and chance[2] > 0.5


def test_url_rules_hold_between_their_dates(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad.org", day(5), True), ("bad.org", day(10), False), ("x.bad.org", day(8), True), (None, day(1), True)]
    urls = ["http://a.bad.org/1", "http://X.bad.org", "http://notbad.org/", None, "no url"]
    captures = [(u, day(n), "r") for u in urls for n in (4, 5, 9, 10)] + [(urls[0], None, "r")]
    found = filter_urls(
        spark.createDataFrame(captures, "url string, fetched_at timestamp, rule string"),
        spark.createDataFrame(entries, "host string, changed_at timestamp, listed boolean"),
    ).collect()
    blocked = {(r.url, r.fetched_at.day): r.rule for r in found if r.blocked}
    assert len(found) == len(captures)
    assert blocked == {(urls[0], 5): "bad.org", (urls[0], 9): "bad.org", (urls[1], 5): "bad.org", (urls[1], 9): "x.bad.org", (urls[1], 10): "x.bad.org"}


def test_empty_tables(spark, no_docs, tmp_path):
    path = tokenizer_path(BYTE_BPE)
    write_token_files(no_docs, str(tmp_path / "none"), path)
    for df in (
        exact_duplicates(no_docs), near_duplicates(no_docs), remove_repeated_passages(no_docs),
        encode_documents(no_docs, tokenizer_path(WORD_BPE)), pack_documents(no_docs, path), shard_documents(no_docs),
        edited_fingerprints(no_docs, lexicon(no_docs)), read_token_files(spark, str(tmp_path / "none")),
    ):
        assert df.count() == 0
