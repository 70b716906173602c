"""Text operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import (
    license_scan,
    line_dedup,
    minhash_dedup,
    quality_classifier,
    sequence_packing,
    source_mixing,
    suffix_tree_lm,
    url_filter,
)
from cohortlens.llm.words import lower_words

SCHEMA = "doc_id long, text string, source string, score string"


def table(spark, rows):
    """Documents with a further column that is named like one that operators add."""
    return spark.createDataFrame([(i, t, s, "own") for i, t, s in rows], SCHEMA)


def repeated_runs(texts: dict, least: int) -> dict:
    lines = {i: t.split("\n") for i, t in texts.items() if t is not None}
    first: dict = {}
    spans = lambda n: ((a, b) for a in range(n) for b in range(a + 1, n + 1))
    for i in sorted(lines):
        for a, b in spans(len(lines[i])):
            first.setdefault(tuple(lines[i][a:b]), (i, a))
    kept = dict(texts)
    for i, own in lines.items():
        gone = {
            k for a, b in spans(len(own)) for k in range(a, b)
            if first[tuple(own[a:b])] < (i, a) and sum(len(x.split()) for x in own[a:b]) >= least
        }
        kept[i] = "\n".join(x for k, x in enumerate(own) if k not in gone)
    return kept


def test_later_copies_of_line_runs_go(spark):
    draw = random.Random(4)
    common = ["a b c", "d e", "f", "", "g h i j", " ", "k l m n o p"]
    texts = {i: "\n".join(draw.choice([*common, f"only {i} {draw.random()}"]) for _ in range(draw.randint(1, 12))) for i in range(30)}
    texts |= {50: texts[3], 51: "", 52: None, 53: "a b c"}
    found = line_dedup.delete_repeated_runs(table(spark, [(i, t, None) for i, t in texts.items()]), min_words=7)
    assert found.columns == ["doc_id", "text", "source", "score"]
    assert {r.doc_id: r.text for r in found.collect()} == repeated_runs(texts, 7)


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    texts = [f"{words('common')}\n{words('one')}", f"{words('two')}\n{words('common')}", f"{words('three')}\n{words('four')}"]
    rows = [(7, texts[0], None), (7, texts[1], None), (7, texts[2], None), (None, texts[0], None), (None, texts[0], None)]
    found = [r.text for r in line_dedup.delete_repeated_runs(table(spark, rows)).collect() if r.doc_id]
    lines = "\n".join(found).split("\n")
    assert len(found) == 3 and sorted(x for x in lines if x) == sorted(map(words, ["common", "one", "two", "three", "four"]))


def test_near_copies_share_a_component(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[draw.choice(words) for _ in range(60)] for _ in range(12)]
    texts = {i: " ".join(b) for i, b in enumerate(base)}
    for i in range(12, 60):  # copies with up to five words changed
        copy = list(base[i % 6])
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(60)] = draw.choice(words)
        texts[i] = " ".join(copy).upper() if i % 7 == 0 else " ".join(copy)
    texts |= {70: None, 71: " \n", 72: "one two", 73: "ONE  two", 74: "two one"}

    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if j < i and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    rows = [(i, t, None) for i, t in texts.items()]
    found = minhash_dedup.near_duplicate_documents(table(spark, [*rows, rows[0]]))
    assert {tuple(r) for r in found.collect()} == {(i, len(sets[i]), root[i], root[i] == i) for i in texts}


def test_common_counts():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [2, 3, 4], [9], [1, 2, 3])]
    assert minhash_dedup.common_counts(sets).tolist() == [[3, 2, 0, 3], [2, 3, 0, 2], [0, 0, 1, 0], [3, 2, 0, 3]]


def test_sources_are_mixed_to_their_targets(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(["x"] * draw.randint(0, 30)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(900, None, "d"), (901, "y", "a"), (901, "y", "a")]
    found = source_mixing.sample_copies(table(spark, rows)).collect()
    again = source_mixing.sample_copies(table(spark, rows[::-1]).repartition(5)).collect()
    assert sorted((r.doc_id, r.copies) for r in found) == sorted((r.doc_id, r.copies) for r in again)
    assert max(r.copies for r in found) <= 2 and len(found) == len(rows)
    sizes = {r.source: r.source_size for r in found}
    targets = {r.source: r.target for r in found}
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert abs(sum(r.copies * r.size for r in found if r.source == source) - target) <= 31
    assert source_mixing.mix_sources(table(spark, rows)).count() == sum(r.copies for r in found)


def test_longest_rule_decides(spark):
    urls = {
        1: "http://A.example.NET/en/x?q=/de/", 2: "https://b.net/", 3: "https://b.net", 4: "x://net/a#b", 5: "no scheme", 6: None,
        7: "http://notnet.org/", 8: "http://u.example.net/de/en/",
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in urls.items()], "page_id long, url string, host string")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/", "allow")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("b.net", "/", "net/", "block"), 3: ("b.net", "", None, "allow"),
        4: ("net", "/a", "net/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("notnet.org", "/", None, "allow"),
        8: ("u.example.net", "/de/en/", "net/", "block"),
    }
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_packed_sequences_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(7)
    texts = {i: " ".join(draw.choice(["Hello,", "it's", "été\u00a0là", "x1", "\n"]) for _ in range(draw.randint(0, 90))) for i in range(80)}
    texts |= {90: None, 91: "long " * 3000, 92: "<|endoftext|> done"}
    packed = sequence_packing.pack_documents(table(spark, [(i, t, None) for i, t in texts.items()]), path, capacity=64).collect()
    for i, text in texts.items():
        pieces = sorted((p.start, bytes(p.ids), p.length, p.doc_tokens) for p in packed if p.doc_id == i)
        ids = np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p[3] == len(ids) and len(p[1]) == 4 * p[2] for p in pieces)
    windows: dict = {}
    for p in packed:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(p.length for p in packed) >= 0.95 * 64 * len(windows)


def test_suffix_tree_beats_single_words_and_sums_to_one(spark):
    draw = random.Random(8)
    phrases = ["the red fox", "a blue whale", "one old oak"]
    rows = [(i, " ".join(draw.choice(phrases) for _ in range(20)), None) for i in range(60)] + [(70, None, None), (71, "Unseen words", None)]
    found = {r.doc_id: r for r in suffix_tree_lm.score_texts(table(spark, rows), F.col("doc_id") < 40).collect()}
    assert len(found) == len(rows)
    assert all(found[i].score > found[i].base_score / 2 for i in range(40, 60))
    assert (found[70].n_tokens, found[70].n_known, found[70].train_tokens) == (1, 1, 40 * 61)
    total = 40 * 61 + 10 + 1
    assert math.isclose(found[71].base_score, math.log10(1 / total) * 2 + math.log10(41 / total))


def test_a_state_predicts_a_distribution(spark):
    draw = random.Random(10)
    phrases = ["the red fox", "the blue whale", "one old oak", "the oak"]
    rows = [(i, " ".join(draw.choices(phrases, k=20)), None) for i in range(60)]
    texts = table(spark, rows).withColumn("trains", F.lit(True))
    blocks = suffix_tree_lm._blocks(texts)
    tree, _, tokens, types = suffix_tree_lm.grow_tree(blocks)
    found = tree.toPandas()
    share, rest = found.set_index("run")["share"], found[found["rest"] < 1].set_index("run")["rest"]
    symbols = suffix_tree_lm.word_hashes([b"", *{w.encode() for _, t, _ in rows for w in t.split()}])
    assert math.isclose(share[symbols.view(np.int64)].sum() + 1 / (tokens + types + 1), 1)
    states = [h for h in symbols if np.int64(h.view(np.int64)) in rest.index]
    assert states
    for state in states:
        runs = suffix_tree_lm.run_hashes(np.full(len(symbols), state), symbols).view(np.int64)
        assert math.isclose(share.reindex(runs).fillna(0).sum() + rest[state.view(np.int64)], 1)


def test_contexts_are_learned_however_large_the_corpus(spark, monkeypatch):
    """A pair seen 30 times predicts as well when it is a tiny part of all words."""
    monkeypatch.setattr(suffix_tree_lm, "SHARED_RUNS", 20)
    draw = random.Random(11)
    filler = [(i, " ".join(f"w{draw.randrange(3000)}" for _ in range(5000)), None) for i in range(100)]
    pairs = [(1000 + i, "rare pair", None) for i in range(31)]
    scored = suffix_tree_lm.score_texts(table(spark, filler + pairs), F.col("doc_id") < 1030)
    held_out = scored.where("doc_id = 1030").first()
    assert held_out.score > held_out.base_score + 4


def test_slices_are_short_and_part_no_text(monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "SLICE_TOKENS", 10)
    ids = np.array([1, 2, 0] * 20 + [3] * 30 + [0, 0, 4, 0], np.int32)
    parts = [ids[part] for part in suffix_tree_lm._slices(ids)]
    assert np.concatenate(parts).tolist() == ids.tolist()
    assert all(part[-1] == 0 for part in parts)
    assert all(len(part) < 20 or 3 in part for part in parts)


def test_texts_scored_in_turns_score_alike(spark, monkeypatch):
    draw = random.Random(12)
    rows = [(i, " ".join(draw.choices(["the red fox", "a blue whale", "the oak"], k=20)), None) for i in range(200)]
    texts = table(spark, rows).repartition(8).localCheckpoint()
    at_once = {r.doc_id: r for r in suffix_tree_lm.score_texts(texts, F.col("doc_id") < 150).collect()}
    monkeypatch.setattr(suffix_tree_lm, "BLOCKS_PER_TURN", 2)
    in_turns = suffix_tree_lm.score_texts(texts, F.col("doc_id") < 150).collect()
    assert len(in_turns) == len(rows)
    assert all(r.n_known == at_once[r.doc_id].n_known and math.isclose(r.score, at_once[r.doc_id].score) for r in in_turns)


def test_quality_is_learned_for_held_out_texts(spark):
    draw = random.Random(9)
    good = lambda: " ".join(draw.choice(["calm", "river", "walks", "under", "stone"]) for _ in range(40))
    junk = lambda: " ".join([draw.choice(["calm", "river", "walks"])] * 20) + " BUY!! NOW!!"
    rows = [(i, good() if i % 2 else junk(), None) for i in range(160)] + [(200, None, None), (201, "", None)]
    documents = table(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(999, 1), (5, None)], "doc_id long, label int")
    scored = quality_classifier.score_quality(documents, quality_classifier.train(documents, labels)).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scored if 80 <= r.doc_id < 160)
    assert all(0 < r.score < 1 for r in scored if r.doc_id >= 200)
    assert quality_classifier.fit([])[1] == 0


def test_licences_are_found_and_inherited(spark):
    files = {
        "p/LICENSE": "All files:\nReleased under the MIT License.", "p/a/x.txt": "text", "p/a/LICENSE.md": "Licensed under CC BY-NC 4.0.",
        "p/a/b/y.txt": None, "p/z.txt": "code\n# all RIGHTS reserved\nthe license is above", "q/w.txt": "", "top.txt": "by the public version",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string"))
    assert {r.path: (r.license, r.found_in) for r in found.collect()} == {
        "p/LICENSE": ("MIT", "p/LICENSE"), "p/a/x.txt": ("CC-BY-NC-4.0", "p/a"), "p/a/LICENSE.md": ("CC-BY-NC-4.0", "p/a/LICENSE.md"),
        "p/a/b/y.txt": ("CC-BY-NC-4.0", "p/a"), "p/z.txt": ("All rights reserved", "p/z.txt"), "q/w.txt": (None, None), "top.txt": (None, None),
    }


def test_common_words_do_not_hide_a_notice(spark):
    notice = "And so, as it is a work of it or in it: this work is licensed under the GNU General Public License, version 3."
    files = [("a.txt", notice), ("b.txt", "\n".join(["and so as it a of or in"] * 300))]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {"a.txt": "GPL-3.0", "b.txt": None}


@pytest.mark.parametrize("operator", [
    line_dedup.delete_repeated_runs,
    minhash_dedup.near_duplicate_documents,
    source_mixing.mix_sources,
    lambda d: sequence_packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: suffix_tree_lm.score_texts(d, d["doc_id"] > 0),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_words_are_placed_alike_in_every_part_of_a_batch(monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "PART_BYTES", 12)
    texts = [None, " One two\tone ", "", "two three", " \n", "\u00c9t\u00e9 ONE", "three"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    parts, words = list(suffix_tree_lm._parts(batch)), {b"": 0}
    places = [suffix_tree_lm._word_places(part.column("text"), words) for part in parts]
    assert len(parts) > 1
    assert [list(words)[i] for place in places for i in place] == [w for text in texts for w in [*lower_words(text), b""]]


def test_words_parted_before_the_tokenizer_keep_their_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up words around the border of what is parted: marks, apostrophes, accents, special tokens in the text.
    texts = [None, "", " ", "Word?! it's 'RE word's. \u00c9T\u00c9... e\u0301. \u0130. a\u00d7b, x<|endoftext|> <|ENDOFTEXT|>. 19th, \u03a3\u03a3. \u4f60\u597d!"]
    expected = [Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in sequence_packing.WordEncoder(path).encode(texts)] == expected
