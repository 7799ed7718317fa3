"""Corpus operators against brute-force versions, on small rows that the tests make up."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from feedworks.llm import chat, decontamination, licenses, packing, quality, repeats, secrets, simhash, toxicity

SCHEMA = "doc_id long, text string, fingerprint string, found string, secrets string, measures string"


def table(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "f", "g", "s", "m") for i, t in rows], SCHEMA)


def made_up_texts(seed, n=120):
    rnd = random.Random(seed)
    words = [a + b for a in "kmpt" for b in "aeiou"] + ["é", "Ab1"]
    phrases = [" ".join(rnd.choice(words) for _ in range(rnd.choice([4, 12, 20]))) for _ in range(8)]
    texts = [" ".join(rnd.choice([*phrases, *words]) for _ in range(rnd.randint(0, 9))) for _ in range(n)]
    return [(i, t) for i, t in enumerate([*texts, *texts[:3], ""])] + [(None, None), (n * 2, None)], phrases


def test_contamination_equals_window_search(spark):
    rows, phrases = made_up_texts(1)
    items = [("b", phrases[0]), ("a", phrases[1] + " x"), ("a", "ka"), (None, "ka ke"), ("c", None), ("d", " ")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))

    expected = {}
    for doc, text in rows:
        words, hit, found = split(text), set(), set()
        for item, own in items:
            own = split(own) if item else []
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1 if size else 0):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[doc] = (len(words), len(hit), len(found), digest, bool(hit))
    docs = table(spark, rows)
    got = {r[0]: tuple(r[1:]) for r in decontamination.contamination_report(docs, benchmark).collect()}
    assert got == expected
    blocks = decontamination.find_matches(docs, benchmark, "more", block_bytes=30)
    hits = blocks.select("doc_id", decontamination.words_hit(blocks["more.matches"])).collect()
    assert {r[0]: r[1] for r in hits} == {doc: e[1] for doc, e in expected.items()}
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not e[4] for e in expected.values())


def test_secret_spans_equal_regular_expressions():
    # Credentials here are made up for the test.
    parts = ["token", "secret", "PassWord", "api_key", "=", ":", " ", '"', "é", "abcdef0123", "AKIA", "ZZ99ZZ", "0123456789abcdef", "x", "\n"]
    value = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", "(?i:password|passwd|secret|token|api_?key)" + value, lambda m: len(m[1]) >= 12),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    scanner, rnd = secrets.Scanner(), random.Random(5)
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14)))
        expected = sorted((m.start(), i, m.end()) for i, (_, r, ok) in enumerate(rules) for m in re.finditer(r, text) if ok(m))
        assert [s for s in scanner.spans(text) if s[1] in secrets.BASE_KINDS] == [(a, rules[i][0], b) for a, i, b in expected]


def test_masking_leaves_everything_else(spark):
    # The credential is made up for the test.
    docs = table(spark, [(1, "é token = abcdef0123456789ff end"), (2, None), (3, "clean")])
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "é [SECRET] end", 2: None, 3: "clean"}


def test_quality_measures_equal_plain_counts(spark):
    texts = ["", "  \n ", "a b c a b c", "x y\nx y\n\n|# z", "w " * 60, "a b c d a b c", "é É\tü\x0bo"]
    rows = quality.with_measures(table(spark, list(enumerate(texts)) + [(None, None)]), "own").select("text", "own").collect()
    for text, own in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {j for i, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert tuple(own)[:5] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again))


def test_quality_tells_noise_from_prose(spark):
    rnd = random.Random(3)
    prose = [" ".join(rnd.choice(["river", "walked", "the", "garden", "and"]) for _ in range(90)) for _ in range(60)]
    prose = [" ".join(f"{w}{chr(97 + rnd.randrange(26))}" for w in t.split()) for t in prose]
    noise = [" ".join(f"{w}{rnd.choice(['###', '$$$', '&&&'])}" for w in t.split()) for t in prose[:12]]
    docs = table(spark, list(enumerate(prose + noise)))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))


@pytest.mark.parametrize("group", [1000, 1])
def test_removed_repeats_equal_string_counts(spark, group):
    rnd = random.Random(group)
    parts = ["".join(rnd.choice("abcdé") for _ in range(rnd.choice([5, 30, 60]))) for _ in range(12)] + ["a" * 40, "xy" * 30]
    texts = ["".join(rnd.choice([*parts, str(rnd.random())]) for _ in range(rnd.randint(0, 8))) for _ in range(80)]
    texts += texts[:3]
    data = [t.encode() for t in texts]
    counts = Counter(d[i : i + 20] for d in data for i in range(len(d) - 19))
    result = repeats.remove_repeats(table(spark, [*enumerate(texts), (None, None)]), 20, 7, group)
    kept = {r.doc_id: bytes(r.kept) for r in result.collect()}
    for i, d in enumerate(data):
        gone = {j for p in range(len(d) - 19) if counts[d[p : p + 20]] > 1 for j in range(p, p + 20)}
        assert kept[i] == bytes(b for j, b in enumerate(d) if j not in gone)
    assert kept[None] == b""


def test_many_crowded_anchors_are_joined_by_shuffle(spark, monkeypatch):
    rnd = random.Random(11)
    passage = "".join(rnd.choices("abcdef", k=30))
    rows = [(i // 2, f"{rnd.random()}{passage}{rnd.random()}") for i in range(40)]

    def kept():
        return sorted(tuple(r) for r in repeats.remove_repeats(table(spark, rows), 20, 7, 2).collect())

    expected = kept()
    assert all(r[2] >= 30 for r in expected)
    monkeypatch.setattr(repeats, "HOT_KEYS", 0)
    assert kept() == expected


def test_texts_stay_in_place_when_repeats_are_removed(spark):
    docs = table(spark, [(i, f"{i} a passage that all have in common") for i in range(20)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repeats.remove_repeats(docs, 20, 7)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in plan


def test_suffixes_are_in_order():
    rnd = random.Random(2)
    for _ in range(300):
        text = bytes(rnd.choice(b"abc") for _ in range(rnd.randint(0, 50)))
        assert repeats.suffix_order(text, 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", "One", "one two", "One two  three\tfour one two three", "é è ê ë"):
        words = text.replace("O", "o").split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


def test_near_links_connect_what_is_near(spark):
    rnd = random.Random(4)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(6):
            p ^= sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 3, 4])))
            prints.add(p)
    group = {p: p for p in prints}

    def root(p):
        return p if group[p] == p else root(group[p])

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                group[root(a)] = root(b)
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"))
    found = {r.vertex: r.component for r in simhash.connected_components(links).collect()}
    sets = Counter(root(p) for p in prints)
    assert sorted(Counter(found.values()).values()) == sorted(n for n in sets.values() if n > 1)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = table(spark, [(3, text), (2, text.upper()), (2, text.upper()), (9, "something else entirely here"), (None, None), (5, "")])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 9]
    assert simhash.near_duplicate_report(docs.limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a b " * n for n in (0, 3, 200, 700, 2000)] + ["é<|endoftext|>  x\n y", None]
    rows = packing.pack_documents(table(spark, list(enumerate(texts))).coalesce(1), path).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == [*other.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= packing.ROOM


def test_chat_texts_survive_control_strings():
    # These turns are made up for the test.
    parts, rnd = ["<", "s>", "</s>", "\\", "[INST]", "[/INST]", "a", "0", "1", "\n"], random.Random(6)
    for size in [1, 2, 3] * 100 + [40]:
        turns = [(rnd.choice(["user", "assistant"]), "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 7)))) for _ in range(size)]
        done = chat.render(turns)
        assert chat.read_marked_turns(done.text) == turns
        assert [chat.unescape(done.text[a:b]) for a, b in done.contents] == [t for _, t in turns]
    assert chat.render([("a", "x"), ("b", "y")], lambda turns: f"{len(turns)} turns").rewrites_history


def test_every_prefix_of_a_long_conversation_is_rendered():
    turns = [("user", f"made up {i}") for i in range(60)]

    def marks_forty(turns):
        return ("!" if len(turns) == 40 else "") + chat.marked_turns(turns)

    assert chat.render(turns, marks_forty).rewrites_history
    assert not chat.render(turns[:39], marks_forty).rewrites_history


def test_toxic_words_are_learnt_and_folded(spark):
    rnd = random.Random(8)
    texts = [" ".join(rnd.choice(["river", "stone", "garden", "walked"]) for _ in range(40)) for _ in range(400)]
    texts = [t + " blargh you" * (i % 4 == 0) for i, t in enumerate(texts)]
    docs = table(spark, list(enumerate(texts)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    new = table(spark, [(1, "river stone bl4rgh you garden"), (2, "river stone garden"), (3, None)])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(new, model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3])


def test_license_notices_are_found(spark):
    rows = [(1, "Some words.\nReleased under the MIT License."), (2, "The terms of the work."), (3, None), (4, "")]
    found = licenses.license_report(table(spark, rows)).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT")]


def test_wrapped_license_headers_are_found(spark):
    headers = {
        "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
        "Apache-2.0": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.""",
    }
    rows = [(i, f"Some words.\n\n{text}\n\nOther words.") for i, text in enumerate(headers.values())]
    found = licenses.license_report(table(spark, rows)).collect()
    assert {(r.doc_id, r.license) for r in found if r.license != "unknown"} == set(enumerate(headers))


def test_neighbouring_licenses_are_told_apart(spark):
    notices = {
        "Licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "You can redistribute it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation; either version 2.1 of the License, or any later version.": {"LGPL-2.1"},
        "Licensed under the GNU Affero General Public License, version 3.": {"AGPL-3.0"},
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "Licensed under a Creative Commons Attribution 4.0 International License.": {"CC-BY-4.0"},
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": {"CC-BY-NC-4.0"},
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 4.0 International License.": {"unknown"},
        "Licensed under the Apache License, Version 1.1.": {"unknown"},
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted.": {"BSD"},
        "Licensed under either of the Apache License, Version 2.0 or the MIT License.": {"Apache-2.0", "MIT"},
    }
    found = licenses.license_report(table(spark, list(enumerate(notices)))).collect()
    got = [{r.license for r in found if r.doc_id == i} for i in range(len(notices))]
    assert got == list(notices.values())


def test_short_and_unlisted_notices_are_found(spark):
    notices = {
        "Distributed under the ISC License": "unknown",
        "SPDX-License-Identifier: ISC": "unknown",
        "MIT License": "MIT",
        "SPDX-License-Identifier: MIT": "MIT",
        "Released under GPLv3.": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0",
    }
    plain = ["The stone in the river was old.", "They walked to the garden."] * 20
    rows = list(enumerate([*notices, *plain]))
    found = licenses.license_report(table(spark, rows)).collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate(notices.values()))


def test_secret_scan_time_stays_in_proportion():
    # These credentials are made up for the test.
    scan, rnd = secrets.Scanner(), random.Random(9)
    parts = ["eyJ", ".", "token=", "ab12", "x", "AKIA", " ", "é", "gho_", "ffffffffffffffff"]
    for _ in range(60):
        text = "".join(rnd.choices(parts, k=400))
        found = {(kind, start, end) for start, kind, end in scan.spans(text)}
        expected = set()
        for rule in secrets.RULES:
            for m in re.finditer(rule.pattern, text):
                first = next(e for e in range(m.start() + 1, m.end() + 1) if re.fullmatch(rule.pattern, text[m.start() : e]))
                if m.end() - first + 1 >= rule.tail:
                    expected.add((rule.kind, m.start(), m.end()))
        assert found == expected
    started = time.perf_counter()
    assert scan.spans("token=abcdefghijkl " + "eyJ" * 20_000) == [(0, "assign", 18)]
    assert len(scan.spans("0123456789abcdef " * 20_000)) == 20_000
    assert time.perf_counter() - started < 10


def test_quality_report_of_texts_without_words(spark):
    prose = " ".join(f"w{i}ord" for i in range(60))
    docs = table(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "#"), (5, prose), (6, "same line\n" * 3 + prose)])
    rows = {r.doc_id: tuple(r)[1:8] for r in quality.quality_report(docs).collect()}
    nothing = (0, 0, 0, 0, 0, True, False)
    assert rows[1] == rows[2] == rows[3] == nothing
    assert rows[4] == (1, 1, 1, 0, 0, True, False)
    assert rows[5] == (60, len(prose) - 59, 0, 0, 0, False, True)
    assert rows[6][:6] == (66, len(prose) - 59 + 24, 0, 2, 6, False)
    assert quality.quality_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "a" * 1_000_000, " \n" * 200_000])
def test_long_runs_of_one_character_are_packed(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    other = Tokenizer.from_file(f"{path}.json")
    assert np.frombuffer(packing.token_ids(text, path), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids
