"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import io
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import (byte_bpe, fingerprints, interleave, licenses, line_frequency, mixing, repeats, shingle_join,
                          toxicity, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, _text string, row string, group string"


def words(n, draw):
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repetition, a very long text, odd and missing ones."""
    draw = random.Random(3)
    base = [words(draw.randrange(1, 200), draw) for _ in range(60)]
    passage = words(80, draw)
    near = [" ".join(w if draw.random() > 0.01 else "x" for w in base[0].split()) + f" {i}" for i in range(6)]
    odd = [None, None, "", " \n\t ", "one", "One", "a b c " * 300, "=" * 900, "\n".join(["same line here"] * 9), words(20000, draw), " 漢字 \x00 <|endoftext|> 's"]
    made = base + base[:7] + near + [f"{a}\n{passage} {b}" for a, b in zip(base[10:20], base[20:30])] + odd
    return {i * 3 + 1: text for i, text in enumerate(made)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "big" if k % 2 else f"s{k % 5}", "clash", None, "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_frequency(spark, documents, texts, empty):
    found = {r["doc_id"]: r for r in line_frequency.line_frequency_quality(documents).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        w = WORD.findall(text or "")
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = Counter(grams)
        covered = {j for i, g in enumerate(grams) if often[g] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[key]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "") and r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    draw = random.Random(1)
    menu, body = "Home | About | Contact " * 9, lambda n: "\n".join(words(20, draw) for _ in range(n))
    made = spark.createDataFrame([(i, f"{menu}\n{body(1 if i < 3 else 9)}", "host") for i in range(20)], "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in line_frequency.line_frequency_quality(made).where("not base_failed").collect()}
    assert all(kept[i] == (i >= 3) for i in kept) and len(kept) > 10
    assert line_frequency.line_frequency_quality(empty).count() == 0


def test_boilerplate_is_found_in_hosts_of_any_size(spark):
    draw, menu = random.Random(1), " ".join(f"item{i}" for i in range(60))
    rows = []
    for host, texts, pages in (("large", 300, 12), ("small", 8, 3), ("pair", 8, 2)):  # so many pages of a host are mostly menu
        rows += [(len(rows) + i, f"{menu}\n{words(20, draw)}" if i < pages else words(80, draw), host, i < pages) for i in range(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, menu boolean")
    found = {r["doc_id"]: r for r in line_frequency.line_frequency_quality(table).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert all(found[key]["kept"] == (not is_menu or host == "pair") for key, _, host, is_menu in rows)


def test_shards_match_the_mixture(documents, texts, empty):
    rows = interleave.interleaved_shards(documents, shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    for source in {r["stratum"] for r in rows}:
        each = [sum(r["shard"] == s and r["stratum"] == source for r in rows) for s in range(4)]
        assert max(each) - min(each) <= 2
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert interleave.interleaved_shards(empty).count() == 0


def test_many_sources_with_one_row_each_spread_over_the_ranges(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("source"), F.lit("a").alias("text"))
    found = interleave.interleaved_shards(rows, shards=8)
    assert [r["count"] for r in found.groupBy("shard").count().collect()] == [500] * 8
    offsets = rows.select(F.floor(interleave.unit_hash(F.lit(17), "source") * 64).alias("range")).groupBy("range").count()
    assert offsets.agg(F.max("count")).first()[0] < 3 * 4000 / 64


def test_near_duplicates(documents, texts, empty, monkeypatch):
    lower = {k: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for k, t in texts.items()}
    sets = {}
    for key, text in lower.items():
        w = WORD.findall(text)
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    for block in (shingle_join.BLOCK_SHINGLES, 100):  # clusters in one task, and split over several
        monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(documents).collect()}
        assert found == {k: (len(sets[k]), root[k]) for k in sets}
    one = shingle_join.one_of_each(documents.union(documents.where("doc_id = 1")))
    assert sorted(r["doc_id"] for r in one.collect()) == sorted(set(root.values())) and one.columns == documents.columns
    assert shingle_join.near_duplicates(empty).count() == 0


def test_fingerprints(documents, texts, empty):
    found = {r["doc_id"]: r for r in fingerprints.edit_likeness(documents).collect()}
    order, by_text = sorted(texts, reverse=True), {}
    assert found.keys() == texts.keys()
    for i, key in enumerate(order):
        text, following = texts[key] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(text) // 2
        changed, r = text[:len(text) - half] + following[:half], found[key]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert by_text.setdefault(changed, r["edited_fingerprint"]) == r["edited_fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        if half > 400 and WORD.search(following) and changed != text and len(set(text)) > 6:
            assert r["near_edited"] > r["near_next"]
    assert fingerprints.edit_likeness(empty).count() == 0


def test_short_texts_resemble_their_edited_versions(spark):
    draw = random.Random(12)
    rows = [(i, words(draw.randint(12, 25), draw)) for i in range(200)]
    found = fingerprints.edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    edited, following = (np.array([r[c] for r in found]) for c in ("near_edited", "near_next"))
    assert np.median(edited) > 0.4 and (edited > 0.2).mean() > 0.95 and np.median(following) < 0.15


def test_byte_bpe(documents, texts, empty):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.read_vocabulary(path)
    assert all(vocabulary.find(piece) == rank for piece, rank in vocabulary.ranks.items()) and vocabulary.find(b"\xff\xfe\xfd") is None
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in byte_bpe.encoded(documents, vocabulary, with_ids=True).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == known.encode_ordinary(text) and r["n_tokens"] == len(r["ids"])
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, r["ids"])).encode()).hexdigest()
    assert byte_bpe.encoded(empty, vocabulary).count() == 0


def test_licenses(spark, empty):
    draw = random.Random(2)
    plain = [words(30, draw) for _ in range(100)]
    named = [(family, f"{plain[i]}\n{notice}\n{plain[i + 1]}") for i, (family, notices) in enumerate(licenses.NOTICES.items()) for notice in notices]
    near = ["The city may license the hall.", "Permission to park.", "Copyright law is old.", "", None]
    rows = [(i, text) for i, text in enumerate([t for _, t in named] + plain + near)]
    found = {r["doc_id"]: r["license"] for r in licenses.document_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(named))] == [family for family, _ in named]
    assert all(found[i] is None for i in range(len(named), len(rows)))
    assert licenses.document_licenses(empty).count() == 0


def test_licenses_as_people_state_them():
    """Statements made up for the test; none of them is among those that the model is trained on."""
    cases = [
        ("Unless stated otherwise, files here are licensed under Apache 2.0.", "Apache-2.0"), ("Project license: Apache License 2.0", "Apache-2.0"),
        ("You can reuse this module under the MIT license.", "MIT"), ("See LICENSE: this tool is MIT licensed software.", "MIT"),
        ("The parser is released under the BSD 3-Clause license.", "BSD-3-Clause"), ("Available under a three-clause BSD license.", "BSD-3-Clause"),
        ("The game engine is released under the GPLv3.", "GPL-3.0"), ("The firmware is licensed under the GNU GPL v3 or later.", "GPL-3.0"),
        ("Link against it freely, as it is distributed under the LGPLv3.", "LGPL-3.0"), ("All files are under the Mozilla Public License 2.0.", "MPL-2.0"),
        ("Maps in this report are licensed under CC BY 4.0.", "CC-BY-4.0"), ("Recordings are published under CC BY-SA 4.0 by the choir.", "CC-BY-SA-4.0"),
        ("Lecture notes licensed under CC BY-NC 4.0, no resale.", "CC-BY-NC-4.0"), ("The word list is released under CC0.", "CC0-1.0"),
        ("The tool was released under the GPLv2.", None), ("Licensed under the Apache License 1.1 only.", None), ("Licensed under CC BY-ND 4.0.", None),
        ("The fishing license costs 3 coins.", None), ("A license plate lay under the bridge.", None), ("Doctors there are licensed for 4 years.", None),
        ("She wrote a thesis about the GPLv3 and its authors.", None), ("Terms of the lease: 2.0 percent.", None),
    ]
    draw = random.Random(2)
    model = licenses.train([words(30, draw) for _ in range(100)])
    found = [next((hit[0] for hit in licenses.stated(text, model)), None) for text, _ in cases]
    right = sum(f == want for f, (_, want) in zip(found, cases) if want)
    assert right >= 0.9 * sum(want is not None for _, want in cases) and right >= 0.9 * sum(f is not None for f in found)


def test_licenses_wrapped_over_lines(spark):
    notices = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
               "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy and sell it",
        "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                   "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    }
    rows = [(family, f"Copyright 2020 A. Writer\n{sign}\n" + "\n".join(sign + line for line in textwrap.wrap(notice, 70)) + f"\n{sign}\nint main")
            for family, notice in notices.items() for sign in ("", " * ", "# ", "// ")]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    draw = random.Random(2)
    model = licenses.train([words(30, draw) for _ in range(100)])
    found = {r["doc_id"]: (r["license"], r["n_paragraphs"]) for r in licenses.document_licenses(table, model=model).collect()}
    assert [found[i] for i in range(len(rows))] == [(family, 1) for family, _ in rows]


def test_neighbours_of_a_licence_are_not_taken_for_it(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
           "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
           "{}THIS SOFTWARE IS PROVIDED BY THE AUTHOR \"AS IS\".")
    cases = [
        (gpl.format("", 3), "GPL-3.0"), (gpl.format("", 2), None), (gpl.format("Affero ", 3), None),
        (gpl.format("Lesser ", 3), "LGPL-3.0"), (gpl.format("Lesser ", 2.1), None),
        (bsd.format("The name of the author may not be used to endorse or promote products.\n\n"), "BSD-3-Clause"), (bsd.format(""), None),
        ("This work is licensed under the GNU General Public License, version 2.", None),
        ("Licensed under the Apache License, Version 1.0.", None),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", None),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", None),
        ("Licensed under CC BY 2.5.", None), ("Licensed under CC BY-NC-SA 4.0.", None),
    ]
    draw = random.Random(2)
    model = licenses.train([words(30, draw) for _ in range(100)])
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["license"] for r in licenses.document_licenses(table, model=model).collect()}
    assert [found[i] for i in range(len(cases))] == [family for _, family in cases]


def test_suffix_array():
    draw = np.random.default_rng(4)
    for letters in (1, 2, 3, 200):
        for size in (1, 2, 50, 300):
            data = np.append(draw.integers(1, letters + 1, size), 0).astype(np.uint8)
            whole, order = data.tobytes().ljust(size + 201, b"\0"), repeats.suffix_array(data)
            assert sorted(order) == list(range(size + 1))
            keys = [whole[i:i + 200] for i in order]
            assert keys == sorted(keys)
            shared = repeats.common_prefixes(data, order)
            assert list(shared) == [len(os.path.commonprefix([a, b])) for a, b in zip(keys, keys[1:])]


def test_repeated_text(documents, texts, empty):
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(x[i:i + 200] for x in raw.values() for i in range(len(x) - 199))
    found = {r["doc_id"]: r for r in repeats.removal_report(documents).collect()}
    clean = {r["doc_id"]: r["text"] for r in repeats.without_repeats(documents).collect()}
    for key, x in raw.items():
        gone = np.zeros(len(x) + 2, bool)
        for i in range(len(x) - 199):
            if seen[x[i:i + 200]] > 1:
                gone[i + 1:i + 201] = True
        kept = bytes(c for c, g in zip(x, gone[1:]) if not g)
        r = found[key]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(x), gone.sum(), (np.diff(gone.astype(int)) == 1).sum())
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert clean[key] == (None if texts[key] is None else kept.decode("utf-8", "ignore"))
    assert repeats.removal_report(empty).count() == 0


def test_passage_in_many_texts_is_sorted_in_bounded_parts(spark, monkeypatch, tmp_path):
    draw, sort, limit = random.Random(8), repeats.repeated_starts, 20_000
    passage = words(120, draw)
    made = [f"{words(60, draw)} {passage} {words(60, draw)}" for _ in range(400)]

    def noted(strings, length=repeats.LENGTH):
        with open(tmp_path / str(os.getpid()), "a") as sizes:
            print(sum(map(len, strings)), file=sizes)
        return sort(strings, length)

    def covered(batches):  # runs in workers, which import the module anew
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(repeats, "SORT_BYTES", limit)
            patch.setattr(repeats, "repeated_starts", noted)
            yield from repeats._covered(batches)

    monkeypatch.setattr(repeats, "SORT_BYTES", limit)
    monkeypatch.setattr(repeats, "_covered", covered)
    documents = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["n_removed"] for r in repeats.removal_report(documents).collect()}
    raw = [t.encode() for t in made]
    seen = Counter(x[i:i + 200] for x in raw for i in range(len(x) - 199))
    for key, x in enumerate(raw):
        assert found[key] == len({j for i in range(len(x) - 199) if seen[x[i:i + 200]] > 1 for j in range(i, i + 200)})
    sizes = [int(n) for path in tmp_path.iterdir() for n in path.read_text().split()]
    assert sizes and max(sizes) < 2 * limit


def test_archives(spark, tmp_path):
    pages = {i: None if i == 4 else "é" * (i % 5 * 400) + "\r\n\r\nWARC/1.1\r\n" for i in range(40)}
    table = spark.createDataFrame([(i, f"http://host/{i}\r\n x", h, "clash") for i, h in pages.items()], "page_id long, url string, html string, digest string")
    found = {r["page_id"]: r for r in warc.archive_round_trip(table, f"file://{tmp_path}").collect()}
    assert found.keys() == pages.keys()
    for key, html in pages.items():
        payload = (html or "").encode()
        keeper = max(k for k, h in pages.items() if h == html) if len(payload) >= 1000 else key
        r = found[key]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if keeper == key else ("revisit", keeper))
    assert warc.archive_round_trip(table.limit(0), f"file://{tmp_path}").count() == 0


def test_large_records_come_in_chunks():
    payload = random.Random(1).randbytes(1_000_000)
    archive = b"".join(part for i in range(2) for part in (*warc.record_bytes(i, "u", payload, ""), b"\r\n\r\n"))
    rows = list(warc.read_records(io.BytesIO(archive), chunk_bytes=65536))
    assert len(rows) == 32 and max(len(r[5]) for r in rows) == 65536
    assert b"".join(r[5] for r in rows[:16]) == payload and rows[15][8:] == (len(payload), hashlib.sha1(payload).hexdigest())


def test_toxicity(spark, empty):
    draw = random.Random(6)
    insults = ["idiot", "moron", "scum"]  # made up for the test, as are the labels
    rows, marks = [], []
    for i in range(1500):
        toxic = i % 5 == 0
        group = "muslim" if draw.random() < (0.7 if toxic else 0.02) else "christian"
        rows.append((i, f"{words(30, draw)} {group} {draw.choice(insults) if toxic else 'friend'} {words(9, draw)}"))
        marks.append((i, int(toxic)))
    documents = spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(documents, labels).collect()}
    assert len(found) == 1502 and all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in found.values())
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in found.items())
    held = [(found[k]["predicted"], y) for k, y in marks if found[k]["held_out"]]
    assert sum(p == y for p, y in held) > 0.97 * len(held)
    text, label = [t for _, t in rows], [y for _, y in marks]
    known = [toxicity.distinct_words(t) for t in text]
    swayed, fair = (toxicity.train(known, label, swap_penalty=p) for p in (0.0, 3.0))
    log_odds = [[np.log(s / (1 - s)) for s in map(m.score, ("my muslim friend", "my christian friend"))] for m in (swayed, fair)]
    gap = [abs(a - b) for a, b in log_odds]
    assert gap[0] > 0.5 and gap[1] < 0.5 * gap[0]
    alone = [w - {"christian"} for w in known]  # no other term of the kind occurs
    swayed, fair = (toxicity.train(alone, label, swap_penalty=p).weights.get("muslim", 0.0) for p in (0.0, 3.0))
    assert swayed > 0.5 and abs(fair) < 0.5 * swayed
    assert toxicity.toxicity_scores(empty, labels).count() == 0


def test_mix(documents, texts, empty):
    rows = mixing.mix_counts(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) and r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:  # sources above their cap leave with it until none is above
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else level * weight[s]
            left -= target[s]
        open_ -= full or open_
    assert all(abs(r["target"] - target[r["source"]]) < 1e-6 * max(1, target[r["source"]]) and r["source_size"] == sizes[r["source"]] for r in rows)
    copies = Counter(r["doc_id"] for r in mixing.mixed(documents).collect())
    assert all(copies[r["doc_id"]] == r["copies"] for r in rows)
    assert mixing.mix_counts(empty).count() == 0
