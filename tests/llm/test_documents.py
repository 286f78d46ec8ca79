"""Quality, benchmark passages, licenses, url verdicts and web archives on small made-up rows."""

import gzip
import random

import numpy as np
import pytest

from leadline.llm import quality, shingles, warc
from leadline.llm.contamination import BenchmarkIndex, benchmark_passages, without_benchmark
from leadline.llm.license_templates import WordAutomaton, license_statements, words_of
from leadline.llm.link_trust import judged_urls
from leadline.llm.quality import fit_quality, keep_quality, score_quality

WORDS = "time year people way day man thing woman life child world school state family student group country problem".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n)) + "."


def test_quality_is_learned_from_document_labels(spark):
    rng = random.Random(2)
    # made-up documents; a bad one has one junk passage among good ones
    junk = lambda: " ".join("$$" + w.upper() + "!!" for w in rng.choices(WORDS, k=60))
    rows = [(i, prose(rng, 150) + ("" if i % 2 else junk()) + prose(rng, 150), i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(400, None), (401, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:300]] + [(None, 1), (5000, 0), (3, None)],
                                   "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 1) for i in range(300, 400)]) > 0.95
    kept = {r.doc_id for r in keep_quality(docs, model, 0.5).collect()}
    assert kept == {i for i, s in scores.items() if s >= 0.5}
    nothing = fit_quality(docs, labels.where("quality = 1"))
    assert {r.score for r in score_quality(docs, nothing).collect()} == {1.0}
    assert score_quality(docs.where("false"), model).count() == 0


def test_quality_is_learned_from_whole_documents(spark, monkeypatch):
    rng = random.Random(8)
    texts = [prose(rng, n) for n in (9000, 20, 3000, 6000, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "fit", lambda found, _: [len(d) for d in found])
    sizes = [len(quality.passages(t)) for t in texts]
    assert sizes[0] > 80 and fit_quality(docs, labels) == sizes
    monkeypatch.setattr(quality, "TRAINING_PASSAGES", sum(sizes) - 1)
    some = fit_quality(docs, labels)
    assert len(some) == 4 and set(some) < set(sizes)


def test_long_texts_are_taken_in_pieces(monkeypatch):
    rng = random.Random(12)
    texts = ["", "ab", "x" * 1025, "é" * 600, *["".join(rng.choices("ab \n", k=k)) * 3 for k in (5, 170, 341, 900)]]
    whole = [(quality.passages(t), shingles.word_hashes(t)) for t in texts]
    monkeypatch.setattr(quality, "PIECE", 1)
    monkeypatch.setattr(shingles, "PIECE", 3)
    for text, (rows, hashes) in zip(texts, whole):
        assert np.array_equal(quality.passages(text), rows) and np.array_equal(shingles.word_hashes(text), hashes)


def test_passages_are_found_with_few_edits_only(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, 25)) for i in range(20)] + [(20, "too short"), (21, None), (None, "no id")]
    edited = list(items[1][1])
    for k in (20, 60, 90):
        edited[k] = "#x"
    clean = [prose(rng, 200) for _ in range(20)]
    texts = ["Éa " + clean[0] + " " + items[0][1].upper().replace(" ", "\n ") + clean[1], clean[2] + "".join(edited) + clean[3],
             items[2][1] + items[2][1], items[3][1][:70], "too short", None, "", *clean[4:]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(benchmark_passages(docs, benchmark).collect())
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 0), (1, 1), (2, 2), (2, 2), (4, 20)]
    assert found[0].edits == 0 and found[1].edits > 0
    assert texts[0][found[0].start:found[0].end].lower().split() == items[0][1].strip(".").split()
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, *range(5, len(texts))}
    assert benchmark_passages(docs, benchmark.where("false")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 9, 10, 15, 39, 40, 41, 400])
def test_exact_copies_of_items_of_any_length_are_found(size):
    rng = random.Random(size)
    item = "".join(rng.choices("abcde fgh", k=size + 2)).strip() or "a"
    index = BenchmarkIndex([(7, item), (8, "?!")], 0.05)
    for before, after in (("", ""), ("Xyz, ", ""), ("", ".\nxyz"), ("É (", ")"), ("...", "...")):
        text = before + item.upper() + after
        assert (7, len(before), len(before) + len(item), 0) in [
            (i, a, b, edits) for i, a, b, edits in index.matches(text)], text
    if size < 40:
        assert not index.matches("x" + item + "x")


def test_passages_equal_a_plain_edit_distance_search():
    """On made-up texts: an item is found just where a plain alignment needs no more edits than allowed."""
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    rng, found = random.Random(6), 0
    for _ in range(150):
        item = "".join(rng.choices("abcdefgh", k=rng.choice((60, 110, 170))))
        copy = list(item)
        for _ in range(rng.randrange(13)):
            k = rng.randrange(len(copy))
            copy[k] = rng.choice(["", "x", copy[k] + "y"])
        text = "".join(rng.choices("abcdefgh", k=rng.randrange(30))) + "".join(copy) + "".join(rng.choices("abcdefgh", k=rng.randrange(30)))
        index = BenchmarkIndex([(1, item)], 0.05)
        edits, budget = plain(item, text), index.items[0][2]
        assert [m[3] for m in index.matches(text)] == ([edits] if edits <= budget else []), (item, text)
        found += edits <= budget
    assert 30 < found < 120


def test_templates_accept_optional_and_replaceable_words():
    automaton = WordAutomaton()
    automaton.add("licensed under [the] <name:1-2> license [version 2]", "x")
    match = lambda text: [m[:2] for m in automaton.matches(words_of(text))]
    assert match("It is Licensed, under the MIT license; version 2!") == [(2, 7)]
    assert match("licensed under some odd license version 3") == [(0, 5)]
    assert match("licensed under license") == match("licensed by the MIT license") == match("") == []
    for wrong in ("<a:1-2> license", "[all]", "[open", ""):
        with pytest.raises((ValueError, IndexError)):
            WordAutomaton().add(wrong, "x")


def test_license_phrases_are_counted_everywhere(spark):
    texts = ["CC BY x cc-by", "All rights reserved. all  rights\nreserved", "This work is licensed under the GNU General Public "
             "License, version 3.", None, "", "allé rights reserved", "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [tuple(r)[1:7] for r in sorted(license_statements(docs).collect())]
    assert rows == [(5, 2, 0, 3, "cc-by", "cc-by"), (6, 2, 0, 3, "reserved", "reserved"), (12, 1, 7, 7, "gpl", "gpl,gpl-3.0"),
                    (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (3, 0, None, None, "", ""),
                    (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0")]


GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
       "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
SOFTWARE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
# usual notices, each with a word that the license cannot do without
NOTICES = [
    ("apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");', "Apache"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            'files (the "Software"), to deal in the Software without restriction, including', "charge"),
    ("isc", SOFTWARE + ", provided that the above copyright notice and this permission notice appear in all copies.", "appear"),
    ("0bsd", SOFTWARE + '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR', "PROVIDED"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:", "binary"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission.", "endorse"),
    ("gpl-3.0", GNU.format("General Public License", 3), "Public"), ("gpl-2.0", GNU.format("General Public License", 2), "terms"),
    ("lgpl-3.0", GNU.format("Lesser General Public License", 3), "Lesser"),
    ("lgpl-2.1", GNU.format("Lesser General Public License", 2.1), "2.1"),
    ("agpl-3.0", GNU.format("Affero General Public License", 3), "Affero"),
    ("agpl-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007", "AFFERO"),
    ("gfdl-1.3", "under the terms of the GNU Free Documentation License, Version 1.3", "Documentation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", "Eclipse"),
    ("eupl-1.2", "EUROPEAN UNION PUBLIC LICENCE v. 1.2", "UNION"),
    ("cddl-1.0", "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0", "DEVELOPMENT"),
    ("ms-pl", "Microsoft Public License (Ms-PL)", "Public"), ("bsl-1.0", "Boost Software License - Version 1.0", "Boost"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for "
             "any damages arising from the use of this software.", "liable"),
    ("artistic-2.0", "The Artistic License 2.0", "Artistic"), ("ofl-1.1", "SIL OPEN FONT LICENSE Version 1.1", "FONT"),
    ("postgresql", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and "
                   "without a written agreement is hereby granted", "agreement"),
    ("unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered"),
    ("cc0-1.0", "CC0 1.0 Universal", "CC0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", "Attribution"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License", "ShareAlike"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", "NC"),
]


def test_usual_notices_are_found_and_changed_ones_are_not(spark):
    texts = [f"Some code. {notice} More." for _, notice, _ in NOTICES]
    texts += [f"Some code. {notice.replace(word, 'other', 1)} More." for _, notice, word in NOTICES]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = [r.labels.split(",") for r in license_statements(docs).orderBy("doc_id").collect()]
    for k, (label, notice, _) in enumerate(NOTICES):
        assert label in found[k] and label not in found[k + len(NOTICES)], notice
    assert len({label for label, *_ in NOTICES}) > 20
    assert license_statements(docs.limit(0)).count() == 0


def test_urls_are_judged_by_rule_then_by_links(spark):
    link = '<a href="https://{}/">x</a>'.format
    pages = [(1, "http://A.Example.com/en/1?x", None), (2, "https://www.example.com/en/", ""), (3, "http://x.com/de#t", link("friend.org")),
             (4, "http://bad.net/es/1", None), (5, "http://crony.org/", link("bad.net")), (6, "http://friend.org/a", None),
             (7, None, None), (8, "no host", None), (9, "ftp://notcom/x", None), (10, "http://com", None)]
    got = {r.page_id: r for r in judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.rule, r.verdict) for i, r in got.items()} == {
        1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("com/", "allow"), 4: ("net/es/", "block"),
        5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow")}
    assert (got[1].host, got[1].path, got[3].path, got[7].host, got[8].path) == ("a.example.com", "/en/1", "/de", "", "")
    assert got[6].trust > 0 and got[5].distrust > 0


def test_distrust_reaches_hosts_many_links_away(spark):
    # made-up hosts; each links to the one before, the first to a blocked one
    pages = [(0, "http://h0.net/es/", None)] + [(i, f"http://h{i}.org/", f'<a href="http://h{i - 1}.{"org" if i > 1 else "net"}/">')
                                                for i in range(1, 15)]
    got = judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == dict.fromkeys(range(15), "block")
    assert all(abs(r.distrust - 0.15 * 0.85**r.page_id) < 1e-9 for r in got)


def test_archives_give_the_pages_back(spark, tmp_path):
    tricky = "<p>\r\n\r\nWARC/1.1\r\n é</p>"
    pages = [(1, "http://a/ b", tricky), (2, None, "x"), (3, "http://c", "x"), (4, "http://d", None), (5, "http://e", ""), (6, "http://f", tricky + " ")]
    df = spark.createDataFrame([*pages, pages[0], (None, "http://g", "x")], "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "archives"))
    rows = warc.read_captures(spark, str(tmp_path / "archives")).collect()
    assert len(rows) == 7
    by_page = {r.metadata.fields.get("page-id"): r for r in rows}
    for page, text in (("1", tricky), ("3", "x"), ("5", ""), ("6", tricky + " "), (None, "x")):
        assert by_page[page].response.payload.decode() == text and by_page[page].response.intact
        assert by_page[page].request.concurrent_to == by_page[page].response.record_id
    assert by_page["2"].response.type == by_page["4"].response.type == "revisit"
    assert by_page["2"].response.refers_to == by_page["3"].response.record_id
    assert by_page["2"].response.payload_digest == by_page["3"].response.payload_digest
    assert by_page["4"].metadata.fields["refers-to-page"] == "5" and by_page["2"].response.payload_bytes == 1
    names = [p for p in (tmp_path / "archives").iterdir() if p.name.endswith(".gz")]
    assert all(gzip.open(p).read(8) == b"WARC/1.1" for p in names)
    warc.remove_archives(spark, str(tmp_path / "archives"))
    assert not (tmp_path / "archives").exists()
