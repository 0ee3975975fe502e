"""Corpus operators against brute force, exact round trips and held-out labels, on small texts made up for the tests."""

import collections
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from newsprism.llm import bpe, components, decontamination, host_rules, jobs, language_model, license_rules, ngram_trie, parity_join, repeated_spans, toxicity, url_lists, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    """Made-up words."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), draw.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, very long, repeated and nearly repeated texts."""
    long = prose(1, 20_000)
    near = [prose(2, 300).split() for _ in range(6)]
    for k, words in enumerate(near):
        words[40 * k] = f"changed{k}"
    return [None, "", " \n\t ", "one", "one two", "aé 漢字 'll 's\n\n  <|endoftext|> x", long, long[5000:9000], "same line of words\n" * 60,
            prose(3, 200), prose(3, 200), *map(" ".join, near), "a" * 500, "ab" * 300]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with a clashing extra column."""
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)


@pytest.mark.parametrize("runs_in_shard", [repeated_spans.RUNS_IN_SHARD, 1])
def test_repeated_spans_equal_brute_force(documents, texts, monkeypatch, runs_in_shard):
    monkeypatch.setattr(repeated_spans, "RUNS_IN_SHARD", runs_in_shard)
    found = {r.doc_id: r.found for r in repeated_spans.remove_repeats(documents).collect()}
    seen = set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        out = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            window = data[a: a + 100]
            if window in seen:
                out[a: a + 100] = True
            seen.add(window)
        assert found[k].kept == np.frombuffer(data, np.uint8)[~out].tobytes()
        assert found[k].n_removed == out.sum()
        assert found[k].n_spans == (np.diff(np.r_[0, out.astype(int)]) == 1).sum()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, texts, width, percent):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[k: k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    component, links = list(range(len(sets))), [0] * len(sets)
    for a, x in enumerate(sets):
        for b in range(a):
            if x and sets[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    found = parity_join.near_duplicates(documents.withColumnRenamed("doc_id", "id"), width, percent).collect()
    assert sorted((r.id, r.size, r.component, r.n_links) for r in found) == [(k, len(s), component[k], links[k]) for k, s in enumerate(sets)]


@pytest.mark.parametrize("part_bytes", [parity_join.PART_BYTES, 1])
def test_every_link_of_a_group_is_counted(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(parity_join, "PART_BYTES", part_bytes)
    words = prose(30, 300).split()
    texts = [" ".join([*words[:k], f"changed{k}", *words[k + 1:]]) for k in (40, 150, 260)]
    rows = list(enumerate([*texts, texts[0], prose(31, 300), None, None]))
    found = parity_join.near_duplicates(spark.createDataFrame([*rows, (None, texts[0])], "id long, text string")).collect()
    assert {(r.id, r.component, r.n_links) for r in found} == {*((k, 0, 3) for k in range(4)), *((k, k, 0) for k in (4, 5, 6)), (None, None, 0)}


def test_documents_with_a_common_passage_are_compared_in_bounded_parts(spark, monkeypatch):
    passage, sizes = prose(20, 50), []
    rows = [(k, f"{prose(100 + k, 60)} {passage}") for k in range(300)] + [(300 + k, f"{prose(100 + k, 60)} {passage} end") for k in range(0, 300, 7)]
    monkeypatch.setattr(parity_join, "PART_BYTES", 40 * parity_join.DOCUMENT_BYTES)
    meetings = parity_join._meetings

    def counted(*tables):
        found = meetings(*tables)
        sizes.extend(r["count"] for r in found.groupBy("low", "high").count().collect())
        return found

    monkeypatch.setattr(parity_join, "_meetings", counted)
    found = parity_join.near_duplicates(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.id: r.component for r in found} == {k: k - 300 if k >= 300 else k for k, _ in rows}
    assert max(sizes) < 160


def test_components_of_stars_chains_and_a_hub_with_the_largest_id(spark):
    edges = [(1000, k) for k in range(100, 200)] + [(k, k + 1) for k in range(300, 330)] + [(5, 5), (7, 6), (7, 6)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(k, 100) for k in [*range(100, 200), 1000]] + [(k, 300) for k in range(300, 331)] + [(6, 6), (7, 6)])


def test_encoding_equals_the_tokenizer_and_decodes(documents, texts):
    definition = bpe.read_tokenizer()
    whole = Tokenizer.from_str(definition)
    found = documents.select("doc_id", bpe.encode(definition)("text").alias("ids")).withColumn("back", bpe.decode(definition)("ids"))
    found = found.join(documents.select("doc_id", bpe.encode_and_decode(definition)("text").alias("both")), "doc_id")
    for row in found.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == whole.encode(text, add_special_tokens=False).ids
        assert row.back == text
        assert (row.both.ids, row.both.decoded) == (row.ids, text)


def test_text_counts_equal_plain_counting(documents, texts):
    for row in documents.select("doc_id", host_rules.text_counts("text").alias("c")).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        times = collections.Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
        inside = {j for k in range(len(words) - 7) if times[tuple(words[k: k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert tuple(row.c) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside))


def test_bad_host_condemns_its_documents(spark):
    rows = [(h, 100, 500, 0, 0, 90 if bad else 0) for h, share in (("good", 1), ("bad", 9), (None, 0)) for k in range(100) for bad in [k % 10 < share]]
    measured = spark.createDataFrame(rows, "source string, " + ", ".join(f"{c} long" for c in host_rules.COUNTS))
    kept = {r.source: r.n for r in host_rules.judge_documents(measured, "source").groupBy("source").agg(F.count_if("kept").alias("n")).collect()}
    assert kept == {"good": 90, "bad": 0, None: 100}


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    item = prose(7, 30)
    changed = item.split()
    changed[9] = changed[20] = "other"
    rows = [(1, f"{prose(8, 50)} {item.upper()} {prose(9, 50)}"), (2, " ".join(changed)), (3, prose(10, 200)), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_agreeing) for r in found} == {(1, 1, 30), (2, 1, 28)}


def test_long_benchmark_items_are_found_by_any_part(spark):
    item = prose(11, 3000)
    part = item.split()[2970:]
    rows = [(1, f"{prose(12, 5)} {' '.join(part)}"), (2, " ".join(item.split()[700:715])), (3, " ".join(item.split()[:9]))]
    found = decontamination.find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.n_words) for r in found} == {(1, 3000), (2, 3000)}


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame([("Bad.example", "spam", "add", 10), ("bad.example", "spam", "add", 12), ("bad.example", "spam", "remove", 20),
                                     ("good.example", "spam", "remove", 5)], "host string, list_name string, action string, dated int")
    captures = spark.createDataFrame([(1, "http://www.bad.example/x", 9), (2, "https://u@www.bad.example:80/x", 10), (3, "http://bad.example", 19),
                                      (4, "http://bad.example", 20), (5, "http://notbad.example/", 15), (6, None, 15), (7, "http://bad.example", None)],
                                     "page_id long, url string, fetched_at int")
    assert {r.page_id for r in url_lists.filter_captures(captures, entries).collect() if not r.allowed} == {2, 3}


def test_license_rules_need_their_sentences_in_order(spark):
    first, second = license_rules.SENTENCES["mit-grant"], license_rules.SENTENCES["mit-condition"]
    rows = [(1, f"Text.\n{first}.\nMore.\n{second}\nEnd"), (2, f"{second}\n{first}."), (3, "Licensed under the Apache License, Version 2.0."), (4, None), (5, "")]
    found = license_rules.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (3, "Apache-2.0")}


def test_complete_and_wrapped_licence_texts(spark):
    mit = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
    rows = [(1, mit), (2, apache), (3, gpl), (4, "Text.\nReleased under the\nMIT License.\nMore"), (5, "Released under the\nMIT License\nCopyright"),
            (6, "It was not released under the MIT License."), (7, mit.replace("\n", "\r\n"))]
    found = license_rules.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "Apache-2.0"), (3, "GPL-3.0-or-later"), (4, "MIT"), (5, "MIT"), (7, "MIT")}
    assert {r.doc_id: r.place for r in found}[4] == 1


def test_licence_sentences_out_of_order_and_reserved_rights(spark):
    known = license_rules.SENTENCES
    grant, source, binary, names = (f"{known[f'bsd-{x}'].rstrip('.')}." for x in ("grant", "source", "binary", "names"))
    texts = [f"{source} {grant} {binary} {source}", f"{binary} {grant} {source} {binary}", f"All rights reserved. {grant} {source} {binary}",
             "All rights reserved.", known["isc-grant"], f"Notice.\n\n{known['mpl-2']}", f"This library is free software; {known['lgpl-redistribute-2.1']}",
             None, "", f"{grant} {source} {binary} {names}"]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, license string")
    found = sorted((r.doc_id, r.license) for r in license_rules.find_licenses(rows.union(rows)).collect())
    assert found == [(1, "BSD-2-Clause"), (2, "BSD-2-Clause"), (3, "Proprietary"), (4, "ISC"), (5, "MPL-2.0"), (6, "LGPL-2.1-or-later"),
                     (9, "BSD-3-Clause")]


def test_monotone_sequence():
    for most in (1, 40, 3000):
        values = np.cumsum(np.random.default_rng(0).integers(0, most, 1000))
        assert (ngram_trie.Monotone(values)[np.arange(1000)] == values).all()


def plain_scores(texts, training):
    """Tokens, known ones, base score and trigram score of each text, counted with dictionaries."""
    tokens = [[*WORD.findall((t or "").lower()), "\n"] for t in texts]
    words, pairs, triples = collections.Counter(), collections.Counter(), collections.Counter()
    for some in (t for t, learned in zip(tokens, training, strict=True) if learned):
        words.update(some)
        pairs.update(zip(["\n", *some], some, strict=False))
        triples.update(zip(["\n", *some], some, some[1:], strict=False))
    n, distinct = sum(words.values()), len(words)
    once, twice = (sum(c == k for c in words.values()) for k in (1, 2))
    followed, different = collections.Counter(), collections.Counter()
    for (a, b, _), c in triples.items():
        followed[a, b] += c
        different[a, b] += 1
    discount = (once + 1) / (once + 2 * twice + 2)
    unseen = discount * distinct / max(1, once * (once - 1) / (2 * (twice + 1)))
    for some in tokens:
        base = score = 0
        for k, w in enumerate(some):
            base += np.log10((words[w] + 0.1) / (n + 0.1 * (distinct + 1)))
            before = some[k - 1] if k else "\n"
            p = (pairs[before, w] + language_model.PRIOR * (words[w] - discount if words[w] else unseen) / n) / (words[before] + language_model.PRIOR)
            if k:
                context = (some[k - 2] if k > 1 else "\n", before)
                if followed[context]:
                    p = (triples[*context, w] + different[context] * p) / (followed[context] + different[context])
            score += np.log10(p)
        yield len(some), sum(words[w] > 0 for w in some), n, base, score


def test_looking_up_very_many_words_takes_little_memory():
    n = 1 << 20
    trie = ngram_trie.Trie(np.arange(1000, dtype=np.uint64), np.full(1000, 3), np.repeat(np.arange(1000), 3), np.tile(np.arange(3, dtype=np.uint32), 1000), np.ones(3000, int))
    places, words_ = np.arange(n) % 1001 - 1, (np.arange(n) % 4).astype(np.uint32)
    tracemalloc.start()
    shares = trie.successors(places, words_)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ((shares < 65535) == ((places >= 0) & (words_ < 3))).all()
    assert peak < 64 * n


def test_language_model_equals_plain_counting(spark, texts, monkeypatch):
    """Over several blocks; rows without an id and with repeated ones get their own results."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 40_000)
    texts = [*texts, "one two three four", "four three two one", "One TWO three unseen"]
    training = [k % 2 == 0 or k > len(texts) - 4 for k in range(len(texts))]
    training[-1] = False
    ids = [None, None, 7, 7, *range(10, len(texts) + 6)]
    rows = spark.createDataFrame([(i, t, x, "x") for i, t, x in zip(ids, texts, training, strict=True)], "id long, text string, training boolean, score string")
    found = [(r.id is None, r.id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in language_model.score_texts(rows.repartition(3)).collect()]
    wanted = [(i is None, i or 0, *x) for i, x in zip(ids, plain_scores(texts, training), strict=True)]
    assert len(found) == len(wanted)
    for a, b in zip(sorted(found), sorted(wanted), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5])
        assert abs(a[6] - b[6]) <= a[2] * np.log10(2) / (2 * ngram_trie.STEPS) + 1e-9  # half a quantisation step a token
    by_text = {t: x[-1] for t, x in zip(texts, plain_scores(texts, training), strict=True)}
    assert by_text["one two three four"] != by_text["four three two one"]


def test_language_model_prefers_its_own_language(spark, data_root):
    """Held-out texts are likelier by their word order than by their words alone."""
    found = jobs.score_language(spark, os.path.join(data_root, "sf0.1"))
    better = found.groupBy("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.avg((F.col("score") > F.col("base_score")).cast("int")).alias("share"))
    assert all(r.score > r.base and r.share > 0.9 for r in better.collect())


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.score_toxicity, "toxic", 0.9), (jobs.score_quality, "quality", 0.95)])
def test_classifiers_on_held_out_labels(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isNotNull())
    found = job(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_toxicity_learns_from_2500_documents_a_class(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(toxicity, "labelled_texts", lambda *a: asked.append(a[-1]) or pa.table({"label": pa.array([], pa.int32()), "text": pa.array([], pa.string())}))
    toxicity.fit_toxicity(None, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert asked == [2500]


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert parity_join.near_duplicates(none).count() == 0
    assert repeated_spans.remove_repeats(none.withColumnRenamed("id", "doc_id")).count() == 0
    assert language_model.score_texts(none.withColumn("training", F.lit(True))).count() == 0


def test_common_blocks_are_found_in_packed_pieces():
    texts = [" ".join(f"w{n}" for n in range(k, k + 300)) for k in (0, 1, 5000)]
    batches = [pa.RecordBatch.from_pydict({"text": [t]}) for t in texts]
    pieces = [p for b in batches for p in parity_join._blocks(5, 80, 3)(iter([b]))]
    assert sum(p.nbytes for p in pieces) < 9 * 3 * 300  # 8 bytes a block, of which a set has fewer than shingles
    found = [parity_join._common_blocks(t) for t in (pa.Table.from_batches(pieces).filter(pc.field("shard") == k) for k in range(3)) if len(t)]
    codes = [b.column("code")[0].as_py() % (1 << 64) >> 32 for b in parity_join._codes(5)(iter([pa.RecordBatch.from_pydict({"id": [k], "text": [t]}) for k, t in enumerate(texts)]))]
    assert set(pa.concat_tables(found).column("begin").to_pylist()) == set(codes[:2])


def test_results_leave_a_batch_in_parts(spark, monkeypatch):
    texts = pa.array([f"some text number {k} " * 20 for k in range(600)])
    monkeypatch.setattr(toxicity, "TOKENS_AT_ONCE", 1000)
    monkeypatch.setattr(toxicity, "text_blocks", lambda column: words.text_blocks(column, 10_000))
    model = toxicity.ToxicityModel(np.ones(1 << toxicity.TABLE_BITS, np.float32), np.zeros((2, 2)), np.zeros(4))
    for function in (toxicity.toxicity(model), bpe.encode_and_decode(bpe.read_tokenizer())):
        parts = list(function.func(iter([texts, texts[:0]])))
        assert sum(map(len, parts)) == 600 and max(map(len, parts)) <= 256
