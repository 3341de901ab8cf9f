"""Decontamination, licences, languages, quality and chat formatting. Texts and chat turns are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from faretrail.llm import chat, decontaminate, language, licenses, queries


def test_search_finds_all_items_above_the_threshold():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    index = decontaminate.LeakIndex([(i, " ".join(rng.choices(words, k=rng.randint(5, 30)))) for i in range(300)])
    for _ in range(150):
        terms = set(rng.sample(sorted(index.postings), 60))
        for least in (0.05, 0.2, 0.6):
            scores = defaultdict(float)
            for t in terms:
                for item, weight in zip(index.postings[t].items, index.postings[t].weights):
                    scores[item] += weight
            clear = {i for i, s in scores.items() if s >= least + 1e-9}
            near = {i for i, s in scores.items() if s >= least - 1e-9}
            assert clear <= {i for i, _ in index.search(terms, least)} <= near


def test_leaks_with_small_edits_are_found_and_clean_text_is_not(spark, odd_docs):
    item = "Which river crosses the old town of the northern capital before it meets the sea? It is the long grey river of the north."
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "yes")], "item_id bigint, text string")
    filler = "plain words about nothing in particular fill this line again and again " * 30
    texts = {
        "whole": filler + item.upper() + filler,
        "edited": filler + item.replace("Which", "What") + filler,
        "question only": filler + item.split("?")[0] + filler,
        "clean": filler,
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    for index_bytes in (40, 10_000):
        found = decontaminate.leaks(docs, benchmark, ["name"], index_bytes=index_bytes).collect()
        assert sorted((r.name, r.item_id) for r in found) == [("edited", 7), ("whole", 7)]
        clean = decontaminate.without_leaks(docs, benchmark, index_bytes=index_bytes)
        assert (clean.columns, {r.name for r in clean.collect()}) == (docs.columns, {"question only", "clean"})
    assert decontaminate.leaks(odd_docs, benchmark, ["doc_id"]).count() == 0
    assert decontaminate.without_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.leaks(docs, benchmark.limit(0), ["name"]).count() == 0
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_many_indexes_find_what_one_finds(spark, small):
    """All items of the benchmark, in one index and in about ten."""
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet")
    text = benchmark.selectExpr("sum(octet_length(text)) AS n").first().n
    assert len(list(decontaminate.leak_searches(benchmark, index_bytes=text // 10))) > 5
    found = lambda size: {
        (r.doc_id, r.item_id, r.overlap)
        for r in decontaminate.leaks(queries.documents(spark, small), benchmark, ["doc_id"], index_bytes=size).collect()
    }
    assert found(text // 10) == found(text) != set()


def test_a_long_item_does_not_widen_passages_for_short_ones():
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choices([f"w{i}" for i in range(5000)], k=n))
    short = [(i, line(rng.randint(8, 15))) for i in range(50)]
    index = decontaminate.LeakIndex([*short, (99, line(4000))])
    assert [g.reach for g in index.groups] == [max(len(t.split()) for _, t in short) * 5 // 4, 5000]
    text = " ".join([line(300), short[3][1], line(300), short[8][1]])
    assert sorted(i for i, *_ in index.leaks(text)) == [3, 8]


def test_leak_report_equals_plain_search(spark, small):
    plain = lambda t: f" {' '.join(re.findall(r'\w+', t.lower()))} "
    items = {r.item_id: plain(r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()}
    expected = {(r.doc_id, i) for r in queries.documents(spark, small).collect() for i, t in items.items() if t in plain(r.text)}
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, small).collect()} == expected != set()


def dice(a, b):
    pairs = lambda t: [tuple(w) for w in zip(t, t[1:])]
    a, b = pairs(a), set(pairs(b))
    return 2 * len(set(a) & b) / (len(a) + len(b))


def test_licences_equal_plain_comparison(spark):
    words = lambda t: re.sub(r"[\W_]+", " ", t.lower()).split()
    lines = [t for _, t in licenses.TEMPLATES] + [
        "LICENSED under the apache licence version 2.0", "It is released under the MIT License.", "Licensed under CC BY-NC 4.0", "under", "", "The license of the house.",
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id int, text string")
    for r in licenses.license_scan(rows).collect():
        t = words(lines[r.doc_id])
        best = max((dice(t, words(x)) for _, x in licenses.TEMPLATES), default=0) if len(t) > 1 else 0
        assert r.max_dice == pytest.approx(best if best >= licenses.MIN_DICE else 0)


def test_licence_in_wrapped_paragraph_and_odd_documents(spark, odd_docs):
    grant = dict(reversed(licenses.TEMPLATES))["MIT"]
    long = next(t for _, t in licenses.TEMPLATES if t.startswith("Permission is hereby"))
    text = "Some prose first.\n\n" + long.replace(", ", ",\n") + "\n\nMore prose follows in this last paragraph.\n" + grant
    (row,) = licenses.license_scan(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert row.licenses == ["MIT"] and len(row.notices) == 2
    assert {tuple(r.licenses) for r in licenses.license_scan(odd_docs).collect()} == {()}


def test_licences_amid_other_text(spark):
    prose = " ".join(f"word{i}" for i in range(3000))
    texts = {
        "Copyright 2024 Jane Roe. Released under the MIT License.": ["MIT"],
        f"{prose} released under the MIT License {prose} Licensed under the free Apache License, Version 2.0. {prose}": ["Apache-2.0", "MIT"],
        f"{prose} released\nunder the MIT License, {prose}\nLicensed under CC BY 4.0.\n{prose}": ["CC-BY-4.0", "MIT"],
        f"{prose} The license of the house was released under pressure. {prose}": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in licenses.license_scan(rows).collect()}
    assert [found[i].licenses for i in range(len(texts))] == list(texts.values())
    assert [len(found[i].notices) for i in range(len(texts))] == [1, 2, 2, 0]


def test_sibling_licences_are_told_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the notice.\n2. Redistributions in binary form must reproduce the notice.\n"
    texts = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "Text by Jane Roe. This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
        gnu.format("", 2): ["GPL-2.0-or-later"],
        gnu.format("", 3): ["GPL-3.0-or-later"],
        gnu.format("Affero ", 3): ["AGPL-3.0-or-later"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "Made by Jane Roe. This work is licensed under the GNU General Public License, version 3, or (at your option) any later version.": ["GPL-3.0-or-later"],
        bsd: ["BSD-2-Clause"],
        bsd + "3. The names of contributors may not be used to endorse or promote products.": ["BSD-3-Clause"],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in licenses.license_scan(rows).collect()}
    assert {t: found[i] for i, t in enumerate(texts)} == texts


def test_held_out_languages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in queries.documents(spark, folder).collect()}
    rows = [r for r in queries.languages(spark, folder).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in rows) / len(rows) > 0.98


def test_undetermined_languages(spark, odd_docs, small):
    model = language.learn_languages(queries.documents(spark, small))
    found = odd_docs.select("doc_id", language.predict_language(odd_docs, "text", model).alias("p")).collect()
    assert {r.doc_id for r in found if r.p.lang == "und"} == {3, 4, 5}
    assert all(0 <= r.p.score <= 1 for r in found)
    assert language.learn_languages(odd_docs.limit(0)).predict("some text") == ("und", 0.0)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = defaultdict(list)
    for i in range(len(words) - 7):
        seen[tuple(words[i : i + 8])].append(i)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def style(spark):
    import os

    return chat.ChatFormat(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_chat_round_trip_with_control_strings(spark, style):
    texts = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>", "[\\INST]", "<<SYS>>x<</SYS>>", "naïve 日本 \U0001f600 \x00", None, "", "<|endoftext|>", "a" * 50_000]
    turns = [(c, i, r, t) for c in (1, None) for i, (r, t) in enumerate((r, t) for t in texts for r in ("user", "assistant", None, "<|text|>"))]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    formatted = chat.format_conversations(df, style)
    back = formatted.select("conv_id", "turn", "start", "ids", style.decode("ids", "loss").alias("d")).collect()
    assert len(back) == len(turns)
    given = {(c, i): (r or "", t or "") for c, i, r, t in turns}
    for r in back:
        role, text = given[r.conv_id, r.turn]
        assert (r.d.role, r.d.text, r.d.trained) == (role, text, text if role == "assistant" else "")
        assert r.d.formatted.count("<|") == 3 and "</s>" not in r.d.formatted and "[INST]" not in r.d.formatted
    one = sorted((r for r in back if r.conv_id == 1), key=lambda r: r.turn)
    assert [r.start for r in one] == [sum(len(x.ids) for x in one[:i]) for i in range(len(one))]


def test_digests_keep_conversations_apart(spark, style):
    import hashlib

    turns = [(c, t, "assistant" if t % 2 else "user", f"text {c} {t}") for c in range(50) for t in range(c % 5)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string").orderBy("turn")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(df, style), style).collect()}
    for c in range(50):
        own = [x for x in turns if x[0] == c]
        if own:
            assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for *_, r, t in own).encode()).hexdigest()
            assert got[c].loss_chars == sum(len(t) for *_, r, t in own if r == "assistant")
    assert len(got) == 40


def test_short_and_unspaced_items_are_found():
    """Made-up questions: four words, a script without spaces, and one word, which names no passage."""
    items = [(1, "Capital of Peru? Lima."), (2, "秘鲁的首都是哪里？利马。"), (3, "Yes"), (4, None)]
    index = decontaminate.LeakIndex(items)
    found = lambda text: [i for i, *_ in index.leaks(text)]
    assert found("We asked: capital of Peru? Lima! Well done.") == [1]
    assert found("问题：秘鲁的首都是哪里？利马。好。") == [2]
    assert found("The capital of Chile, Peru or Lima") == found("yes") == found("") == found(None) == []


def test_common_short_notices_are_named(spark):
    texts = {
        "// SPDX-License-Identifier: MIT\nint main() { return 0; }": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1"],
        "Licensed under the Apache License 2.0.": ["Apache-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Licensed under the EUPL, Version 1.2": ["EUPL-1.2"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "The identifier of the license was lost in the public domain.": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in licenses.license_scan(rows).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
