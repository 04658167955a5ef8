"""Operators that judge or read single texts and pages, and the mixture."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from logpulse.llm import (
    html_extraction,
    language_id,
    license_scan,
    quality_classifier,
    quality_rules,
    queries,
    source_mixing,
    url_filter,
)

ODD_TEXTS = [None, "", " \n\t", "word", "1 2 3", "a b c " * 30, "x y\n\nx y\nz # $", "long " * 50_000, "é ü ñ"]


def odd_rows(spark, columns="doc_id long, text string, lang string, source string"):
    rows = [(n, text, None if n % 3 else "en", None) for n, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-2:], columns)


def test_text_statistics_match_brute_force(spark):
    got = {r.doc_id: r for r in quality_rules.judge(odd_rows(spark)).collect()}
    for n, text in enumerate(text or "" for text in ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + step for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for step in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[n][name] for name in quality_rules.STATISTICS) == expected
        assert got[n].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (got[n].base_failed and got[n].kept)


def test_limits_adapt_to_the_source(spark):
    # Invented: one source always writes long words, the other never does.
    plain = " ".join(f"w{n}" for n in range(80))
    long = " ".join(f"compound{n}expression" for n in range(80))
    rows = [(n, plain, "en", "short") for n in range(250)] + [(n + 500, long, "en", "long") for n in range(250)]
    rows += [(1000, long, "en", "short"), (1001, plain, "en", "long")]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept[0] and kept[500] and not kept[1000] and not kept[1001]


def test_limits_of_small_sources_are_mostly_their_own(spark):
    # Invented: a small source writes longer words than the rest of its language.
    short, long = (" ".join(f"{word}{n}" for n in range(80)) for word in ("word", "compound"))
    rows = [(n, short, "en", "large") for n in range(600)] + [(n + 1000, long, "en", "small") for n in range(199)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.where("kept").count() == len(rows)


def test_texts_with_many_repeated_lines_are_dropped(spark):
    # Invented: link texts between the sentences, and a short text that ends with its heading.
    sentences = [" ".join(f"s{n}w{k}" for k in range(8)) for n in range(60)]
    heading = "\n".join(["A heading", " ".join(sentences[:8]), "A heading"])
    texts = ["\n".join(sentences)] * 30 + [heading, "\nRead more\n".join(sentences)]
    docs = spark.createDataFrame([(n, text, "en", "s") for n, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = quality_rules.judge(docs)
    assert [r.doc_id for r in judged.where("NOT kept").collect()] == [31] and judged.where("base_failed").count() == 0


def test_quality_and_language_on_held_out_rows(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in queries.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows) > 0
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in queries.document_language(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.97 * len(rows) > 0


def test_classifiers_on_odd_texts(spark):
    labels = spark.createDataFrame([(n, n % 2) for n in range(8)] + [(None, 1), (3, None)], "doc_id long, label int")
    docs = odd_rows(spark).withColumnRenamed("source", "score")
    scored = quality_classifier.score(docs, quality_classifier.fit(docs, labels)).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    for few in (labels.limit(0), labels.where("label = 1")):  # nothing tells good from bad
        model = quality_classifier.fit(docs, few)
        assert {r.certainty for r in quality_classifier.score(docs, model, "certainty").collect()} == {0.5}
    assert quality_classifier.score(docs.limit(0), quality_classifier.fit(docs.limit(0), labels)).count() == 0
    model = language_id.fit(docs)
    found = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert [found[n].lang_pred for n in (0, 1, 2, 4)] == ["und"] * 4 and found[3].lang_pred == "en"
    assert language_id.predict(docs, language_id.fit(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_url_rules_and_terms(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "https://x.org/fr": ("x.org", "/fr", None, "allow"),
        "https://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "https://a.example.com/de/1": ("a.example.com", "/de/1", "example.com/de/", "block"),
        "http://casino.example.com/": ("casino.example.com", "/", None, "block"),
        "http://casinos.example.com/": ("casinos.example.com", "/", None, "allow"),
        "http://free.example.com/free": ("free.example.com", "/free", None, "allow"),
        "http://free.example.com/win": ("free.example.com", "/win", None, "block"),
        "http://free.example.com/?win": ("free.example.com", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in cases], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert got == cases


def test_addresses_with_harmless_look_alikes_are_allowed(spark):
    # Invented addresses.
    harmless = [
        "health.example.org/sex-education", "www.middle-sex.gov/", "example.org/wiki/Slots_(computing)", "essex.example.org/",
        "cars.example.com/ford/escort", "example.org/free-software", "example.edu/adult-education", "example.org/music/free-track/5",
        "example.org/blog/how-to-stop-spam", "scunthorpe.example.org/analysis", "example.org/torrent-de-pareis",
    ]
    unwanted = [
        "free-slots.example.com/", "example.com/onlinepoker", "example.org/buy_followers", "example.com/en/payday-loans/now",
        "a.example.com/XXX/1", "example.org/escorts/singles", "example.com/real-money-roulette",
    ]
    pages = spark.createDataFrame([(f"http://{address}",) for address in harmless + unwanted], "url string")
    blocked = {r.url.partition("://")[2] for r in url_filter.judge_urls(pages, {}).where("verdict = 'block'").collect()}
    assert blocked == set(unwanted)
    assert url_filter.judge_urls(pages.limit(0), {}).count() == 0


def test_terms_match_a_plain_search():
    rng, strict, soft = random.Random(13), ("casino", "a-b"), ("free", "win", "b")
    terms = url_filter.automaton(strict, soft)
    for _ in range(2000):
        address = "".join(rng.choices(["casino", "a", "b", "-", "/", "free", "win", "é", "_", "."], k=rng.randint(0, 9)))
        found = {t for t in strict + soft if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", address)}
        rejected = bool(found & set(strict)) or len(found) >= 2
        assert url_filter.is_rejected(address, terms, 2) == rejected, address


def test_licenses_are_told_apart(spark):
    texts = {
        1: "intro\nThis work is licensed under the GNU General Public License, version 3.",
        2: "This work is licensed under the GNU General Public License, version 2.",
        3: "word " * 3000 + "Licensed under CC BY-NC 4.0. " + "word " * 3000,
        4: "He lost his driving licence and needs permission is all.",
        5: "Released under the MIT License.\nLicensed under the Apache License, Version 2.0",
        6: None,
        7: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_scan.find_licenses(docs).collect()}
    assert got == {1: ["GPL-3.0"], 2: ["GPL-2.0"], 3: ["CC-BY-NC-4.0"], 4: [], 5: ["Apache-2.0", "MIT"], 6: [], 7: []}


def test_license_notices_over_several_lines_and_side_by_side(spark):
    texts = {
        1: "/*\n * Permission\n * is hereby granted, free of charge, to any person obtaining a copy\n * of this software and "
        "associated documentation\n * files (the \"Software\"), to deal in the Software without\n * restriction, including",
        2: "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted provided\n"
        "# that the following conditions are met:",
        3: "Released under the MIT License. Released under the BSD License.",
        4: "Licensed under the Apache License, Version 2.0 or the MIT License.",
        5: " ".join(wording for wordings in license_scan.NOTICES.values() for wording in wordings),
        6: "This work is licensed under the GNU General Public License, version 2.\n3 more",
        7: "This is new.\nThis work is licensed under the GNU General Public License, version 3.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.find_licenses(docs).collect()}
    expected = {1: ["MIT"], 2: ["BSD"], 3: ["BSD", "MIT"], 4: ["Apache-2.0", "MIT"], 5: sorted(license_scan.NOTICES), 6: ["GPL-2.0"], 7: ["GPL-3.0"]}
    assert {n: row.licenses for n, row in got.items()} == expected
    assert len(got[5].notices) == sum(map(len, license_scan.NOTICES.values())) and got[1].notices[0].line == 1


BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES ARE DISCLAIMED."""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission.
"""
GNU_TEXT = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""


def test_standard_headers_and_license_texts_are_found():
    index = license_scan.NoticeIndex(license_scan.NOTICES)
    expected = {
        BSD_TEXT.format(""): ["BSD", "BSD-2-Clause"],
        BSD_TEXT.format(ENDORSEMENT): ["BSD", "BSD-3-Clause"],
        GNU_TEXT.format("", 3): ["GPL-3.0"],
        GNU_TEXT.format("", 2): ["GPL-2.0"],
        GNU_TEXT.format("Lesser ", "2.1"): ["LGPL-2.1"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE "
        'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES': ["ISC"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby "
        'granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES': ["0BSD"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "You may not redistribute this text. The license plate read GPL 3 and the public domain was closed.": [],
    }
    for text, licenses in expected.items():
        assert sorted({one["license"] for one in index.find(text)}) == licenses, text


def test_compression_ranks_every_notice_within_other_words():
    # Invented words around each notice, at random distances.
    index, rng = license_scan.NoticeIndex(license_scan.NOTICES), random.Random(12)
    for notice in index.notices * 20:
        own = [word for unit in notice.units for word in unit]
        words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(0, 60))]
        at = rng.randint(0, len(words))
        assert notice in [one for _, one in index.ranked(words[:at] + own + words[at:])]


def test_licenses_of_no_documents_and_beside_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.", 5)], "doc_id long, text string, licenses int")
    assert [r.licenses for r in license_scan.find_licenses(docs).collect()] == [["MIT"]]
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    page = (
        "<!DOCTYPE html><title>T</title><nav><ul><li><a href=x>Home</a></li></ul></nav><script>if (a<b) '<p>no</p>'</script>"
        "<div class='cookie-notice'><p>We use cookies on this site to make it work.</p></div>"
        "<article><h1>Fish &amp; chips</h1><p>First  paragraph,\nwith a <b>bold</b> word.<!-- <p>no --><p>Second one.</article>"
        "<section class=comments><p>I liked this very much, thank you for writing it.</p></section><footer>&copy; us</footer>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<p class='"), (5, "<<<>>&")]
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[1] == "Fish & chips\nFirst paragraph, with a bold word.\nSecond one."
    assert got[2] == got[3] == got[4] == ""


def test_text_after_a_self_closed_icon_is_read():
    page = "<svg class='icon' /><p>First.</p><svg><text>no</text></svg><p>Second.</p><script src='x'/>no</script><svg/><p>Third.</p>"
    assert [block.text for block in html_extraction.read_blocks(page)] == ["First.", "Second.", "Third."]


def test_model_labels_unseen_pages():
    model = html_extraction.train_on_labelled_pages()
    wrong = total = 0
    for html, main in html_extraction.labelled_pages(150, seed=77):
        texts = {block.text for part in main for block in html_extraction.read_blocks(part)}
        blocks = html_extraction.read_blocks(html)
        wrong += sum((b.text in texts) != label for b, label in zip(blocks, model.main_blocks(blocks)))
        total += len(blocks)
    assert wrong <= 0.02 * total


def test_shortages_go_to_siblings_first():
    tokens = {("a", "en"): 100, ("a", "de"): 1000, ("b", "en"): 10_000}
    plan = source_mixing.plan_leaves(tokens, {("a",): 1, ("b",): 1, ("a", "en"): 3, ("a", "de"): 1}, 2000, max_epochs=2)
    assert plan == {("a", "en"): 200, ("a", "de"): 800, ("b", "en"): 1000}
    plan = source_mixing.plan_leaves(tokens, {("a",): 1, ("b",): 1}, 10_000, max_epochs=1)
    assert plan[("b", "en")] == 10_000 - 1100


def test_mixture_follows_weights_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SLICE_ROWS", 20)
    rows = [(n, "one two three four", ("x", "y", None)[n % 3]) for n in range(900)] + [(5000, None, "x"), (5001, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("source", "Source")
    weights = {("x",): 2.0, ("y",): 1.0, (None,): 1.0}
    drawn = [source_mixing.mix(docs.repartition(n), ["source"], weights).collect() for n in (2, 5)]
    assert sorted(map(tuple, drawn[0]), key=str) == sorted(map(tuple, drawn[1]), key=str)
    tokens = Counter()
    for row in drawn[0]:
        tokens[row.Source] += row.n_tokens
    assert abs(tokens["x"] - 1800) <= 4 and abs(tokens["y"] - 900) <= 4 and abs(tokens[None] - 900) <= 4
    assert source_mixing.mix(docs.limit(0), ["source"], weights).count() == 0


def test_documents_of_unknown_sources_are_drawn(spark):
    sources = ["src0"] * 100 + ["src10"] * 100 + [None] * 5 + ["new"] * 5
    rows = [(n, "one two three four", "en", source) for n, source in enumerate(sources)]
    drawn = queries.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {row.doc_id for row in drawn if row.domain == "other"} == set(range(200, 210))


def test_languages_and_sources_have_target_shares():
    sizes = {"src0": 9000, "src1": 1000, "src2": 1000}
    tokens = {("crawl", lang, source): size for lang in ("en", "de", "xx") for source, size in sizes.items()}
    plan = source_mixing.plan_leaves(tokens, queries.MIXTURE_WEIGHTS, 7500, max_epochs=4)
    for lang, share in {"en": 5000, "de": 2000, "xx": 500}.items():
        assert [plan["crawl", lang, source] for source in sizes] == pytest.approx([share / 3] * 3)


def test_a_source_that_is_used_up_is_drawn_in_every_epoch(spark):
    docs = spark.createDataFrame([(n, "one two", "x" if n else "y") for n in range(50)], "doc_id long, text string, source string")
    drawn = source_mixing.mix(docs, ["source"], {("x",): 1.0, ("y",): 1.0}, max_epochs=3).collect()
    assert sorted(row.epoch for row in drawn if row.source == "y") == [1, 2, 3]


# Invented pages whose markup misleads: L stands for text of the article, N for the rest.
MISLEADING_PAGES = {
    "page classes": '<body class="comments-open"><nav><a href=x>Home</a></nav><article><h1>Flood</h1><p>L</p></article>',
    "plain section": "<body><nav><a href=x>Home</a></nav><section><p>L</p><p>L</p></section><footer>© x</footer>",
    "object without end": "<body><object data=x><article><p>L</p></article>",
    "aside in article": "<body><article><p>L</p><aside><p>N</p></aside><p>L</p></article>",
    "named for its sidebar": '<body><div class="sidebar-right"><article><p>L</p></article><div class="sidebar"><p>N</p></div></div>',
    "comment with a body": '<body><article><p>L</p></article><div id="comments"><div class="comment"><div class="body"><p>N</p></div></div></div>',
}


def test_misleading_markup_neither_hides_nor_adds_text(spark):
    main = "The river had risen over night and people along the old quay carried their boats up the hill before dawn."
    other = "Other news of the day was told at some length for those who like to read on after the end."
    rows = [(name, html.replace("L", main).replace("N", other)) for name, html in MISLEADING_PAGES.items()]
    pages = spark.createDataFrame(rows, "page_id string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract(pages).collect()}
    for name, html in MISLEADING_PAGES.items():
        expected = ["Flood"] * ("Flood" in html) + [main] * html.count("<p>L")
        assert found[name].split("\n") == expected, name
    assert html_extraction.extract(pages.limit(0)).count() == 0


def test_likeliest_labels_equal_the_best_of_all_labellings():
    rng = random.Random(8)
    for _ in range(40):
        names = [f"f{n}" for n in range(6)]
        steps = [[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)]
        model = html_extraction.ChainModel({name: rng.uniform(-2, 2) for name in names}, steps)
        blocks = [html_extraction.Block("x", set(rng.sample(names, 2))) for _ in range(rng.randint(1, 7))]

        def score(labels):
            own = sum(model.weights[f] for block, main in zip(blocks, labels) if main for f in block.features)
            return own + sum(steps[a][b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=len(blocks)), key=score)
        assert [int(main) for main in model.main_blocks(blocks)] == list(best)
