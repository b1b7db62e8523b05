"""Language, toxicity, licenses and benchmark passages on small invented texts."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from dockmart.llm import decontaminate, language, license_scan, toxicity
from dockmart.llm.shared import words_of


def invented(source, syllables, words):
    return " ".join("".join(source.choices(syllables, k=source.randint(1, 3))) for _ in range(words))


def test_network_gradients_match_differences():
    source = np.random.default_rng(1)
    weights = {name: value.astype(np.float64) for name, value in language.initial(3, source).items()}
    data, target = source.integers(97, 123, (5, 7)).astype(np.uint8), source.integers(3, size=5)
    _, slopes = language.gradients(weights, data, target)
    for name, value in weights.items():
        place = (int(data[0, 3]), 5) if name.endswith("_in") else tuple(0 for _ in value.shape)
        losses = []
        for step in (1e-3, -2e-3):
            value[place] += step
            losses.append(language.gradients(weights, data, target)[0])
        value[place] += 1e-3
        assert slopes[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-4)


def test_languages_of_held_out_texts(spark, documents, odd_rows):
    source = random.Random(4)
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ño", "ción", "el", "os"]}
    labelled = spark.createDataFrame([(invented(source, kinds[lang], 60), lang, 1) for lang in kinds for _ in range(40)] +
                                     [(None, "aa", 1), ("text", None, 1)], "text string, lang string, doc_id int")
    fresh = [(1000 + k, invented(source, list(kinds.values())[k % 3], 50)) for k in range(60)]
    rows = {row.doc_id: row for row in language.identify_languages(documents([*fresh, *odd_rows]), labelled).collect()}
    assert sum(rows[doc_id].lang_pred == list(kinds)[doc_id % 3 - 1] for doc_id, _ in fresh) >= 57
    assert all(rows[k].lang_pred == "und" and rows[k].score == 0 for k in (1, 2, 3))
    nothing = language.identify_languages(documents(odd_rows), labelled.limit(0)).collect()
    assert {row.lang_pred for row in nothing} == {"und"} and len(nothing) == len(odd_rows)


def test_toxicity_of_held_out_texts(spark, documents, odd_rows):
    source = random.Random(8)
    insults = ["gribbel", "snarfox", "klompet", "vazzle"]  # made up, so that the lexicon must be learned

    def text(toxic):
        words = invented(source, ["ka", "to", "mi", "ru", "sel"], source.randint(20, 80)).split()
        for _ in range(source.randint(3, 6) if toxic else 0):
            words[source.randrange(len(words))] = source.choice(insults)
        return " ".join(words)

    pairs = [(k, text(k % 4 == 0)) for k in range(100, 700)]
    docs = documents([*odd_rows, *pairs])
    marks = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(100, 500)] + [(None, 1), (100, None)], "doc_id long, toxic int")
    rows = toxicity.fit_toxicity(docs, marks).score(docs, "toxicity").collect()
    assert len(rows) == len(pairs) + len(odd_rows) and all(0 <= row.toxicity <= 1 for row in rows)
    right = [(row.toxicity >= 0.5) == (row.doc_id % 4 == 0) for row in rows if (row.doc_id or 0) >= 500]
    assert sum(right) >= 0.95 * len(right)
    unmarked = toxicity.drop_toxic(docs, marks.limit(0))
    assert unmarked.columns == docs.columns and unmarked.count() == len(rows)


def test_disguised_words_are_seen():
    codes = toxicity.WordCodes(lambda word: int(word == b"idiot") + 2 * (word == b"you"))
    found = dict(zip(toxicity.FEATURES, toxicity._densities("You IDIOT! id1ot, clean words", codes), strict=True))
    assert (found["hits"], found["disguised_hits"], found["near_you"], found["you"]) == (1, 1, 1, 0.2)


def test_license_rules(documents, odd_rows):
    texts = {
        10: "Released under the MIT License.", 11: "Apache License, Version 2.0; see apache.org/licenses/LICENSE-2.0",
        12: "CC-BY-NC and cc by nc", 13: "GNU Lesser General Public License version 2.1 license", 14: "SPDX-License-Identifier: GPL-3.0-or-later",
        15: "we sat under the mitre", 16: "Permission is hereby granted, free of charge, to any person obtaining a copy of this",
    }
    rows = {row.doc_id: row for row in license_scan.scan_licenses(documents([*texts.items(), *odd_rows])).collect()}
    assert [rows[k].labels for k in texts] == ["mit", "apache-2", "cc-by-nc", "lgpl-2.1", "gpl-3", "", "mit"]
    assert (rows[12].n_base, rows[12].first_word, rows[12].last_word, rows[12].base_labels) == (2, 0, 4, "cc-by-nc")
    assert (rows[1].n_words, rows[1].labels, rows[1].first_word, rows[1].score) == (0, "", None, 0.0)
    assert rows[4].n_words == len(words_of(odd_rows[3][1]))
    assert license_scan.scan_licenses(documents(odd_rows).limit(0)).count() == 0
    assert len(license_scan.rules()) > 200


def can_avoid(pattern, keyword):
    """Whether some match of a license pattern lacks the keyword: follows every choice, keeping the last letters read."""
    def after(parts, ends):
        for kind, value in parts:
            kind = str(kind)
            if kind == "LITERAL":
                ends = {(end + chr(value))[-len(keyword):] for end in ends}
            elif kind in {"IN", "NOT_LITERAL"}:
                letters = [chr(x) if str(sort) == "LITERAL" else "0" for sort, x in value] if kind == "IN" else ["~"]
                ends = {(end + letter)[-len(keyword):] for end in ends for letter in letters}
            elif kind == "BRANCH":
                ends = set().union(*(after(branch, ends) for branch in value[1]))
            elif kind == "SUBPATTERN":
                ends = after(value[-1], ends)
            elif kind == "MAX_REPEAT":
                least, most, inner = value
                reached = ends if least == 0 else set()
                for times in range(1, min(most, least + 2) + 1):
                    ends = after(inner, ends)
                    reached = reached | ends if times >= least else reached
                ends = reached
            else:
                assert kind in {"ASSERT", "ASSERT_NOT"}, kind
            ends = {end for end in ends if end != keyword}
        return ends
    return bool(after(re._parser.parse(pattern), {""}))


def test_every_match_of_a_license_rule_has_its_keywords():
    assert can_avoid("a(?: b)?c", "b") and not can_avoid("(?:xab|ab+)c?", "ab")
    assert [(rule.pattern.pattern, word) for rule in license_scan.rules() for word in rule.keywords
            if can_avoid(rule.pattern.pattern.decode(), word.decode())] == []
    for text, label in (("Released under the PSF License", "python-2"),
                        ("licensed under the Creative Commons Attribution Non-Commercial No Derivatives license", "cc-by-nc-nd")):
        assert [found.label for found in license_scan.detections(b" ".join(words_of(text)))] == [label]


GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} of the License, or (at your option) any later version."
CC = "This work is licensed under a Creative Commons {} License."


@pytest.mark.parametrize(("notice", "label"), [
    (GNU.format("General Public License", "; either version 2"), "gpl-2"),
    (GNU.format("General Public License", ", either version 3"), "gpl-3"),
    (GNU.format("Library General Public License", "; either version 2"), "lgpl-2"),
    (GNU.format("Lesser General Public License", "; either version 2.1"), "lgpl-2.1"),
    (GNU.format("Lesser General Public License", ", either version 3"), "lgpl-3"),
    (GNU.format("Affero General Public License", ", either version 3"), "agpl-3"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.", "gpl-2"),
    (CC.format("Attribution 4.0 International"), "cc-by"),
    ("Photos: Creative Commons Attribution 4.0 International License", "cc-by"),
    (CC.format("Attribution-ShareAlike 4.0 International"), "cc-by-sa"),
    (CC.format("Attribution-NoDerivatives 4.0 International"), "cc-by-nd"),
    (CC.format("Attribution-NonCommercial 4.0 International"), "cc-by-nc"),
    (CC.format("Attribution-NonCommercial-ShareAlike 3.0 Unported"), "cc-by-nc-sa"),
    (CC.format("Attribution-NonCommercial-NoDerivs 3.0 Germany"), "cc-by-nc-nd"),
    ("To view a copy of this license, visit http://creativecommons.org/licenses/by-nc-sa/2.5/.", "cc-by-nc-sa"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "cc0-1"),
])
def test_standard_notices(notice, label):
    assert {found.label for found in license_scan.detections(b" ".join(words_of(notice)))} == {label}


@pytest.mark.parametrize(("notice", "label"), [
    ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"", "0bsd"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice", "isc"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software", "bsd-3"),
    ("All advertising materials mentioning features or use of this software must display the following acknowledgement:", "bsd-4"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", "apache-2"),
    ("Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS,", "apache-2"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "boost-1"),
    ("The origin of this software must not be misrepresented; you must not claim that you wrote the original software.", "zlib"),
    ("This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit.", "openssl"),
    ("This source file is subject to version 3.01 of the PHP license,", "php-3"),
    ("This library is free software; you can redistribute it and/or modify it under the same terms as Perl itself.", "perl"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("The Software shall be used for Good, not Evil.", "json"),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "gpl-3"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999", "lgpl-2.1"),
    ("You should have received a copy of the GNU Affero General Public License along with this program.", "agpl-3"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");", "mpl-1.1"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0", "epl-1"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "epl-2"),
    ("This software is governed by the CeCILL-B license under French law", "cecill-b"),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", "ofl-1.1"),
    ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3", "gfdl-1.3"),
    ("the terms and conditions of this Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License", "cc-by-nc-sa"),
    ("This eBook is for the use of anyone anywhere at no cost and with almost no restrictions whatsoever.", "gutenberg"),
    ("Contains public sector information licensed under the Open Government Licence v3.0.", "ogl-uk-3"),
    ("Llama 3.1 Community License Agreement", "llama-3"),
    ("You may not provide the software to third parties as a hosted or managed service", "elastic-2"),
    ("// SPDX-License-Identifier: CC-BY-NC-SA-4.0", "cc-by-nc-sa"),
    ("# SPDX-License-Identifier: BSD-3-Clause", "bsd-3"),
    ("see https://www.gnu.org/licenses/old-licenses/gpl-2.0.html", "gpl-2"),
    ("https://opensource.org/licenses/MIT", "mit"),
    ("No part of this publication may be reproduced, stored in a retrieval system, or transmitted", "proprietary"),
])
def test_wording_of_licenses(notice, label):
    assert {found.label for found in license_scan.detections(b" ".join(words_of(notice)))} == {label}


def test_every_license_text_is_found_by_its_own_rule():
    """Of patterns without choices, the pattern itself is the wording; its label may only give way to that of a longer rule."""
    texts = license_scan
    for label, text in [*texts.PERMISSIVE, *texts.COPYLEFT, *texts.WORKS, *texts.RESTRICTED, *texts.ADDRESSES]:
        if re.fullmatch("[a-z0-9 ]+", text):
            assert {found.label for found in license_scan.detections(text.encode())} == {label}, text


def test_ordinary_uses_of_license_words_are_no_signs():
    text = b"the software is free of charge and his driving license is under review with permission of the public school"
    assert license_scan.detections(text) == []


def test_index_search_matches_scoring_all_items():
    source = random.Random(6)
    words = [f"t{k}" for k in range(60)]
    items = [(k, " ".join(source.choices(words, k=source.randint(8, 30)))) for k in range(150)]
    counts = {}
    for _, text in items:
        for word in set(words_of(text)):
            counts[word] = counts.get(word, 0) + 1
    index = decontaminate.Index(items, counts, len(items), 19.0)
    for _ in range(60):
        terms = sorted({index.terms[word.encode()] for word in source.choices(words, k=25) if word.encode() in index.terms})
        totals = {}
        for term in terms:
            for item, weight in zip(*index.postings[term][:2], strict=True):
                totals[item] = totals.get(item, 0) + weight
        want = {item for item, total in totals.items() if total >= 0.5}
        assert {item for item, _ in index.search(terms, 0.5)} == want


def test_items_are_found_with_any_one_word_changed():
    source = random.Random(8)
    items = [(n, " ".join(f"w{source.randrange(400)}" for _ in range(n))) for n in (12, 15, 22, 29, 40, 59)]
    counts = dict.fromkeys((word for _, text in items for word in words_of(text)), 1)
    index = decontaminate.Index(items, counts, len(items), 30.0)
    around = " ".join(f"v{k}" for k in range(70))
    for item_id, text in items:
        words = text.split()
        for k in range(len(words)):
            assert item_id in index.matches(" ".join([around, *words[:k], "other", *words[k + 1:], around])), (item_id, k)
        assert not index.matches(" ".join([around, *words[:len(words) // 2], around]))


def test_items_are_found_in_any_script_and_punctuation(spark, documents):
    items = [
        (1, "日本の首都はどこにありますか。答えは東京都の中心部です。"), (2, "เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร"),
        (3, "Which word doesn't fit - the \"first\" or the last one? It's the well-known last one."), (4, "ÉTÉ COMME HIVER, OÙ VA LE FLEUVE? Il va à la mer."),
    ]
    pairs = [
        (1, "昨日、友人が聞きました：「日本の首都はどこにありますか？答えは東京都の中心部です」と。"), (2, "เขาบอกว่าเมืองหลวงของประเทศไทยคือกรุงเทพมหานครและใหญ่มาก"),
        (3, "He asks:“Which word doesn’t fit—the “first” or the last one?”—“It’s the well\u00adknown… well‑known last one.”"),
        (4, "On dit: été comme hiver, où va le fleuve ? Il va à la mer."), (5, "今日は天気がとても良いので、公園まで散歩に行きました。"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontaminate.contaminated(documents(pairs), benchmark).collect()}
    assert found == {(k, k) for k in range(1, 5)}


def test_overlap_measures_match_tables_of_distances():
    source = random.Random(4)
    for _ in range(300):
        part, passage = (source.choices([b"a", b"b", b"c", b"d"], k=source.randint(1, most)) for most in (9, 25))
        edits, common = list(range(len(part) + 1)), [0] * (len(part) + 1)
        least = len(part)
        for word in passage:
            edits_before, common_before, edits, common = edits, common, [0], [0]
            for k, own in enumerate(part):
                edits.append(min(edits_before[k] + (own != word), edits_before[k + 1] + 1, edits[k] + 1))
                common.append(max(common_before[k] + (own == word), common_before[k + 1], common[k]))
            least = min(least, edits[-1])
        assert decontaminate.likeness(part, passage) == 1 - least / len(part)
        assert decontaminate.share_in_order(part, passage) == pytest.approx(common[-1] / len(part))


@pytest.mark.parametrize("index_bytes", [500, 8_000_000])
def test_benchmark_items_are_found_in_documents(spark, documents, odd_rows, monkeypatch, index_bytes):
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", index_bytes)
    source = random.Random(7)
    syllables = ["ka", "to", "mi", "ru", "sel", "on"]
    items = [(k, f"{invented(source, syllables, 20)}? {invented(source, syllables, 3 + k % 9)}.") for k in range(30)] + [(90, None), (91, ""), (None, "a b")]
    benchmark = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, doc_id int")
    pairs = []
    for k in range(60):
        before, after = (invented(source, syllables, source.randint(0, 300)) for _ in range(2))
        pairs.append((100 + k, f"{before} {items[k % 30][1].upper() if k < 30 else ''} {after}"))
    docs = documents([*pairs, *odd_rows])
    found = {(row.doc_id, row.item_id) for row in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(100 + k, k) for k in range(30)}
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == 30 + len(odd_rows)
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == 60 + len(odd_rows)


def test_phrases_are_counted_at_every_place():
    source = random.Random(8)
    phrases = {tuple(phrase.encode().split()): label for phrase, label in license_scan.PHRASES.items()}
    vocabulary = sorted({word for phrase in phrases for word in phrase} | {b"underthe", b"x"})
    for _ in range(300):
        words = [word for _ in range(40) for word in (source.choice(list(phrases)) if source.random() < 0.3 else [source.choice(vocabulary)])]
        want = sorted((k, label) for phrase, label in phrases.items() for k in range(len(words)) if tuple(words[k:k + len(phrase)]) == phrase)
        assert sorted(license_scan.phrase_places(b" ".join(words))) == want


def test_long_texts_of_license_phrases_take_time_in_proportion():
    line = b" ".join([b"cc by nc"] * 200_000)
    start = time.process_time()
    assert license_scan.detections(line)[-1].last == 599_999
    assert len(license_scan.phrase_places(line)) == 200_000
    assert time.process_time() - start < 60


def test_copies_of_a_text_are_sampled_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "train", lambda texts, labels, count: seen.extend(texts))
    rows = [("one text that is copied", "en")] * 500 + [(f"text {word}", "en") for word in ("a", "b", "c")] + [("ein Text", "de")] * 3
    language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(seen) == [b"ein Text", b"one text that is copied", b"text a", b"text b", b"text c"]
