"""Learned operators on held-out texts, and source mixing by its laws."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from corpus import ODD_TEXTS, documents, prose

from marten.llm import language, licences, mixing, toxicity


def test_toxicity_of_texts_not_learned_from(spark):
    # Made-up texts: every fourth holds an insult, half of them one that only the labels reveal.
    pick, texts, labels = random.Random(4), [], []
    for i in range(240):
        toxic = i % 4 == 0
        insult = pick.choice(["you idiot", "zorgle" + pick.choice(["n", "st", "r"])]) if toxic else ""
        texts.append(f"{prose(i, 30)} {insult} {prose(i + 1, 10)}.")
        labels.append(int(toxic))
    df = documents(spark, texts + ODD_TEXTS, clash="score")
    known = spark.createDataFrame([(i, x) for i, x in enumerate(labels)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score_texts(df, toxicity.learn(df, known.where("doc_id < 160")))
    rows = {r["doc_id"]: r for r in scored.collect()}
    assert [rows[i]["predicted"] for i in range(240)] == labels
    assert all(0 <= rows[i]["score"] < 0.3 for i in range(240, len(rows)))
    assert toxicity.score_texts(df, toxicity.learn(df, known.limit(0))).where("doc_id = 0 or predicted is null").count() == 1
    assert toxicity.score_texts(df.limit(0), (frozenset(), toxicity.FIRST_WEIGHTS)).count() == 0


def test_clauses_tell_how_an_insult_is_used():
    def kinds(text):
        lexicon = toxicity._Lexicon(frozenset())
        return set(toxicity.clause_kinds("".join(map(lexicon.__getitem__, toxicity._TOKEN.findall(text.lower())))))

    assert kinds("what an idiot") == {0} and kinds("you are an idiot") == {1}
    assert kinds("she is not an idiot") == {2} and kinds("he said they were idiot") == {3}
    assert kinds("i will hurt you") == {5} and kinds("nothing here. not a word") == set()


def test_composed_grammar_equals_rules_applied_to_each_offence():
    pick = random.Random(11)
    for _ in range(3000):
        symbols, expected = "".join(pick.choices("IiTntr. ", [2, 2, 1, 1, 1, 0.3, 1, 8], k=pick.randint(0, 40))), Counter()
        for clause in symbols.split("."):
            kinds = {}
            for at, offence in enumerate(clause):
                if offence in "IiT":
                    before, around = clause[max(0, at - 3) : at], clause[max(0, at - 3) : at + 4]
                    kind = 3 if "r" in clause[:at] else 2 if "n" in before else 1 if "t" in around else 0
                    weight = 0.5 if offence == "i" and kind != 1 else 1.0
                    kind += 4 * (offence == "T")
                    kinds[kind] = min(1.0, kinds.get(kind, 0.0) + weight)
            expected.update(kinds)
        assert toxicity.clause_kinds(symbols) == expected, symbols


def test_words_for_things_offend_only_people():
    lexicon = toxicity._Lexicon(frozenset())

    def score(text):
        return 1 / (1 + math.exp(-toxicity.FIRST_WEIGHTS[0] - toxicity.text_features(text, lexicon) @ toxicity.FIRST_WEIGHTS[1:]))

    assert score("The trash is collected on Monday.") < 0.3 and score("Put trash in the bin. The trash is full.") < 0.3
    assert score("You are trash.") > 0.3 and score("What worthless, pathetic, disgusting work.") > 0.3 and score("What an idiot.") > 0.3


def test_languages_of_texts_not_learned_from(spark):
    words = {"de": "und der nicht schön über straße", "fr": "être où français garçon les des", "xx": "kipu wala manu tiko"}
    pick, texts, langs = random.Random(6), [], []
    for i in range(150):
        lang = pick.choice(sorted(words))
        texts.append(" ".join(pick.choice(words[lang].split()) for _ in range(pick.randint(3, 40))))
        langs.append(lang)
    odd = [None, "", "123 !?", " \n"]
    df = documents(spark, texts + odd, clash="lang_pred")
    known = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(zip(texts, langs))] + [(999, "und so", None)], "doc_id long, text string, lang string")
    rows = {r["doc_id"]: r for r in language.identify_languages(df, language.learn_languages(known.where("doc_id < 100 or doc_id = 999"))).collect()}
    assert sum(rows[i]["lang_pred"] == langs[i] for i in range(100, 150)) >= 48
    assert all((rows[150 + i]["lang_pred"], rows[150 + i]["score"]) == ("und", 0.0) for i in range(len(odd)))
    nothing = language.identify_languages(df, language.learn_languages(known.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    words = {"de": "und der nicht schön über straße", "xx": "kipu wala manu tiko"}
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choice(words[x].split()) for _ in range(20)), x) for i, x in enumerate(["xx"] * 3 + ["de"] * 900)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=40)
    df = documents(spark, ["manu kipu tiko wala kipu", "nicht über der straße"])
    assert [r["lang_pred"] for r in language.identify_languages(df, model).orderBy("doc_id").collect()] == ["xx", "de"]


def test_text_scores_do_not_depend_on_neighbours():
    import numpy as np

    weights = np.random.default_rng(1).normal(size=(language.FEATURES, 3)).astype(np.float32)
    texts = ["abc", "", "ein längerer text", "x", "🙂 z"]
    assert np.allclose(language.logits(texts, weights), np.vstack([language.logits([t], weights) for t in texts]), atol=1e-5)


def test_licence_notices_are_found_and_ordinary_text_is_not(spark):
    notices = [(f, t) for f, templates in licences.TEMPLATES.items() for t in templates]
    texts = [f"{prose(i, 30)}\n{notice}\n{prose(i + 50, 20)}" for i, (_, notice) in enumerate(notices)]
    texts += [prose(i, 40) for i in range(200, 260)] + ODD_TEXTS
    df = documents(spark, texts, clash="licence")
    found = licences.find_licences(df, licences.learn_licences(df)).collect()
    assert {(r["doc_id"], r["paragraph"], r["licence"]) for r in found} == {(i, 1, f) for i, (f, _) in enumerate(notices)}
    assert licences.find_licences(df.limit(0), licences.LicenceModel(["plain words"])).count() == 0


def test_lines_to_learn_from_do_not_depend_on_how_a_table_is_split(spark):
    texts = ["\n".join(prose(40 * i + k, 6) for k in range(40)) for i in range(30)] + [f"{'long ' * 700}end", licences.TEMPLATES["MIT"][1]]
    df = documents(spark, texts + ODD_TEXTS)
    lines = licences.ordinary_lines(df.repartition(1), most=500)
    assert lines == licences.ordinary_lines(df.repartition(7), most=500) and 495 <= len(set(lines)) <= 500
    every = licences.ordinary_lines(df)
    assert any(line.endswith("long end") for line in every) and texts[-1] not in every
    assert licences.ordinary_lines(df.limit(0)) == []


WRAPPED = {
    "GPL-3.0": """\
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "BSD-3-Clause": """\
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:""",
}


def test_wrapped_licence_notices_are_found():
    model = licences.LicenceModel([prose(i, 20) for i in range(300)])
    for family, notice in WRAPPED.items():
        alone, between = notice, f"{prose(1, 400)}\n{prose(2, 9)}\n{notice}\n{prose(3, 400)}"
        assert [x[:3] for x in model.scan([None, alone, between])] == [(1, 0, family), (2, 2, family)]
        first, rest = notice.split("\n", 1)
        assert family not in {x[2] for x in model.scan([f"{first}\n\n{rest}"])}


def test_licences_that_read_like_a_template_are_unknown():
    model = licences.LicenceModel([prose(i, 20) for i in range(300)])
    gpl, commons = "This work is licensed under the GNU {}General Public License, version {}.", "This work is licensed under a Creative Commons Attribution{} {} International License."
    others = [gpl.format("", 2), gpl.format("Lesser ", 3), gpl.format("Affero ", 3), "Licensed under the Apache License, Version 1.1."]
    others += [commons.format("-ShareAlike", "4.0"), commons.format("-NoDerivatives", "4.0"), commons.format("-NonCommercial-ShareAlike", "4.0"), commons.format("", "3.0")]
    others += [WRAPPED["GPL-3.0"].replace("version 3", "version 2"), WRAPPED["GPL-3.0"].replace("General", "Lesser General")]
    others += ['The contents of this file are subject to the Mozilla Public License\nVersion 1.1 (the "License"); you may not use this file except in\ncompliance with the License. You may obtain a copy of the License at']
    for text in others:
        assert [x[2] for x in model.scan([text])] == ["unknown"], text
    apache = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at'
    assert [x[:3] for x in model.scan([apache])] == [(0, 0, "Apache-2.0")]
    both = "\n".join([gpl.format("", 2), gpl.format("", 3), "Licensed under the Apache License, Version 2.0."])
    assert [x[1:3] for x in model.scan([both])] == [(0, "unknown"), (1, "GPL-3.0"), (2, "Apache-2.0")]


def test_notices_of_licences_not_learned_are_unknown():
    model = licences.LicenceModel([prose(i, 20) for i in range(300)])
    notices = [
        "This software is distributed under the terms of the Zope Public License, Version 2.1",
        "This file is licensed under the Microsoft Reciprocal License",
        "Distributed under the terms of the Academic Free License version 3.0",
    ]
    assert [x[:3] for x in model.scan([f"{prose(i, 12)}\n{t}\n{prose(i, 9)}" for i, t in enumerate(notices)])] == [(i, 1, "unknown") for i in range(3)]
    # Words that were not learned are no evidence, even where they share a column with those of a notice.
    assert not list(model.scan([f"w{i}" for i in range(20_000)]))


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, prose(i, 10), "large" if i < 600 else "small" if i < 700 else None) for i in range(750)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").cache()


def test_mixing_repeats_small_sources_within_the_limit(sources):
    rows = mixing.mix_sources(sources, max_repeats=2.0).collect()
    times = Counter(r["doc_id"] for r in rows)
    assert set(times) == set(range(750)) and max(times.values()) == 2
    share = {s: sum(n for d, n in times.items() if d in ids) / len(ids) for s, ids in {"large": range(600), "small": range(600, 700), None: range(700, 750)}.items()}
    assert share["large"] == 1 and share[None] >= 1.95 and 1 < share["small"] < 2


def test_mixing_meets_entropy_and_budget(sources):
    rows = mixing.mix_sources(sources, entropy=0.95 * math.log(3), budget=3000.0, places=True).collect()
    shares = [n / len(rows) for n in Counter(r["source"] for r in rows).values()]
    assert 290 <= len(rows) <= 300  # ten words each
    assert abs(-sum(s * math.log(s) for s in shares) - 0.95 * math.log(3)) < 0.02
    assert len({r["place"] for r in rows}) == len(rows)


def test_mixing_of_odd_rows(spark):
    df = documents(spark, ODD_TEXTS, clash="pass")
    assert {r["doc_id"] for r in mixing.mix_sources(df.unionByName(df)).collect()} == set(range(len(ODD_TEXTS)))
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_signs_that_look_like_letters_are_none():
    assert [language.has_letter(t) for t in ("½", "² ① 3", "", "½ b", "한", "ª")] == [False, False, False, True, True, True]
