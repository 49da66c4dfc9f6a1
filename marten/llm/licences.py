"""Licence notices in texts, by a trained classifier that templates confirm.

A sparse logistic regression on word n-grams tells licence notices from other
text. It learns from shortened and padded forms of well-known notices, and from
lines of the corpus that resemble no notice. A passage, on one line or wrapped
over several of a paragraph, is a notice of the family whose template it holds
enough of, if version and kind (Lesser, Affero, ShareAlike and the like) agree.
Where they differ, and where a confident notice holds no template, the licence
is ``unknown``. BSD licences open with the same sentence, so one that shows no
more than that counts as BSD-3-Clause.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.linear import FtrlClassifier, bounded_sample, softmax
from marten.llm.schemas import extended
from marten.llm.words import gram_hashes, slices, word_hashes
from marten.sources.tables import read_table

#: Common notices by SPDX identifier, or a plain name where SPDX has none.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "proprietary": ["All rights reserved.", "No part of this publication may be reproduced without prior written permission of the publisher."],
}
UNKNOWN = "unknown"
#: Notices of other licences, from which the classifier learns what an unknown one looks like.
OTHERS = [
    "This program is licensed under the GNU General Public License, version 2.",
    "This library is licensed under the GNU Lesser General Public License, version 2.1.",
    "This program is licensed under the GNU Affero General Public License, version 3.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "The contents of this file are subject to the terms of the Common Development and Distribution License",
    "Licensed under the European Union Public Licence, version 1.2.",
    "Licensed under the Educational Community License, Version 2.0",
    "Distributed under the Boost Software License, Version 1.0.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable",
    "This is free and unencumbered software released into the public domain.",
    "Released under the Artistic License 2.0.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
]

#: Corpus texts whose lines the classifier may learn as no licence, and lines it learns, at most. Hashes choose both.
TRAINING_TEXTS, TRAINING_LINES = 1_000, 4_000
FEATURE_BITS = 18
#: Share of a template's words and word pairs a passage must hold; probability from which one without is an unknown licence.
CONFIRMED, CONFIDENT = 0.8, 0.98
#: Words of half a passage that is classified across lines.
BLOCK_WORDS = 20
#: White space and comment signs before a line's text. A line of nothing else ends a paragraph.
MARGIN = b" \t\r\v\f#*/;%"
#: Words around a notice in which the version may stand if its template has none.
AROUND = 15

#: Kinds of licences whose notices otherwise read alike.
_KINDS = re.compile(
    r"(?P<lesser>\blesser\b|\blibrary general\b)|(?P<affero>\baffero\b)|(?P<sharealike>\bshare[- ]?alike|\bsa\b)"
    r"|(?P<noderivatives>\bno[- ]?deriv|\bnd\b)|(?P<noncommercial>\bnon[- ]?commercial|\bnc\b)"
    r"|(?P<other>\b(?:mozilla|eclipse|educational community|common development|european union)\b)"
)
_NUMBER = re.compile(r"\d+(?:\.\d+)*")
_LICENCE_VERSION = re.compile(r"(?:licen[cs]e|gpl)\W*(?:version|v)?\W*(\d+(?:\.\d+)*)|version\W+(\d+(?:\.\d+)*)\W+of\W+the\W+(?:\w+\W+){0,4}licen[cs]e")


def _kinds(text: str) -> set[str]:
    return {m.lastgroup for m in _KINDS.finditer(text)}


def _version(number: str) -> str:
    return re.sub(r"(\.0)+$", "", number)


def _first_version(text: str) -> str | None:
    found = _NUMBER.search(text)
    return _version(found[0]) if found else None


def _features(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of paragraphs, and the paragraph each belongs to, in its order."""
    words, owner = word_hashes(part)
    pairs = gram_hashes(words, 2)
    inside = owner[1:] == owner[:-1]
    feature, owner = np.concatenate([words, pairs[inside]]), np.concatenate([owner, owner[1:][inside]])
    order = np.argsort(owner, kind="stable")
    return feature[order], owner[order]


def _sets(texts: list[str]) -> list[np.ndarray]:
    out = []
    for part in slices(texts):
        feature, owner = _features(part)
        cuts = np.searchsorted(owner, np.arange(len(part) + 1))
        out += [np.unique(feature[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def _among(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which features are among the sorted ``known`` ones."""
    return known[np.minimum(np.searchsorted(known, features), len(known) - 1)] == features


def _columns(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _example(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row, n = np.unique(_columns(features), return_counts=True)
    return row, n / np.sqrt(max(1, len(features)))


class _Template:
    """A notice's words and word pairs, and how many of its pairs a passage needs at least to be confirmed."""

    def __init__(self, family: str, text: str):
        words, _ = word_hashes([text.lower().encode()])
        self.family, self.size, self.pairs = family, len(words), np.unique(gram_hashes(words, 2))
        self.features = np.unique(np.concatenate((words, self.pairs)))
        text = text.lower()
        self.kinds, self.version = _kinds(text), _first_version(text)
        self.family_version = _first_version(family) if family[-1].isdigit() else None
        self.refers_back = "the license" in text
        self.needed = max(1, len(self.pairs) - int((1 - CONFIRMED) * len(self.features) + 1e-9))


class LicenceModel:
    """Weights by feature, and the word sets of the templates."""

    def __init__(self, others: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.families = [None, *TEMPLATES, UNKNOWN]
        self.templates = [_Template(f, t) for f, texts in TEMPLATES.items() for t in texts]
        # Which templates hold a word pair, as bits.
        self.marks = np.zeros(1 << FEATURE_BITS, np.uint32)
        for number, template in enumerate(self.templates):
            self.marks[_columns(template.pairs)] |= np.uint32(1 << number)
        texts, labels = [], []
        for label, family in enumerate(self.families):
            for template in OTHERS if family == UNKNOWN else TEMPLATES.get(family, []):
                words = template.split()
                for _ in range(40):
                    kept = [w for w in words if random.random() > 0.08]
                    padding = random.choice(others, 1)[0].split()[: random.integers(0, 6)] if len(others) else []
                    texts.append(" ".join([*padding, *kept]))
                    labels.append(label)
        texts += others
        # Short passages too, so that no common word alone looks like a notice.
        for line in others:
            words = line.split()
            at = random.integers(0, len(words))
            texts.append(" ".join(words[at : at + random.integers(1, 13)]))
        labels += [0] * (len(texts) - len(labels))
        notices = [t.lower().encode() for t in [*OTHERS, *(t for ts in TEMPLATES.values() for t in ts)]]
        self.notice_pairs = np.unique(np.concatenate([gram_hashes(word_hashes([t])[0], 2) for t in notices]))
        sets = _sets(texts)
        self.vocabulary = np.unique(np.concatenate(sets))
        examples, labels = [_example(s) for s in sets], np.array(labels)
        tested = random.random(len(texts)) < 0.2
        model = FtrlClassifier(1 << FEATURE_BITS, len(self.families), l1=0.05)
        model.fit([e for e, t in zip(examples, tested) if not t], labels[~tested], rounds=3)
        model.calibrate([e for e, t in zip(examples, tested) if t], labels[tested])
        self.weights = (model.weights() / model.temperature).astype(np.float32)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Class probabilities of a passage. Words that were not learned weigh nothing, even where they share a column."""
        features = np.unique(features)
        known = features[_among(features, self.vocabulary)]
        return softmax(self.weights[_columns(known)].sum(axis=0) / np.sqrt(max(1, len(features))))

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, float, float]]:
        """(text number, line, licence, probability, similarity) of each licence notice."""
        at = 0
        for part in slices(texts):
            lines = [text.split(b"\n") for text in part]
            firsts = np.cumsum([0] + [len(x) for x in lines])
            found = _Scan(self, [x.lstrip(MARGIN) for text in lines for x in text], firsts[:-1])
            for line, *notice in sorted([*found.confirmed(), *found.unlisted()] if len(found.words) else []):
                text = int(np.searchsorted(firsts, line, side="right")) - 1
                yield at + text, line - int(firsts[text]), *notice
            at += len(part)


class _Scan:
    """The words of many lines, and the notices among them. ``firsts`` are the lines that begin a text."""

    def __init__(self, model: LicenceModel, lines: list[bytes], firsts: np.ndarray):
        self.model, self.lines = model, lines
        opens = np.array([not x for x in lines], bool)
        opens[firsts] = True
        self.words, self.line = word_hashes(lines)
        self.pairs = gram_hashes(self.words, 2)
        self.paragraph = np.cumsum(opens)[self.line]
        self.marks = model.marks[_columns(self.pairs)]
        #: Words that belong to a notice, and those of them whose notice goes on over a line's end.
        self.taken, self.wrapped = np.zeros(len(self.words), bool), np.zeros(len(self.words), bool)
        #: The template each word of a confirmed notice belongs to, or -1.
        self.template = np.full(len(self.words), -1)
        self.split: tuple[int, list[bytes]] = (-1, [])

    def features(self, first: int, last: int) -> np.ndarray:
        return np.concatenate((self.words[first:last], self.pairs[first : last - 1]))

    def passages(self, unit: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(first word, end, template, share of it) of passages that hold enough of a template, best first.

        A passage lies within one ``unit`` (a number for each word), is at most
        twice as long as its template, and holds no word of an earlier notice.
        """
        free = (unit[1:] == unit[:-1]) & ~self.taken[1:] & ~self.taken[:-1]
        near = np.flatnonzero((self.marks != 0) & free)
        marks, run, found = self.marks[near], np.concatenate(([0], np.cumsum(~free))), []
        for number, template in enumerate(self.model.templates):
            place, needed, reach = near[(marks >> np.uint32(number)) & np.uint32(1) == 1], template.needed, 2 * template.size
            first, last = place[: max(0, len(place) - needed + 1)], place[needed - 1 :]
            best = None
            for start in first[(last - first < reach) & (run[first] == run[last])].tolist():
                if best and start >= best[1]:
                    found.append(best)
                    best = None
                within = place[np.searchsorted(place, start) : np.searchsorted(place, start + reach)]
                end = int(within[run[within] == run[start]][-1]) + 2
                # A word of the template may stand apart from the pairs found.
                a, b = max(start - 2, int(np.searchsorted(run, run[start]))), min(end + 2, int(np.searchsorted(run, run[start], side="right")))
                share = float(np.isin(template.features, self.features(a, b)).mean())
                if share >= CONFIRMED and (best is None or share > best[3]):
                    best = (start, end, number, share)
            if best:
                found.append(best)
        return sorted(found, key=lambda x: (-x[3], x[0]))

    def text(self, first: int, last: int) -> str:
        """The words from ``first`` to before ``last``, in lower case."""
        out = []
        while first < last:
            line = int(self.line[first])
            if self.split[0] != line:
                self.split = line, self.lines[line].split()
            begin = int(np.searchsorted(self.line, line))
            out += self.split[1][first - begin : last - begin]
            first = begin + len(self.split[1])
        return b" ".join(out).decode("utf-8", "replace").lower()

    def reach(self, at: int, step: int, most: int, family: str) -> int:
        """The farthest word from ``at``, up to ``most`` away, in its paragraph and before a notice of another family."""
        for _ in range(most):
            new = at + step
            if not 0 <= new < len(self.words) or self.paragraph[new] != self.paragraph[at]:
                break
            if self.template[new] >= 0 and self.model.templates[self.template[new]].family != family:
                break
            at = new
        return at

    def agrees(self, start: int, end: int, template: _Template) -> bool:
        """Whether version and kind of the licence named from ``start`` to before ``end`` are those of ``template``."""
        if template.version:
            after = self.text(start, self.reach(end - 1, 1, 2, template.family) + 1)
            return _kinds(self.text(start, end)) == template.kinds and _first_version(after) == template.version
        before = self.reach(start, -1, AROUND, template.family)
        if _kinds(self.text(before if template.refers_back else start, end)) != template.kinds:
            return False
        around = self.text(before, self.reach(end - 1, 1, AROUND, template.family) + 1)
        stated = {_version(a or b) for a, b in _LICENCE_VERSION.findall(around)}
        return not (template.family_version and stated) or template.family_version in stated

    def confirmed(self) -> Iterator[tuple[int, str, float, float]]:
        """(line, family, probability, similarity) of notices that a template confirms: first within lines, then across them."""
        found = []
        for unit in (self.line, self.paragraph):
            for start, end, number, share in self.passages(unit):
                p = self.model.probabilities(self.features(start, end))
                if p.argmax() > 0 and not self.taken[start:end].any():
                    self.taken[start:end] = True
                    self.wrapped[start:end] = self.line[start] != self.line[end - 1]
                    self.template[start:end] = number
                    found.append((start, end, number, float(p[1:].sum()), share))
        notice, held, before = None, set(), 0
        for start, end, number, score, share in sorted(found):
            template = self.model.templates[number]
            family = template.family if self.agrees(start, end, template) else UNKNOWN
            # Sentences of one notice: on one line, or next to each other where the notice is wrapped.
            if notice and family == notice[1] and number not in held and self.paragraph[start] == self.paragraph[before - 1]:
                apart = self.line[start] - self.line[before - 1]
                if apart == 0 or apart == 1 and (self.wrapped[start] or self.wrapped[before - 1]):
                    self.wrapped[start:end] |= self.wrapped[before - 1]
                    notice = (*notice[:2], max(notice[2], score), max(notice[3], share))
                    held.add(number)
                    before = end
                    continue
            if notice:
                yield notice
            notice, held, before = (int(self.line[start]), family, score, share), {number}, end
        if notice:
            yield notice

    def unlisted(self) -> Iterator[tuple[int, str, float, float]]:
        """The same of lines, and of passages across lines, that are surely a notice but hold no template.

        What directly follows a wrapped notice in its paragraph belongs to it.
        """
        weights = self.model.weights
        value, pair = weights[_columns(self.words)], weights[_columns(self.pairs)]
        same_line, same = self.line[1:] == self.line[:-1], self.paragraph[1:] == self.paragraph[:-1]
        value[1:] += pair * same_line[:, None]
        line = np.flatnonzero(np.concatenate(([True], ~same_line)))
        spans = [(line, np.append(line[1:], len(value)), np.add.reduceat(value, line, axis=0))]
        value[1:] += pair * (same & ~same_line)[:, None]
        opens = np.flatnonzero(np.concatenate(([True], ~same)))
        place = np.arange(len(value)) - np.repeat(opens, np.diff(np.append(opens, len(value))))
        block = np.flatnonzero(place % BLOCK_WORDS == 0)
        ends, total = np.append(block[1:], len(value)), np.add.reduceat(value, block, axis=0)
        # Each block with the next one of its paragraph.
        more = np.flatnonzero(place[block[1:]] > 0)
        spans.append((block[more], ends[more + 1], total[more] + total[more + 1]))
        for first, last, score in spans:
            p = softmax(score / np.sqrt(2 * (last - first) - 1)[:, None])
            for k in np.flatnonzero((p.argmax(axis=1) > 0) & (p[:, 0] <= 1 - CONFIDENT)).tolist():
                start, end = int(first[k]), int(last[k])
                features = self.features(start, end)
                chance = self.model.probabilities(features)
                if chance[0] > 1 - CONFIDENT or not _among(features, self.model.notice_pairs).any():
                    continue
                follows = start > 0 and self.wrapped[start - 1] and same[start - 1]
                known = self.taken[start:end].any()
                self.taken[start:end] = True
                if follows or self.wrapped[start:end].any() or self.line[start] != self.line[end - 1]:
                    self.wrapped[start:end] = True
                if not (follows or known):
                    similar = max(float(np.isin(t.features, features).mean()) for t in self.model.templates)
                    yield int(self.line[start]), UNKNOWN, float(chance[1:].sum()), similar


def ordinary_lines(df: DataFrame, key: str = "doc_id", text: str = "text", texts: int = TRAINING_TEXTS, most: int = TRAINING_LINES) -> list[str]:
    """At most ``most`` distinct lines of ``texts`` texts that resemble no licence notice.

    Hashes choose texts and lines, so the same table gives the same lines
    however it is split. A line of over 2,000 characters counts as several.
    """
    sample = bounded_sample(df.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(key, text), key, texts)
    lines = sample.select(F.explode(F.regexp_extract_all(text, F.lit(r"([^\n]{1,2000})"))).alias("line")).where(r"line RLIKE '\\S'")
    chosen = lines.distinct().orderBy(F.xxhash64("line"), "line").limit(most)
    lines = [r["line"] for r in chosen.collect()]
    notices = [s for templates in TEMPLATES.values() for s in _sets(templates)]
    return [line for line, s in zip(lines, _sets(lines)) if all(len(np.intersect1d(s, t)) < 0.3 * len(t) for t in notices)]


def learn_licences(df: DataFrame, key: str = "doc_id", text: str = "text", most: int = TRAINING_TEXTS) -> LicenceModel:
    """The classifier, with lines of at most ``most`` texts of the corpus as examples of no licence."""
    return LicenceModel(ordinary_lines(df, key, text, most))


def find_licences(df: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of whole texts: ``key``, ``paragraph`` (number of its first line, from 0), ``licence``, ``score`` and ``similarity``.

    One row per notice, whether it stands on one line or is wrapped over several;
    a blank line ends it. Null and empty texts have none; repeated rows are reported each.
    """
    texts = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    schema = extended(texts.select("_key"), "paragraph int, licence string, score double, similarity double")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = list(model.scan(batch.column("_text").to_pylist()))
                if found:
                    row, line, *rest = zip(*found)
                    columns = [batch.column("_key").take(pa.array(row)), pa.array(line, pa.int32()), *map(pa.array, rest)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return texts.mapInArrow(find, schema).withColumnRenamed("_key", key)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_licences(documents, learn_licences(documents))
