"""Licence notices in text, found by a trained paragraph classifier.

A logistic regression over hashed words and word pairs tells licence families
and ordinary text apart. It is trained on notices varied from the templates
below and on paragraphs of the corpus itself as the unknown class. A
temperature fitted on held-out paragraphs calibrates its probabilities, and a
prediction counts once the paragraph also covers a template of that family.

A notice can stand in running text, where the words around it would outweigh
it. So the classifier also judges windows of a paragraph, about as long as a
template. Only windows that cover a template can count, so only those are judged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyload.llm.arrays import BASE, STEP, Block, Words, mix, powers, shingles, text_blocks, unshift
from steadyload.llm.decontamination import plain_words
from steadyload.llm.samples import smallest_hashes_only
from steadyload.llm.staging import staged

UNKNOWN = "unknown"

#: Usual wordings of notices, by licence family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "AGPL": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "the author has waived all copyright and related rights to this work, dedicated to the public domain"],
    "reserved": ["All rights reserved.", "Copyright 2020 by the authors. All rights reserved."],
}

#: Hash buckets for words and word pairs.
BUCKETS = 1 << 12
#: Corpus paragraphs that train the unknown class, and varied notices per template.
BACKGROUND, VARIANTS = 4_000, 60
#: Share of a template's word pairs that a confirmed paragraph contains.
LEAST_COVER = 0.6
#: Words that a window may hold besides the template's own, and windows judged at a time.
WINDOW_SLACK, WINDOW_BATCH = 6, 10_000


def paragraphs(block: Block) -> tuple[Words, np.ndarray]:
    """The block's lines as texts of their own, and where each document's lines start."""
    breaks = np.flatnonzero(block.data == 10) + 1
    edges = np.unique(np.concatenate([block.offsets, breaks])).astype(np.int64)
    words = plain_words(Block(0, block.data, edges))
    return words, np.searchsorted(edges, block.offsets)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs with the paragraph each belongs to, in order of paragraphs."""
    pairs, first = shingles(words, 2)
    owner = np.concatenate([np.repeat(np.arange(len(f) - 1), np.diff(f)) for f in (words.first, first)])
    order = np.argsort(owner, kind="stable")
    return (np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)[order], owner[order]


def all_words(texts: list[str]) -> Words:
    return plain_words(next(text_blocks(pa.array(texts), 1 << 40)))


def template_pairs(family: str) -> list[np.ndarray]:
    """The word pairs of each of the family's templates."""
    return [np.unique(shingles(all_words([template]), 2)[0]) for template in TEMPLATES[family]]


def vectors(texts: list[str]) -> list:
    """The paragraphs' features: the share of each bucket, scaled to the size of a short notice."""
    buckets, owner = word_features(all_words(texts))
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    found = []
    for a, b in zip(edges[:-1], edges[1:]):
        kinds, counts = np.unique(buckets[a:b], return_counts=True)
        found.append(Vectors.sparse(BUCKETS, kinds.tolist(), (10 * counts / max(b - a, 1)).tolist()))
    return found


def varied(template: str, filler: np.ndarray, random: np.random.Generator) -> str:
    """The template with some words lost and some of the corpus around it."""
    words = [word for word in template.split() if random.random() > 0.08]
    around = lambda: filler[random.integers(0, len(filler), random.integers(0, 4))].tolist() if len(filler) else []
    return " ".join(around() + words + around())


def temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits that makes held-out paragraphs likeliest."""

    def cost(divisor: float) -> float:
        scaled = logits / divisor
        top = scaled.max(axis=1, keepdims=True)
        return float((np.log(np.exp(scaled - top).sum(axis=1)) + top[:, 0] - scaled[np.arange(len(truth)), truth]).mean())

    return min(np.geomspace(0.25, 8, 41).tolist(), key=cost)


class Classifier:
    """Weights of the fitted regression, and the templates' word pairs."""

    def __init__(self, families: list[str], weights: np.ndarray, bias: np.ndarray):
        self.families, self.weights, self.bias, self.divisor = families, weights.astype(np.float32), bias, 1.0
        self.pairs = {name: template_pairs(name) for name in families if name != UNKNOWN}

    def logits(self, words: Words) -> np.ndarray:
        """One row per paragraph; paragraphs without words are unknown."""
        count = len(words.first) - 1
        buckets, owner = word_features(words)
        sums = np.zeros((count, len(self.families)))
        if len(buckets):
            present, starts, sizes = np.unique(owner, return_index=True, return_counts=True)
            sums[present] = np.add.reduceat(self.weights[buckets], starts, axis=0) * (10 / sizes[:, None])
        sums += self.bias
        sums[np.diff(words.first) == 0, self.families.index(UNKNOWN)] += 1e3
        return sums / self.divisor

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of each stretch of a paragraph that covers enough of a template."""
        pairs = mix(words.hashes[:-1] * np.uint64(STEP) + words.hashes[1:])
        inside = np.ones(len(pairs), bool)
        edges = words.first[(words.first > 0) & (words.first < len(words.hashes))]
        inside[edges - 1] = False
        templates = [template for group in self.pairs.values() for template in group]
        known = np.flatnonzero(inside & np.isin(pairs, np.concatenate(templates)))
        line = np.searchsorted(words.first, known, "right")
        found = []
        for template in templates:
            part = np.isin(pairs[known], template)
            at, owner = known[part], line[part]
            # Places of a later line lie beyond every window of this one.
            width = len(template) + WINDOW_SLACK
            spread = at + owner * width
            last = np.searchsorted(spread, spread + width) - 1
            enough = last - np.arange(len(at)) + 1 >= LEAST_COVER * len(template)
            found.append(np.stack([at[enough], at[last[enough]] + 2]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))

    def confirmed(self, words: Words) -> list[tuple[int, str, float, int]]:
        """Text, family, probability and template pairs covered, of each text that is a notice."""
        logits = self.logits(words)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        shares = odds / odds.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        found = []
        for line in np.flatnonzero(best != self.families.index(UNKNOWN)).tolist():
            a, b = words.first[line], words.first[line + 1]
            pairs = shingles(Words(words.hashes[a:b], None, None, np.array([0, b - a])), 2)[0]
            name = self.families[best[line]]
            covers = [np.isin(template, pairs) for template in self.pairs[name]]
            if max(cover.mean() for cover in covers) >= LEAST_COVER:
                found.append((line, name, float(shares[line, best[line]]), max(int(cover.sum()) for cover in covers)))
        return found

    def notices(self, words: Words) -> list[tuple[int, str, float]]:
        """Paragraph, family and probability of each notice.

        Of windows that overlap, the one that covers most of a template is the
        notice. A paragraph without such windows can be a notice as a whole.
        """
        starts, ends = self.windows(words)
        # Windows with the same words are judged once.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers(BASE, len(words.hashes)), dtype=np.uint64)])
        alike = (sums[ends] - sums[starts]) * unshift(len(sums))[starts]
        _, chosen, kind = np.unique(alike, return_index=True, return_inverse=True)
        verdicts = {}
        for at in range(0, len(chosen), WINDOW_BATCH):
            part = chosen[at : at + WINDOW_BATCH]
            sizes = ends[part] - starts[part]
            first = np.concatenate([[0], np.cumsum(sizes)])
            places = np.arange(first[-1]) + np.repeat(starts[part] - first[:-1], sizes)
            verdicts |= {at + number: notice for number, *notice in self.confirmed(Words(words.hashes[places], None, None, first))}
        judged = [(window, *verdicts[number]) for window, number in enumerate(kind.tolist()) if number in verdicts]
        taken, found = np.zeros(len(words.hashes), bool), []
        for window, name, share, _ in sorted(judged, key=lambda notice: (-notice[3], -notice[2], notice[0])):
            a, b = starts[window], ends[window]
            if not taken[a:b].any():
                taken[a:b] = True
                found.append((int(np.searchsorted(words.first, a, "right")) - 1, name, share))
        lines = {line for line, _, _ in found}
        found += [(line, name, share) for line, name, share, _ in self.confirmed(words) if line not in lines]
        return sorted(found)


def train(documents: DataFrame, text: str = "text", background_texts: int = BACKGROUND) -> Classifier:
    """A classifier for this corpus; ``background_texts`` bounds the documents sampled from it."""
    spark = documents.sparkSession
    texts = documents.select(F.col(text).alias("text")).filter("text is not null")
    lines = (
        smallest_hashes_only(texts, background_texts, "text")
        .orderBy(F.xxhash64("text"))
        .limit(background_texts)
        .select(F.explode(F.slice(F.shuffle(F.split("text", "\n"), F.lit(7)), 1, 2)).alias("line"))
    )
    background = sorted({row["line"] for row in lines.collect()} - {""})
    if background:
        pairs, first = shingles(all_words(background), 2)
        known = np.unique(np.concatenate([pairs for family in TEMPLATES for pairs in template_pairs(family)]))
        alike = np.add.reduceat(np.append(np.isin(pairs, known), False), first[:-1]) * (np.diff(first) > 0)
        background = [line for line, same, count in zip(background, alike, np.diff(first)) if same < 0.3 * max(count, 1)]
    filler = np.array([word for line in background[:500] for word in line.split()[:20]], dtype=object)
    random = np.random.default_rng(11)
    families = [UNKNOWN, *TEMPLATES]
    examples = [(0, line) for line in background]
    for number, group in enumerate(TEMPLATES.values(), 1):
        examples += [(number, template) for template in group]
        examples += [(number, varied(template, filler, random)) for template in group for _ in range(VARIANTS)]
    labels, features = np.array([label for label, _ in examples]), vectors([line for _, line in examples])
    held = random.random(len(examples)) < 0.2
    rows = [(float(label), vector) for label, vector, out in zip(labels, features, held) if not out]
    frame = staged(spark.createDataFrame(rows, ["label", "features"]), "license-examples").coalesce(1)
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=25).fit(frame)
    found = Classifier(families, model.coefficientMatrix.toArray().T, model.interceptVector.toArray())
    judged = found.logits(all_words([line for (_, line), out in zip(examples, held) if out]))
    found.divisor = temperature(judged, labels[held])
    return found


def license_scan(documents: DataFrame, key: str = "doc_id", text: str = "text", background_texts: int = BACKGROUND) -> DataFrame:
    """Per document: ``license`` of its surest notice, all ``licenses``, ``notices`` and ``probability``.

    A document without a notice, or without text, has a null licence, an empty
    list, 0 notices and a null probability. ``background_texts`` documents at
    most show the classifier what ordinary text looks like.
    """
    classifier = train(documents, text, background_texts)

    def scan(batches):
        for batch in batches:
            best, names, counts, shares = [], [], [], []
            for block in text_blocks(batch.column(1)):
                words, first = paragraphs(block)
                found: list[list] = [[] for _ in range(block.size)]
                for line, name, share in classifier.notices(words):
                    found[int(np.searchsorted(first, line, "right")) - 1].append((share, name))
                best += [max(notices)[1] if notices else None for notices in found]
                shares += [max(notices)[0] if notices else None for notices in found]
                names += [sorted({name for _, name in notices}) for notices in found]
                counts += [len(notices) for notices in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(best, pa.string()),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array(counts, pa.int64()),
                    pa.array(shares, pa.float64()),
                ],
                ["key", "license", "licenses", "notices", "probability"],
            )

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, license string, licenses array<string>, notices bigint, probability double"
    return rows.mapInArrow(scan, schema).withColumnRenamed("key", key)
