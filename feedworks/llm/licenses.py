"""License scans with a trained paragraph classifier, in DataFrame operations only.

Texts are split into passages: paragraphs, and sentences within them.  Wrapped
lines are joined and their comment signs dropped.  A logistic regression over
sparse word n-grams gives each passage a probability for every license family,
for notices of other licenses, and for ordinary text.

It learns from notices made of every license name and every usual phrasing, and,
as ordinary text, from the passages without license words in a bounded sample of
documents.  Notices that name two licenses are taught to both, so that each gets
its share of the probability.

Two bounds are calibrated on rows that the classifier has not learnt from.  A
passage is a notice above the probability that hardly any ordinary passage
reaches.  A predicted family must be confirmed: the passage holds the words of one
of its templates, version included.  It must also have more than the probability
that confirmed families hardly ever reach in notices of licenses never seen before.
A notice without such a family is ``unknown``.

Only passages with a license word or a pair of words of a license name are
classified; a pattern over the plain text finds them, so other text is never split
into words.  Null and empty texts have no passages.
"""

from __future__ import annotations

import re
from itertools import groupby, pairwise, permutations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.folds import drawn
from feedworks.sources import tables

SAMPLE = 2_000
UNKNOWN = "unknown"
# The part of a template's words that a notice must hold; short templates must be held whole.
HELD = 0.9
# The part of unseen licenses' notices that may reach the bound of a known family.
MISTAKEN = 0.05
# Words of lower-case text that may be a notice, whether a known one or not.
LICENSE_WORDS = (
    r"licen[cs]|copyright|spdx|permission[^.]*granted|redistribution|creative\s+commons|all\s+rights\s+reserved|"
    r"\b[al]?gpl|(?:released|distributed|published|available)\s+under"
)
COMMENT_SIGNS = r"(?m)^[ \t]*[/*#;%<!>|-]+[ \t]*"
# Blank lines, and spaces after a sentence; a number goes on with it, as in "v. 2.0".
PASSAGE_END = r"\n\s*\n|(?<=[.!?])\s++(?!\d)"

# Names of public licenses by SPDX name of the family; each is also a template of its family.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache Software License 2.0", "Apache 2", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL version 2", "GPLv2", "GPL-2.0-only"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL version 3", "GPLv3", "GPL-3.0-only"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "LGPLv2.1", "LGPL-2.1-only"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPLv3", "LGPL-3.0-only"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPLv3", "AGPL-3.0-only"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license", "New BSD License", "Modified BSD License"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
}
# Sentences of license texts and headers that stand alone; templates too.
SENTENCES = {
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "GPL-2.0": ("the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",),
    "GPL-3.0": ("the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",),
    "LGPL-2.1": ("the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",),
    "LGPL-3.0": ("the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3",),
    "AGPL-3.0": ("the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",),
    # The opening that all BSD licenses share; only later clauses tell them apart.
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ),
    UNKNOWN: (
        "All rights reserved. No license is granted.",
        "All rights reserved.",
        "Copyright by the authors.",
        "SPDX-License-Identifier:",
        "See the license for details.",
        "You may not use this file except in compliance with the License.",
        "Permission to use, copy, modify and distribute this software for any purpose is hereby granted.",
    ),
}
# Licenses that belong to no family above: some to learn from, others to calibrate with.
OTHER_NAMES = (
    "license",
    "software license",
    "license in the enclosed file",
    "accompanying agreement",
    "license of its own",
    "public license",
    "ISC License",
    "zlib License",
    "Apache License, Version 1.1",
    "GNU General Public License, version 1",
    "Creative Commons Attribution-NoDerivs 4.0 International License",
    "Creative Commons Attribution-NonCommercial-NoDerivs 4.0 International License",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC BY-ND 4.0",
    "CC BY-NC-ND 4.0",
    "CC BY-NC-SA 4.0",
    "Mozilla Public License 1.1",
    "Eclipse Public License 2.0",
    "Artistic License 2.0",
    "PostgreSQL License",
    "Open Software License 3.0",
    "Q Public License 1.0",
    "CeCILL License 2.1",
    "W3C Software Notice and License",
    "Microsoft Public License",
)
UNSEEN_NAMES = (
    "Boost Software License 1.0",
    "European Union Public Licence",
    "Common Development and Distribution License",
    "Open Font License",
    "Python Software Foundation License",
    "Academic Free License 3.0",
    "Unlicense",
    "license agreement of the company",
)
PHRASINGS = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Released under {}.",
    "Released under the {}.",
    "Licensed under {}.",
    "Licensed under the {} (the License)",
    "Distributed under the terms of the {}",
    "This project is licensed under the {}.",
    "Use of this software is governed by the {}.",
    "This work is licensed under a {}.",
    "This file is subject to the terms of the {}.",
    "You can redistribute it and/or modify it under the {} or any later version.",
)
JOINT_PHRASINGS = ("Licensed under either of the {} or the {}.", "Dual licensed: {} and {}")
# Ordinary text that shares words with the notices.
ORDINARY = (
    "The license plate of the car was new.",
    "Her driving licence was revoked, and he had no license to fish.",
    "A licensed doctor must renew the license every year.",
    "The driver lost the license on the way home.",
    "The copyright law of the country is old.",
    "Permission to enter the building was granted by the owner.",
    "She was released under the terms of the court and went to work.",
    "This work is of its own kind.",
    "A version of the file is subject to review by the public.",
)


def _words(text: Column) -> Column:
    """Lower-case words and numbers: ``GPLv3`` and ``GPL, version 3`` are alike, and so are both spellings of license."""
    parts = F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^a-z0-9]+|(?<=[a-z])(?=v?[0-9])")
    return F.filter(parts, lambda w: ~w.isin("", "v", "version"))


def _grams(words: Column) -> Column:
    """The distinct words and pairs of neighbouring words.

    ``words`` is bound once, as a filter on the result would otherwise split the
    text again for every word.
    """

    def both(own: Column) -> Column:
        return F.array_distinct(F.concat(own, F.transform(own, lambda w, i: F.concat_ws(" ", w, F.get(own, i + 1)))))

    return F.get(F.transform(F.array(words), both), F.lit(0))


def _passages(docs: DataFrame) -> DataFrame:
    """``place`` and ``passage`` of each passage, beside the other columns."""
    others = [c for c in docs.columns if c != "text"]
    plain = F.regexp_replace("text", COMMENT_SIGNS, "")
    parts = docs.select(*others, F.posexplode(F.split(plain, PASSAGE_END)).alias("place", "passage"))
    return parts.select(*others, F.col("place").cast("bigint").alias("place"), F.regexp_replace("passage", r"\s+", " ").alias("passage"))


def _name_pattern() -> str:
    """A pattern for lower-case text that holds two neighbouring words of a license name.

    Pairs of nothing but stop words are left out, as most texts have them.
    """
    common = set(StopWordsRemover.loadDefaultStopWords("english"))
    split = [re.findall("[a-z]+|[0-9]+", name.lower()) for names in NAMES.values() for name in names]
    pairs = sorted({pair for words in split for pair in pairwise(words) if not common.issuperset(pair)})
    by_first = (f"{first}[^a-z0-9]*(?:{'|'.join(p[1] for p in same)})" for first, same in groupby(pairs, lambda p: p[0]))
    return f"(?<![a-z0-9])(?:{'|'.join(by_first)})(?![a-z0-9])"


def _near(text: str) -> Column:
    """Whether a text holds a license word or two neighbouring words of a license name."""
    return F.lower(text).rlike(f"{LICENSE_WORDS}|{_name_pattern()}")


FAMILIES = sorted({*NAMES, *SENTENCES} - {UNKNOWN})
# Labels after those of the families.
OTHER, PLAIN = len(FAMILIES), len(FAMILIES) + 1


def _labelled(spark: SparkSession, texts: list[tuple[int, str]]) -> DataFrame:
    rows = ", ".join(f"struct({label}.0D as label, {_quoted(text)} as passage)" for label, text in texts)
    return spark.range(1).selectExpr(f"inline(array({rows}))")


def notices(spark: SparkSession, phrasings: tuple[str, ...] = PHRASINGS, others: tuple[str, ...] = OTHER_NAMES) -> DataFrame:
    """Notices as ``label`` and ``passage``: every license name in every phrasing."""
    named = [(FAMILIES.index(family), name) for family, names in NAMES.items() for name in names]
    named = _labelled(spark, named + [(OTHER, name) for name in others])
    phrased = F.explode(F.array(*map(F.lit, phrasings))).alias("phrasing")
    return named.select("label", "passage", phrased).select("label", F.replace("phrasing", F.lit("{}"), "passage").alias("passage"))


def _taught_notices(spark: SparkSession) -> DataFrame:
    """All notices to learn from, with whole sentences and with notices of two licenses."""
    label = {name: i for i, name in enumerate([*FAMILIES, UNKNOWN])}
    alone = [(label[family], text) for family, texts in SENTENCES.items() for text in texts]
    joint = [
        (label[family], phrasing.format(NAMES[a][i], NAMES[b][i]))
        for a, b in permutations(NAMES, 2)
        for i, phrasing in enumerate(JOINT_PHRASINGS)
        for family in (a, b)
    ]
    return notices(spark).union(_labelled(spark, alone + joint))


class LicenseModel:
    """The fitted classifier, its vocabulary, and the probabilities that notices and named families must reach."""

    def __init__(self, counts: CountVectorizerModel, classifier: LogisticRegressionModel):
        self.counts, self.classifier, self.notice, self.family = counts, classifier, 0.5, 0.2

    def probabilities(self, passages: DataFrame) -> DataFrame:
        """Passages with their ``words`` and ``chances``: a probability for each family, other notices and ordinary text."""
        words = passages.withColumn("words", _words(F.col("passage"))).withColumn("grams", _grams(F.col("words")))
        scored = self.classifier.transform(self.counts.transform(words))
        return scored.withColumn("chances", vector_to_array("probability")).select(*passages.columns, "words", "chances")

    def decide(self, scored: DataFrame) -> DataFrame:
        """One row for each license that a notice states, and how probable a notice it is."""
        found = scored.withColumn("probability", 1 - F.get("chances", F.lit(PLAIN))).where(F.col("probability") >= self.notice)
        named = F.filter(_confirmed(), lambda family: family["chance"] > self.family)
        found = found.withColumn("stated", F.array_distinct(F.transform(named, lambda family: family["name"])))
        return found.withColumn("license", F.explode(F.when(F.size("stated") > 0, F.col("stated")).otherwise(F.array(F.lit(UNKNOWN)))))


def _held_templates() -> Column:
    """The templates, as ``label``, ``name`` and ``words``, whose words a passage holds."""
    known = [(family, text) for kind in (NAMES, SENTENCES) for family, texts in kind.items() if family != UNKNOWN for text in texts]
    templates = [
        F.struct(F.lit(FAMILIES.index(family)).alias("label"), F.lit(family).alias("name"), F.array_distinct(_words(F.lit(text))).alias("words"))
        for family, text in known
    ]
    return F.filter(F.array(*templates), lambda t: F.size(F.array_intersect(t["words"], "words")) >= HELD * F.size(t["words"]))


def _confirmed() -> Column:
    """The families with a template that a passage holds, as ``name`` and ``chance``."""
    return F.transform(_held_templates(), lambda t: F.struct(t["name"].alias("name"), F.get("chances", t["label"]).alias("chance")))


def fit_licenses(docs: DataFrame, sample: int = SAMPLE) -> LicenseModel:
    """Learns from made notices and from about ``sample`` different texts, however often each is repeated."""
    spark = docs.sparkSession
    different = docs.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    texts = docs.select("text").where(drawn(F.lit(sample / max(1, different)))).distinct()
    # Whatever may be a notice, known or not, must not be learnt as ordinary text.
    plain = _passages(texts).where(~F.lower("passage").rlike(LICENSE_WORDS))
    plain = plain.withColumn("words", F.when(_near("passage"), _words(F.col("passage"))))
    plain = plain.where(F.col("words").isNull() | (F.size(_held_templates()) == 0)).select(F.lit(float(PLAIN)).alias("label"), "passage")
    plain = plain.withColumn("tested", F.pmod(F.xxhash64("passage"), F.lit(4)) == 0).checkpoint()
    taught = _taught_notices(spark).withColumn("weight", F.lit(30.0))
    stated = _labelled(spark, [(PLAIN, text) for text in ORDINARY]).withColumn("weight", F.lit(10.0))
    ordinary = plain.where("not tested").select("label", "passage", F.when(_near("passage"), 10.0).otherwise(1.0).alias("weight"))
    rows = taught.union(stated).union(ordinary).withColumn("grams", _grams(_words(F.col("passage"))))
    seen = CountVectorizer(inputCol="grams").fit(rows.where("weight > 1")).vocabulary
    # Stop words alone say nothing about a license.
    common = set(StopWordsRemover.loadDefaultStopWords("english"))
    counts = CountVectorizerModel.from_vocabulary([g for g in seen if not common.issuperset(g.split(" "))], "grams", "features")
    counts.setBinary(True)
    # The sample is small, and fitting reads it many times.
    training = counts.transform(rows).select("label", "weight", "features").coalesce(8).checkpoint()
    fitted = LogisticRegression(regParam=0.0005, maxIter=60, weightCol="weight", family="multinomial").fit(training)
    model = LicenseModel(counts, fitted)
    reached = model.probabilities(plain.where("tested").where(_near("passage"))).agg(F.max(1 - F.get("chances", F.lit(PLAIN)))).first()[0]
    model.notice = max(0.5, min(0.9, reached or 0.0))
    unseen = model.probabilities(notices(spark, others=UNSEEN_NAMES).where(F.col("label") == OTHER))
    likeliest = F.coalesce(F.array_max(F.transform(_confirmed(), lambda family: family["chance"])), F.lit(0.0))
    model.family = max(0.1, unseen.agg(F.percentile(likeliest, F.lit(1 - MISTAKEN))).first()[0])
    return model


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def license_report(docs: DataFrame) -> DataFrame:
    """One row for each license notice: its document, place among the passages, license and probability."""
    docs = docs.select("doc_id", "text")
    model = fit_licenses(docs)
    passages = _passages(docs.where(_near("text"))).where(_near("passage"))
    found = model.decide(model.probabilities(passages))
    return found.select("doc_id", "place", "license", "probability", "passage")


def run_license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents."""
    return license_report(tables.load(spark, tables_dir, "documents"))
