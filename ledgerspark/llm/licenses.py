"""Finds licence statements in documents with a trained paragraph classifier.

A logistic regression over word n-grams names the licence family of each
paragraph that could hold a statement.  Its training set is made from the
names, phrasings and standard texts below, with sentences that only sound like
licences, or deny one, as an unknown class.  The paragraph is then compared with
the families' names and the sentences that mark their texts: a family counts if
all phrases of one of them stand in it.  A paragraph may state several.  They
are reported if the model's choice is among them and their probability together
passes a threshold set on sentences that the model was not fitted to.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Names under which each family is cited.  Commas part the phrases that must stand in a paragraph as they are.
FAMILIES = {
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache License 2.0", "Apache-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0", "GPL version 3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL-2.0", "GPL version 2"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL v3", "AGPLv3",
                 "AGPL-3.0", "AGPL version 3"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL license", "LGPL-2.1",
             "LGPL-3.0", "LGPLv2.1", "LGPLv3"],
    "BSD": ["BSD License", "BSD 3-Clause", "BSD 2-Clause"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "CC0": ["CC0 1.0", "Creative Commons Zero license"],
    "proprietary": ["All rights reserved"],
} | {f"CC-{code}-4.0": [f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0"]
     for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))}
#: Sentences that mark a licence's own text, which need not name it.
MARKS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy, to deal in, without "
            "restriction"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"],
}
#: Standard texts and file headers.
TEXTS = {
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
            rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
            permit persons to whom the Software is furnished to do so, subject to the following conditions:"""],
    "BSD": ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
            following conditions are met:""",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
                   compliance with the License.""", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   """The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use
                   this file except in compliance with the License."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
                not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
} | {family: [f"""This {thing} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} as
              published by the Free Software Foundation{either} version {version} of the License, or (at your option) any later
              version.""" for thing in ("program", "library") for mark, either in ((":", ", either"), (";", "; either"))]
     for family, name, version in (("GPL-3.0", "General Public License", "3"), ("GPL-2.0", "General Public License", "2"),
                                   ("LGPL", "Lesser General Public License", "2.1"),
                                   ("AGPL-3.0", "Affero General Public License", "3"))}
PHRASINGS = ["{}.", "Released under the {}.", "Licensed under {}.", "Licensed under the {}.",
             "This work is licensed under the {}.", "This software is distributed under the terms of the {}.",
             "Copyright the authors. {}.", "See the {} for the full text.", "Its use is subject to the {}."]
#: Sentences that deny a licence.
DENIALS = ["Not licensed under the {}.", "This work is not released under the {}.", "It is not distributed under the terms of the {}.",
           "The {} does not apply."]
#: Sentences with the same words that state no licence of the text.
UNRELATED = ["Her driver's license was renewed under the new rules.", "The licence fee rose by two percent this year.",
             "The bar lost its license after the inspection.", "The bank reserved all rooms for the public.",
             "Copyright law protects authors.", "He works under the terms of a new contract.",
             "The software was released under pressure.", "All seats are reserved.", "This work is distributed by the city.",
             "The commons are open to the public.", "See the full text of the speech.", "The version was released in May.",
             "Fishing licenses are sold at the harbour.", "The use of the hall is subject to a fee.",
             "The general public was licensed to enter.", "A poetic licence that the critics disliked."]
#: A statement of a licence that is not listed here has at least one of these, in lower case.
CUES = ["licen", "rights reserved", "copyright", "cc by", "cc0", "gpl", "creative commons"]


def _words(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")


def _name_words(name: str) -> list[str]:
    """The words of a name, split as ``_words`` does."""
    return re.findall(r"(?:[^\W_]|\.(?=\d))+", name.lower())


def _phrases(name: str) -> list[str]:
    """The phrases of a name, between blanks."""
    return [f" {' '.join(_name_words(part))} " for part in name.split(",")]


def _anchor(name: str) -> str:
    """The word of a name that fewest other texts hold: a version number or else the longest."""
    return max(_name_words(name), key=lambda w: (len(w) > 2 and w[0].isdigit(), len(w)))


def paragraphs(text):
    """The paragraphs of a text, each as the number of its first line, a separator and its lines, which are numbered too.

    A line continues the one before unless that ends a sentence or is a table's,
    either has no letter or digit, or the line is an item of a list.  Where it starts with a
    capital, the one before must also be as long as wrapped lines are.
    """
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.concat(i.cast("string"), F.lit("\x01"), line))
    after = F.regexp_replace(F.array_join(lines, "\n"),
                             r"""([.!?:]["')\]]*[ \t\r]*|(?<=\x01)[^\p{L}\p{N}\n]*|\|[^|\n]*)\n""", "$1\n\x02")
    before = F.regexp_replace(after, r"\n(?=\d+\x01(?:[^\p{L}\p{N}\n]*(?:\n|$)|[ \t]*(?:[-•]|\d+[.)])[ \t]))", "\n\x02")
    capital = F.regexp_replace(before, r"(?:(?<=\x01[^\n]{0,39})|(?<=[^\n\x01]{121}))\n(?=\d+\x01[^\p{L}\p{N}\n]*\p{Lu})",
                               "\n\x02")
    return F.split(capital, "\n\x02")


_GRAMS = """SELECT *, array_distinct(concat(tokens, transform(sequence(1, greatest(size(tokens) - 1, 1)),
            i -> concat_ws(' ', get(tokens, i - 1), get(tokens, i))))) AS grams FROM __THIS__"""


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The model and the probability below which a paragraph is of no known licence.

    Every fifth sentence calibrates the threshold: halfway between the surest
    wrong answer and the least sure right one, and one half at least.
    """
    cited = [(family, p.format(name)) for family, names in FAMILIES.items() for name in names for p in PHRASINGS]
    cited += [(family, text) for family, texts in TEXTS.items() for text in texts] * 5
    cited += [(UNKNOWN, text) for text in UNRELATED] * 4
    cited += [(UNKNOWN, p.format(name)) for names in FAMILIES.values() for name in names for p in DENIALS]
    rows = (spark.createDataFrame([(i, *row) for i, row in enumerate(cited)], "n int, family string, text string")
            .select("n", "family", _words(F.col("text")).alias("tokens")).coalesce(1).cache())
    names = sorted([*FAMILIES, UNKNOWN])
    labelled = rows.withColumn("label", (F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1).cast("double"))
    steps = [SQLTransformer(statement=_GRAMS), CountVectorizer(inputCol="grams", outputCol="features", binary=True),
             LogisticRegression(maxIter=60, regParam=0.002, elasticNetParam=0.5)]
    model = Pipeline(stages=steps).fit(labelled.where("n % 5 != 0"))
    tried = model.transform(labelled.where("n % 5 = 0")).select(
        F.array_max(vector_to_array("probability")).alias("p"), (F.col("prediction") == F.col("label")).alias("right"))
    right, wrong = tried.agg(F.min(F.when(F.col("right"), F.col("p"))), F.max(F.when(~F.col("right"), F.col("p")))).first()
    rows.unpersist()
    return model, max(0.5, ((right or 0.5) + (wrong or 0.5)) / 2 if (right or 0) > (wrong or 0) else 0.5)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, family, probability, statement`` for each licence that a paragraph states.

    ``paragraph`` is the line it starts in, counted from 0; wrapped lines belong
    to one paragraph.  One that offers several licences has a row for each, and
    one that cites a licence the model does not know, or denies one, has the
    family ``unknown``.  ``probability`` is that of all the paragraph's families
    together.  Very long texts are scanned like others.  Null and empty texts have no statement, and rows
    without an id or repeated rows are scanned like any other.
    """
    model, least = train(docs.sparkSession)
    names = sorted([*FAMILIES, UNKNOWN])
    signs = [(family, name) for group in (FAMILIES, MARKS) for family, cited in group.items() for name in cited]
    known = F.array(*[F.struct(F.lit(family).alias("family"), F.array(*map(F.lit, _phrases(name))).alias("phrases"))
                      for family, name in signs])

    def has_any(text, parts):
        # the array holds the text in lower case, so that it is made once for all parts
        return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, [F.contains(low, F.lit(part)) for part in parts]))

    possible = sorted({*CUES, *(_anchor(name) for _, name in signs)})
    found = (docs.select("doc_id", "text").where(has_any(F.col("text"), possible))
             .select("doc_id", F.explode(paragraphs(F.col("text"))).alias("lines")).where(has_any(F.col("lines"), possible))
             .select("doc_id", F.substring_index("lines", "\x01", 1).cast("int").alias("paragraph"),
                     F.regexp_replace("lines", r"(?<![^\n])\d+\x01", "").alias("statement"))
             # exploding an array of one value keeps Spark from computing the value again for each use
             .select("*", F.explode(F.array(_words(F.col("statement")))).alias("tokens"))
             .select("*", F.explode(F.array(F.concat(F.lit(" "), F.array_join("tokens", " "), F.lit(" ")))).alias("row"))
             .select("*", F.explode(F.array(F.array_distinct(F.filter(
                 known, lambda sign: F.forall(sign["phrases"], lambda phrase: F.contains(F.col("row"), phrase)))["family"])))
                     .alias("named"))
             .withColumn("cued", has_any(F.col("statement"), CUES)).where(F.col("cued") | (F.size("named") > 0)))
    chances = F.explode(F.array(vector_to_array("probability"))).alias("chances")
    families = F.array(*map(F.lit, names))
    scored = model.transform(found).select("doc_id", "paragraph", "statement", "named", "cued", chances).withColumns({
        "likeliest": F.element_at(families, F.array_position("chances", F.array_max("chances")).cast("int")),
        "together": F.aggregate(F.zip_with(families, "chances", lambda family, p: F.when(
            F.array_contains("named", family), p).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b)})
    sure = F.array_contains("named", F.col("likeliest")) & (F.col("together") >= least)
    # a reservation of all rights often stands beside the licence that is granted
    granted = F.array_remove("named", "proprietary")
    stated = F.when(~sure, F.array(F.lit(UNKNOWN))).when(F.size(granted) > 0, granted).otherwise(F.col("named"))
    return scored.where(F.col("cued") | sure).select(
        "doc_id", "paragraph", F.explode(stated).alias("family"),
        F.when(sure, F.col("together")).otherwise(F.array_max("chances")).alias("probability"), "statement")
