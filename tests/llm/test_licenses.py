"""The short notices here are made up for the tests, and worded unlike any one template."""

import re
import textwrap
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtide.llm import license_templates
from airtide.llm.licenses import (
    train_license_model,
    scan_licenses,
    best_confirmed_finding,
)
from tests.llm.corpus import (
    make_text_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# Opening lines of standard license texts and headers.
GNU = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU {}General Public License as published by the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version."
)
LICENSE_HEADERS = [
    ("GPL", GNU.format("")),
    ("LGPL", GNU.format("Lesser ")),
    ("LGPL", GNU.format("Library ")),
    ("AGPL", GNU.format("Affero ")),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software',
    ),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one",
    ),
]
LICENSE_NOTICES = {
    "Our widget library is distributed under the MIT license (see the file COPYING).": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "The game is published under the GNU General Public License v2.": "GPL",
    "Bindings are available under the GNU Lesser General Public License.": "LGPL",
    "The server is released under the GNU Affero General Public License!": "AGPL",
    "Photos licensed under CC BY-NC 2.5 unless noted.": "CC-BY-NC",
    "Text is available under CC BY-SA 3.0; additional terms may apply.": "CC-BY-SA",
    "Figures: released under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
}
UNRECOGNIZED_TEXTS = [
    "Licensed under the Frobnicator Community License.",
    "The pilot lost her license after the general public complained.",
    "Released under heavy guard, the prisoner waved.",
    "We reserved all the tables on the right.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        make_text_df(
            spark,
            make_edge_case_rows(
                *(f"the {random_text(s, 20)} of this" for s in range(200))
            ),
        )
    )


def test_confirms_unseen_notices_and_rejects_other_texts(spark, model):
    texts = [*LICENSE_NOTICES, *UNRECOGNIZED_TEXTS]
    actual = sorted(
        scan_licenses(make_text_df(spark, enumerate(texts)), model).collect()
    )
    expected = [[family] for family in LICENSE_NOTICES.values()] + [[]] * len(
        UNRECOGNIZED_TEXTS
    )
    assert [row.families for row in actual] == expected


def test_classifies_standard_headers_regardless_of_line_wrapping(spark, model):
    def wrap_header(header, width, prefix):
        notice = f"Copyright (c) 2020 Example Ltd. All rights reserved. {header}"
        return textwrap.fill(
            notice, width, initial_indent=prefix, subsequent_indent=prefix
        )

    layouts = [(999, ""), (72, " * "), (50, "# "), (64, "// ")]
    texts = [
        wrap_header(header, *layout)
        for _, header in LICENSE_HEADERS
        for layout in layouts
    ]
    scanned_df = scan_licenses(make_text_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    actual = [
        row[0]
        for row in scanned_df.select(
            best_confirmed_finding(F.col("findings")).family
        ).collect()
    ]
    assert actual == [family for family, _ in LICENSE_HEADERS for _ in layouts]


def test_negated_notices_are_not_confirmed(spark, model):
    expected = {
        "This work is not licensed under the MIT License.": [],
        "It isn't currently released under the GNU Affero General Public License.": [],
        "This Source Code Form is never subject to the terms of the Mozilla Public License": [],
        "Believe it or not. Licensed under the MIT License.": ["MIT"],
        "License: MIT": ["MIT"],
    }
    actual = sorted(
        scan_licenses(make_text_df(spark, enumerate(expected)), model).collect()
    )
    assert [row.families for row in actual] == list(expected.values())


def test_probabilities_are_calibrated_on_unseen_phrasings(model):
    names = {
        **license_templates.LICENSE_NAMES,
        "unknown": ("the Zebra License", "our own house terms"),
    }
    prefixes = (
        "Offered under",
        "You may share this under",
        "All files fall under",
        "Covered by",
    )
    cases = [
        (f"{a} {b}", family)
        for family in names
        for b in names[family]
        for a in prefixes
    ]
    probs = model.probabilities(pa.array([text for text, _ in cases]))
    correct = [
        model.classes[pred] == label
        for pred, (_, label) in zip(probs.argmax(axis=1), cases)
    ]
    assert (
        np.mean(correct) > 0.9
        and abs(probs.max(axis=1).mean() - np.mean(correct)) < 0.1
    )


def test_logits_and_similarities_match_reference_implementation(model):
    words = model.vocabulary.words.to_pylist()
    bigrams = [
        tuple(words[i] for i in divmod(code, len(words)))
        for code in model.vocabulary.bigrams
    ]
    weights = dict(zip(words + bigrams, model.weights))
    for text, logits in zip(
        LICENSE_NOTICES, model.logits(pa.array([*LICENSE_NOTICES]))
    ):
        tokens = re.findall(r"[a-z0-9©]+", text.lower())
        features = {*tokens, *pairwise(tokens)}
        assert logits == pytest.approx(
            model.biases + sum(weights.get(f, 0) for f in features)
        )
        expected = max(
            len(template & features) / len(template)
            for template in model.templates[LICENSE_NOTICES[text]]
        )
        assert model.compare(text, LICENSE_NOTICES[text], 1.1)[0].similarity == expected


def test_ties_prefer_unknown_then_last_family_by_name(spark, model):
    uniform_model = replace(model, weights=0 * model.weights, biases=0 * model.biases)
    docs = make_text_df(spark, enumerate(LICENSE_NOTICES))
    assert not any(
        row.findings for row in scan_licenses(docs, uniform_model, 0).collect()
    )
    finding = (
        "struct(name AS family, 4 AS matched, 0.9 AS probability, true AS confirmed)"
    )
    tied_findings = f"transform(array('MIT', 'BSD'), name -> {finding})"
    assert (
        spark.range(1)
        .select(best_confirmed_finding(F.expr(tied_findings)).family)
        .first()[0]
        == "MIT"
    )


def test_prose_is_unknown_with_high_probability(model):
    probs = model.probabilities(
        pa.array(["", *(random_text(seed, 30) for seed in range(500, 550))])
    )
    assert probs.sum(axis=1) == pytest.approx(1) and probs[:, 0].min() > 0.9


def test_paraphrase_is_detected_but_not_confirmed(spark, model):
    (row,) = scan_licenses(
        make_text_df(spark, [(1, "We chose the MIT License.")]), model
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MIT", False)
    ]
    assert row.families == []


def test_finding_spans_match_paragraphs_with_edge_case_rows(spark, model):
    first, *_, last = LICENSE_NOTICES
    # Unlike the default alphabet, these letters cannot accidentally spell a license abbreviation.
    filler = random_text(1, 150_000, "qrstuvw")
    text = "\n".join(
        ["é😀", first, f"{filler} Released under CC0. {filler}", "", last, first]
    )
    rows = make_edge_case_rows(text)
    actual = scan_licenses(
        with_conflicting_columns(make_text_df(spark, rows)), model
    ).collect()
    families = ["MIT", "proprietary", "public-domain"]
    assert len(actual) == len(rows)
    assert [row.families for row in actual if row.findings] == [families] * 2
    spans = [text[finding.start : finding.stop] for finding in actual[0].findings]
    assert [span for span in spans if "CC0" not in span] == [first, last, first]


def test_trains_on_custom_templates_with_empty_corpus(spark):
    model = train_license_model(
        make_text_df(spark, []), {"house": ["Shared by our house rules only"]}, 40
    )
    assert scan_licenses(make_text_df(spark, []), model).collect() == []
    docs = make_text_df(spark, [(1, "Shared by our house rules only.")])
    assert scan_licenses(docs, model).first().families == ["house"]
