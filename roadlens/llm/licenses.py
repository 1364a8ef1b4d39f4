"""Licence scans: which licence the paragraphs of a document state.

A paragraph is a line, or a notice wrapped over several lines, with or without comment signs.

A softmax regression over word n-grams names the licence family of a paragraph, or none. It
is trained on altered copies of the notices below against paragraphs of the corpus. How
sure a prediction must be is set on held-out paragraphs. A prediction counts only if the
paragraph also contains most of a notice of that family, and names it: other licences and
versions differ from it in a word or a number. They count as none.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How licences are usually announced, by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction.",
    ),
    "BSD-3-Clause": (
        "Released under the 3-Clause BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or any later version.",
    ),
    "LGPL-3.0": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or any later version.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ),
}
#: Names that people give the licences.
SHORT_NAMES = {
    "Apache-2.0": ("Apache 2.0", "Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache License v2", "ASL 2.0"),
    "MIT": ("MIT", "MIT License", "MIT licence", "MIT/X11 license"),
    "BSD-3-Clause": ("BSD 3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "three-clause BSD license"),
    "GPL-3.0": ("GPLv3", "GPL-3.0", "GPL 3", "GNU GPL v3", "GPL version 3", "GNU General Public License v3.0"),
    "LGPL-3.0": ("LGPLv3", "LGPL-3.0", "LGPL 3", "GNU LGPL v3", "LGPL version 3", "GNU Lesser General Public License v3.0"),
    "MPL-2.0": ("MPL 2.0", "MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 license"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 license"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 license"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
}
#: Sentences that state a licence by name, and sentences that only speak of one.
STATEMENTS = (
    "License: {}", "SPDX-License-Identifier: {}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Released under {}.",
    "Distributed under the terms of the {}.", "This package is released under the {}.", "This project is licensed under the {}.",
    "The code is available under the {}.", "{} licensed.", "This work is published under {}.",
    "Copyright 2020 the authors. {}.", "You may use it under the {}.",
)
MENTIONS = (
    "The {} is easy to read.", "We compared the {} with other licenses.", "Many projects moved away from {} last year.",
    "A talk about the history of the {} and its authors.",
)
#: Notices of other licences and versions, which count as none.
OTHERS = (
    "Licensed under the Apache License, Version 1.1.",
    "SPDX-License-Identifier: Apache-1.1",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, study, copy, merge, embed and modify it.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "Released under the 2-Clause BSD License.",
    "SPDX-License-Identifier: BSD-2-Clause",
    "This work is licensed under the GNU General Public License, version 2.",
    "SPDX-License-Identifier: GPL-2.0-or-later",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
    "by the Free Software Foundation; either version 2 of the License, or any later version.",
    "This program is licensed under the GNU Affero General Public License, version 3.",
    "SPDX-License-Identifier: AGPL-3.0-or-later",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
    "by the Free Software Foundation, either version 3 of the License, or any later version.",
    "This library is licensed under the GNU Lesser General Public License, version 2.1.",
    "SPDX-License-Identifier: LGPL-2.1-or-later",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
    "by the Free Software Foundation; either version 2.1 of the License, or any later version.",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
    "SPDX-License-Identifier: EPL-2.0",
    "Licensed under CC BY 3.0.",
    "Licensed under CC BY-SA 3.0.",
    "Licensed under CC BY-ND 4.0.",
    "Licensed under CC BY-NC-SA 4.0.",
    "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
)
_3 = r"(?: [^\d\s]\S*){0,12} 3(?:\.0)?"  # as the first number after the name
_CC = r"(?: license)?(?: version| v)? 4(?:\.0)?"
#: What tells each family from other licences and versions, in words as ``tokens`` gives them.
NAMES = {family: re.compile(rf"(?<!\S)(?:{name})(?!\S)") for family, name in {
    "Apache-2.0": r"(?:apache(?: software)?(?: license)?|asl)(?: version| v)? 2(?:\.0)?",
    "MIT": r"mit(?! \d)|copy of this software|software and associated",
    "BSD-3-Clause": r"(?:3|three) clause|redistribution and use",
    "GPL-3.0": rf"(?<!lesser )(?<!library )(?<!affero )(?:gnu )?(?:general public license|gplv?){_3}|version 3(?:\.0)? of the gnu (?:general public license|gpl)",
    "LGPL-3.0": rf"(?:lesser general public license|lesser gpl|lgplv?){_3}|version 3(?:\.0)? of the gnu lesser general public license",
    "MPL-2.0": r"(?:mozilla public license|mpl)(?: version| v)? 2(?:\.0)?",
    "CC-BY-4.0": rf"(?:cc by|attribution){_CC}",
    "CC-BY-SA-4.0": rf"(?:cc by sa|attribution share ?alike){_CC}",
    "CC-BY-NC-4.0": rf"(?:cc by nc|attribution non ?commercial){_CC}",
    "CC0-1.0": r"cc 0|waived all copyright",
}.items()}
NONE = "none"
#: Documents whose paragraphs serve as examples without a licence, drawn by a hash of their keys.
BACKGROUND_DOCUMENTS = 300
#: Lines to read of each of them, and how many characters a line has at most on average.
BACKGROUND_LINES, LINE_LENGTH = 50, 400
#: Share of held-out paragraphs without a licence that may be taken for one, before comparison.
FALSE_SHARE = 0.002
#: Share of a notice's words, in pairs, that a paragraph must contain.
MIN_CONTAINED = 0.6
#: Altered copies of each notice and of each statement or mention to train on.
COPIES, STATEMENT_COPIES = 60, 2
#: Signs that open or close a comment line.
COMMENT = re.compile(r"^\s*(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--+|\"{3}|'{3}|dnl\b|rem\b|\.\.(?=\s))+|(?:\*+/|--+>)\s*$", re.IGNORECASE)
#: A wrapped notice and the rest of its first and last line have at most about this many words.
WRAPPED_WORDS = 80


def tokens(paragraph: str) -> list[str]:
    """Lower-case words, numbers and version numbers."""
    return re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", paragraph.lower().replace("licence", "license"))


def grams(words: list[str]) -> set[str]:
    """Runs of one to three words."""
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def _pairs(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:], strict=False)) or {tuple(words)}


@dataclass(frozen=True)
class LicenseModel:
    """n-gram weights per family, the chance a family must reach, and the notices to compare with."""

    families: list[str]
    weights: dict[str, np.ndarray]
    offsets: np.ndarray
    least: float
    notices: dict[str, list[set[tuple[str, ...]]]]

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family (or ``none``), its probability, and the largest share of one of its notices found."""
        words = tokens(paragraph)
        total = self.offsets.copy()
        for gram in grams(words) & self.weights.keys():
            total += self.weights[gram]
        chances = np.exp(total - total.max())
        chances /= chances.sum()
        best = int(chances[1:].argmax()) + 1
        family, chance = self.families[best], float(chances[best])
        if chance < self.least:
            return NONE, chance, 0.0
        own = _pairs(words)
        contained = max(len(own & notice) / len(notice) for notice in self.notices[family])
        named = NAMES[family].search(" ".join(words))
        return (family if named and contained >= MIN_CONTAINED else NONE), chance, contained

    def may_state(self, paragraph: str) -> bool:
        """False if the paragraph lacks every word stem of which each notice has at least one."""
        low = paragraph.lower()
        return any(hint in low for hint in HINTS)


#: Every notice and statement holds one of these.
HINTS = ("licens", "licenc", "copyright", "permission", "redistribut", "cc0", "free software", " under ", "terms of")


def train(background: list[str], seed: int = 5, steps: int = 200) -> LicenseModel:
    """Fits the classifier on altered notices and on paragraphs without a licence."""
    draw = random.Random(seed)
    families = [NONE, *NOTICES]
    statements = {f: [s.format(name) for s in STATEMENTS for name in names] for f, names in SHORT_NAMES.items()}
    notices = {f: [_pairs(tokens(n)) for n in (*texts, *statements[f], *SHORT_NAMES[f])] for f, texts in NOTICES.items()}
    telling = [_pairs(tokens(n)) for texts in (*NOTICES.values(), *SHORT_NAMES.values()) for n in texts if len(tokens(n)) > 1]
    known_pairs = set().union(*telling)

    def states_nothing(words: list[str]) -> bool:
        own = _pairs(words) & known_pairs
        return not own or max(len(own & n) / len(n) for n in telling) < 0.3

    plain = [w for p in background if (w := tokens(p)) and states_nothing(w)]
    filler = [word for words in plain for word in words] or ["text"]
    examples = [(words, 0) for words in plain]
    for label, (family, texts) in enumerate([(NONE, OTHERS), *NOTICES.items()]):
        for text in texts:
            for copy in range(COPIES):
                words = [w for w in tokens(text) if copy == 0 or draw.random() > 0.08]
                names = {f for f, name in NAMES.items() if name.search(" ".join(words))}
                if names != {family} - {NONE}:  # lost what tells it from others
                    continue
                extra = [draw.choice(filler) for _ in range(draw.randrange(0, 12))] if copy else []
                cut = draw.randrange(len(extra) + 1)
                examples.append(([*extra[:cut], *words, *extra[cut:]], label))
    for label, (family, names) in enumerate(SHORT_NAMES.items(), 1):
        spoken_of = [(m.format(name), 0) for m in MENTIONS for name in names]
        for text, of in [(s, label) for s in statements[family]] + spoken_of:
            for copy in range(STATEMENT_COPIES):
                extra = [draw.choice(filler) for _ in range(draw.randrange(0, 8))] if copy else []
                cut = draw.randrange(len(extra) + 1)
                examples.append(([*extra[:cut], *tokens(text), *extra[cut:]], of))
    # sentences about the same things that grant nothing
    loose = [w for texts in NOTICES.values() for t in texts for w in tokens(t)]
    examples += [([draw.choice(loose if draw.random() < 0.4 else filler) for _ in range(draw.randrange(3, 25))], 0) for _ in range(5 * COPIES)]
    draw.shuffle(examples)
    known = {g for texts in (OTHERS, *NOTICES.values(), *statements.values()) for t in texts for g in grams(tokens(t))}
    known |= {g for m in MENTIONS for g in grams(tokens(m.format("")))}
    index = {g: i for i, g in enumerate(sorted(known))}
    x = np.zeros((len(examples), len(index)), np.float32)
    for row, (words, _) in enumerate(examples):
        x[row, [index[g] for g in grams(words) & known]] = 1
    y = np.array([label for _, label in examples])
    fit = np.arange(len(y)) % 5 != 0
    target = np.eye(len(families), dtype=np.float32)[y[fit]]
    weight, offset = np.zeros((len(index), len(families)), np.float32), np.zeros(len(families), np.float32)
    rate, seen = 1.0, x[fit]
    for _ in range(steps):
        logits = seen @ weight + offset
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        miss = chance / chance.sum(axis=1, keepdims=True) - target
        weight -= rate * (seen.T @ miss / len(seen) + 1e-4 * weight)
        offset -= rate * miss.mean(axis=0)
    logits = x[~fit] @ weight + offset
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    wrong = chance[y[~fit] == 0, 1:].max(axis=1) if (y[~fit] == 0).any() else np.zeros(1)
    least = float(np.clip(np.quantile(wrong, 1 - FALSE_SHARE), 0.2, 0.9))
    return LicenseModel(families, {g: weight[i] for g, i in index.items()}, offset, least, notices)


def fit(documents: DataFrame, key: str = "doc_id", text: str = "text", most: int = BACKGROUND_DOCUMENTS,
        lines: int = BACKGROUND_LINES) -> LicenseModel:
    """Trains against the first ``lines`` lines of each of at most ``most`` documents.

    The documents are drawn by key, and only then are their lines read, so no more than
    these reach the driver.
    """
    drawn = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("k")).orderBy(F.xxhash64("k"), "k").limit(most).distinct()
    start = F.slice(F.split(F.substring(F.col(text), 1, lines * LINE_LENGTH), "\n"), 1, lines).alias("lines")
    rows = documents.select(F.col(key).alias("k"), start).join(F.broadcast(drawn), "k").orderBy("k", "lines").limit(most).collect()
    return train([line for row in rows for line in row["lines"] or [] if line.strip()])


def other_bsd(words: str) -> bool:
    """Whether a text spells out a BSD licence with fewer or more clauses than three; all begin alike."""
    spelt_out = "redistribution and use" in words and "software is provided by" in words and "3 clause" not in words
    return spelt_out and ("endorse or promote" not in words or "advertising materials" in words)


def unwrapped(text: str) -> Iterator[list[str]]:
    """Blocks of consecutive lines that hold more than comment signs, without these."""
    block: list[str] = []
    for line in text.split("\n"):
        if bare := COMMENT.sub("", line).strip():
            block.append(bare)
        elif block:
            yield block
            block = []
    if block:
        yield block


def stated(text: str, model: LicenseModel) -> list[tuple[str, float, float]]:
    """What ``classify`` says of each notice in a text, be it one line or wrapped over several.

    Lines that state a licence by themselves come first. Between them, a notice is looked for
    in as many lines on end as the longest notice can take.
    """
    hits = []
    for block in unwrapped(text):
        if not model.may_state(" ".join(block)):
            continue
        alone = [model.classify(line) if model.may_state(line) else (NONE, 0.0, 0.0) for line in block]
        sizes = [len(tokens(line)) for line in block]
        at = 0
        while at < len(block):
            if alone[at][0] != NONE:
                hits.append(alone[at])
                at += 1
                continue
            stop, size, best, end = at + 1, sizes[at], None, at
            while stop < len(block) and alone[stop][0] == NONE and size < WRAPPED_WORDS:
                size += sizes[stop]
                stop += 1
                joined = " ".join(block[at:stop])
                if model.may_state(joined) and (hit := model.classify(joined))[0] != NONE and (best is None or hit[2] > best[2]):
                    best, end = hit, stop
            if best:
                hits.append(best)
            at = max(end, at + 1)
    if any(hit[0] == "BSD-3-Clause" for hit in hits) and other_bsd(" ".join(tokens(text))):
        hits = [hit for hit in hits if hit[0] != "BSD-3-Clause"]
    return hits


def document_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text", model: LicenseModel | None = None) -> DataFrame:
    """One row per document: the licences its paragraphs state.

    ``doc_id, license`` (that of the surest paragraph, null if none), ``licenses`` (all, in
    order of name), ``n_paragraphs`` with a licence, ``probability`` and ``contained`` of the
    surest. A paragraph is a line or a notice wrapped over several. Null and empty texts state none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or fit(documents, key, text))
    kind = documents.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_by = shared.value
        for batch in batches:
            rows = []
            for value in batch.column(1):
                whole = value.as_py() or ""
                hits = stated(whole, found_by) if found_by.may_state(whole) else []
                best = max(hits, key=lambda x: (x[1], x[2], x[0]), default=(None, None, None))
                rows.append((best[0], sorted({h[0] for h in hits}), len(hits), best[1], best[2]))
            types = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.float64(), pa.float64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "license", "licenses", "n_paragraphs", "probability", "contained"])

    return documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, license string, licenses array<string>, n_paragraphs int, probability double, contained double")
