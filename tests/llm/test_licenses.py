"""Licence notices as people write them, and sentence sequences against a plain search."""

from __future__ import annotations

import random

from callscope.llm import licenses

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "/* SPDX-License-Identifier: GPL-3.0-or-later */": ["GPL-3.0"],
    "# SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "# SPDX-License-Identifier: (LGPL-2.1-or-later AND BSD-3-Clause)": ["BSD-3-Clause", "LGPL-2.1"],
    "# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0"],
    "// Licensed under the Apache License, Version 2.0 <LICENSE-APACHE or\n"
    "// https://www.apache.org/licenses/LICENSE-2.0> or the MIT license\n"
    "// <LICENSE-MIT or https://opensource.org/licenses/MIT>, at your option.": ["Apache-2.0", "MIT"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
    "      Apache License\n   Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS": ["Apache-2.0"],
    "  GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0"],
    "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": ["MPL-2.0"],
    "This tool is free software; you can redistribute it and/or modify it under the terms of the GNU General\n"
    "Public License version 2 as published by the Free Software Foundation.": ["GPL-2.0"],
    "We went to the MIT or the zoo, at your option.": [],
    "Licensed under my own terms or none.": [],
    "SPDX-License-Identifier:": [],
}


def test_notices_and_titles(spark):
    rows = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id int, text string")
    got = {r["doc_id"]: sorted(r["licenses"]) for r in licenses.scan_licenses(rows).collect()}
    assert got == dict(enumerate(NOTICES.values()))


def holds(sequence: list[str], part: list[str]) -> bool:
    return any(sequence[i : i + len(part)] == part for i in range(len(sequence) - len(part) + 1))


def test_sentence_sequences_equal_a_plain_search(spark):
    rng = random.Random(3)
    known = list(licenses.TEXT_SENTENCES)
    several = [ids for _, ids in licenses.RULES if len(ids) > 1]
    rows, want = [(-1, None), (-2, "")], {-1: [], -2: []}
    for number in range(300):
        ids = []
        for _ in range(rng.randrange(5)):
            ids += rng.choice(several) if rng.random() < 0.5 else [rng.choice(known)]
        ids = ids[rng.randrange(2) :]
        noise = [["The license of this text is unknown."] * rng.randrange(2) for _ in ids]
        text = "\n\n".join(s for i, other in zip(ids, noise) for s in [*other, licenses.TEXT_SENTENCES[i]])
        rows.append((number, text))
        found = []
        for n, (licence, rule) in enumerate(licenses.RULES):
            longer = [other for _, other in licenses.RULES[:n] if holds(other, rule)]
            if holds(ids, rule) and not any(holds(ids, other) for other in longer) and licence not in found:
                found.append(licence)
        want[number] = found
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == want
