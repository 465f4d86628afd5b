"""Recognising software and content licences by their sentences.

Each known licence sentence has an identifier. A document becomes the sequence of
the identifiers of its known sentences, and ordered rules name the licence whose
sequence occurs in it. Everything is a column expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sentence ends at punctuation before white space, but not inside "v. 2.0".
SENTENCE_END = r"(?<=[.;:!?])(?!(?<=\b[vV]\.)\s+\d)\s+"
# Comment signs may stand on a line between paragraphs.
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"

# Sentences of full licence texts and of standard file headers, each without a sentence end inside.
TEXT_SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-file": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "mpl-2-file": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# The GNU licences: name and version. Their file headers differ in nothing else.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
for _licence, (_name, _version) in GNU.items():
    _terms = f"you can redistribute it and/or modify it under the terms of the {_name}"
    _published = "as published by the Free Software Foundation"
    _later = f"either version {_version} of the License, or (at your option) any later version."
    TEXT_SENTENCES |= {
        f"{_name} terms": f"{_terms} {_published};",
        f"version {_version}": _later,
        f"{_licence}-terms": f"{_terms} {_published}, {_later}",
        f"{_licence}-only": f"{_terms} version {_version} {_published}.",
    }

# The headings that full licence texts begin with.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
TEXT_SENTENCES |= {f"title-{licence}": title for licence, title in TITLES.items()}

# Licences by their SPDX identifier, with the names that one-sentence notices use.
NOTICE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["3-Clause BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
}

for _licence in GNU:
    NOTICE_NAMES[_licence] += [f"{_licence}-only", f"{_licence}-or-later"]

# A notice: an optional subject, a verb, an optional article and the names of one or more licences.
NOTICE = r"^(?:this \w+ is |it is |code is |content is )?(?:licensed|released|distributed|available|published) under (?:either of |either )?(?:the |an? )?(?:terms of (?:either )?the )?"
TAG = r"^(?:.* )?spdx license identifier "
# What stands between the licences of a choice or an SPDX expression, but not inside "or later".
BETWEEN = r" (?:or(?! later)|and|with) (?:the )?"
LINK = r"<[^<>]{1,300}>|\([^()]{0,300}https?:[^()]{1,300}\)"

# Licence rules in order: the sentence sequence of a full text or header names the licence.
# A sequence that a longer rule above contains is not reported again.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-file", "apache-use"]),
    *[(licence, [ids]) for licence in GNU for ids in (f"{licence}-terms", f"{licence}-only")],
    *[(licence, [f"{name} terms", f"version {version}"]) for licence, (name, version) in GNU.items()],
    ("MPL-2.0", ["mpl-2-file"]),
    *[(licence, [f"title-{licence}"]) for licence in TITLES],
    *[(licence, [f"notice-{licence}"]) for licence in NOTICE_NAMES],
]

HINT = r"(?i)licen[cs]e|permission to use|redistribution and use|\bunder (?:the |an? )?(?:terms|mit|gpl|lgpl|agpl|cc|bsd|isc|mpl|apache|creative)"


def normalised(sentence: Column) -> Column:
    """Lower-cased words and numbers, single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _known(pairs: list[tuple[str, str]]) -> Column:
    """A map from normalised text to identifier; names that normalise alike stand once."""
    plain = {" ".join(re.findall(r"[^\W_]+", text.lower())): i for text, i in pairs}
    return F.create_map(*[F.lit(x) for pair in plain.items() for x in pair])


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    Sentences end at punctuation before white space or at a blank line, so they may
    run over line ends; a notice may also stand on a line of its own. A notice or an
    SPDX expression that names several licences gives an identifier for each.
    """
    full = _known([(sentence, i) for i, sentence in TEXT_SENTENCES.items()])
    names = _known([(name, f"notice-{licence}") for licence, own in NOTICE_NAMES.items() for name in own])

    def identify(sentence: Column) -> Column:
        plain = normalised(sentence)
        named = F.regexp_replace(normalised(F.regexp_replace(sentence, LINK, " ")), " at your option$", "")
        named = F.regexp_replace(F.regexp_replace(named, NOTICE, "\x01"), TAG, "\x01")
        notices = F.transform(F.split(F.substring(named, 2, 1000), BETWEEN), lambda name: names[name])
        return F.when(full[plain].isNotNull(), F.array(full[plain])).when(named.startswith("\x01"), notices)

    sentences = F.split(text, f"{SENTENCE_END}|{BLANK_LINE}")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HINT))
    by_sentence = F.array_compact(F.flatten(F.array_compact(F.transform(sentences, identify))))
    by_line = F.array_compact(F.flatten(F.array_compact(F.transform(lines, identify))))
    return F.concat(by_sentence, F.array_except(by_line, by_sentence))


def _rule_text(ids: list[str]) -> str:
    return "".join(f"<{i}>" for i in ids)


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``licenses`` (SPDX identifiers in rule order) and ``license_sentences``.

    NULL, empty and unlicensed texts have two empty arrays. Every row is read on its
    own, so repeated rows, NULL ids and empty tables need no care; other columns are
    ignored.
    """
    text = F.col(text_col).cast("string")
    none = F.array().cast("array<string>")
    found = documents.select(
        F.col(id_col), F.when(text.rlike(HINT), sentence_ids(text)).otherwise(none).alias("license_sentences")
    )
    sequence = F.transform("license_sentences", lambda i: F.concat(F.lit("<"), i, F.lit(">")))
    matched = []
    for n, (licence, ids) in enumerate(RULES):
        longer = [_rule_text(other) for _, other in RULES[:n] if _rule_text(ids) in _rule_text(other)]
        hit = F.col("sequence").contains(_rule_text(ids))
        for other in longer:
            hit = hit & ~F.col("sequence").contains(other)
        matched.append(F.when(hit, F.lit(licence)))
    with_sequence = found.withColumn("sequence", F.array_join(sequence, ""))
    licences = F.when(F.size("license_sentences") > 0, F.array_distinct(F.array_compact(F.array(*matched)))).otherwise(none)
    return with_sequence.select(id_col, licences.alias("licenses"), "license_sentences")
