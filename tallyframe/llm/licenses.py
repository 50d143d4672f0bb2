"""Find license texts and notices in documents.

Templates and documents are compared by five-word shingles. Documents are covered by
overlapping windows, one set of widths for short notices and longer ones for whole texts, so a
template always lies inside a window at most about twice its size. MinHash bands over the
windows retrieve templates; a pair that shares enough shingles to count is retrieved with a
probability above 99 %. Retrieved templates are verified by exact shingle containment.

Declarations of fewer than five words, such as SPDX lines and ``License: MIT``, hold no shingle;
they are found by their fixed forms.
"""

from __future__ import annotations

import re
from collections import defaultdict
from importlib.resources import files

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.windows import names
from tallyframe.session import read_table

SHINGLE = 5
CONTAINMENT = 0.8
#: Templates of up to so many shingles must occur whole: one word can make another license of them.
WHOLE = 16
BANDS = 24

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_GNU = "under the terms of the GNU {} as published by the Free Software Foundation, {}version {}"
_VERBS = ("licensed", "released", "distributed", "available", "published", "provided")


def _gnu(name: str, short: str, version: str) -> list[str]:
    """Notices and short statements of a GNU license."""
    notices = [_GNU.format(name, either, version) for either in ("either ", "")]
    major = [version, f"{version}.0"] if "." not in version else [version]
    forms = [f"under the GNU {name}{mark}{v}" for v in major for mark in (" version ", " v", " ")]
    forms += [f"under the {gnu}{short}{mark}{v}" for v in major for gnu in ("GNU ", "") for mark in (" version ", " v", " ")]
    return notices + [f for f in forms if len(f.replace(".", " ").split()) >= SHINGLE]


def _creative_commons(short: str, *names: str) -> list[str]:
    forms = [f"under {the}CC {short} 4.0" for the in ("", "the ", "a ")]
    return forms + [f"Creative Commons {name} 4.0" for name in names]


def _named(*names: str) -> list[str]:
    return [f"{verb} under the {name}" for verb in _VERBS for name in names]


#: License name -> texts and notices that declare it.
TEMPLATES: dict[str, list[str]] = {
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "under the Apache 2.0 license",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [_BSD, *_named("BSD License"), "under the BSD 2-Clause", "under the BSD 3-Clause"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "Attribution-Share-Alike"),
    "CC0-1.0": ["under CC0 1.0 Universal", "under the CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["under the Eclipse Public License 2.0", "the terms of the Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0"],
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "ISC": [
        *_named("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3"),
    "MIT": [_PERMISSION, *_named("MIT License", "MIT licence")],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
for _text in files(__package__).joinpath("license_texts").iterdir():
    TEMPLATES[_text.name.removesuffix(".txt")].append(_text.read_text("utf-8"))

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _shingles(text: bytes | None) -> np.ndarray:
    """Names of the five-word shingles; letters are lower-cased and punctuation ignored."""
    words = (text or b"").translate(_PLAIN).split()
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return names(hashes, SHINGLE)[: len(words) - SHINGLE + 1]


_SEEDS = np.random.default_rng(7).integers(1, 2**63, (BANDS, 1), np.int64).astype(np.uint64) | np.uint64(1)


def _lowest(values: np.ndarray, step: int) -> np.ndarray:
    """The smallest value of every ``step`` columns."""
    return values if step == 1 else np.minimum.reduceat(values, np.arange(0, values.shape[1], step), axis=1)


_SPDX = re.compile(rb"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
_NAME = (
    rb"(?:the\s+|an?\s+)?[\"'(]?(?:gnu\s+)?"
    rb"(?:(?P<gnu>[al]?gpl)(?:[\s-]*(?:version\s*|v\.?\s*)?(?P<version>[123](?:\.\d)?))?"
    rb"|(?P<plain>mit|isc|bsd|unlicense)|(?P<apache>apache)(?:\s+license)?,?[\s-]*(?:version\s*|v\.?\s*)?2(?:\.0)?"
    rb"|(?P<weak>mpl|epl)[\s-]*(?:version\s*|v\.?\s*)?2(?:\.0)?)(?!\w)"
)
#: For lower-case text. Each starts with fixed letters, which are searched for much faster than a choice.
_SHORT = [
    re.compile(rb"under(?:(?<=ed under)|(?<=available under))\s+" + _NAME),
    re.compile(rb"licen[cs]e\s*[:=]\s*" + _NAME),
    re.compile(rb"cc(?<!\wcc)[\s-](?P<cc>by(?:-nc)?(?:-sa|-nd)?)[\s-](?P<cc_version>[1-4]\.\d)\b"),
]
_VERB = re.compile(rb"\b(?:(?:licen[cs]|releas|distribut|publish|provid)ed|available) $")


def short_declarations(text: bytes) -> set[str]:
    """Licenses declared by an SPDX line or by their short name. A GNU license without a version is
    reported without one, an SPDX identifier that no template has as it stands."""
    found = set()
    for line in _SPDX.finditer(text):
        terms = re.sub(r"\bWITH\s+\S+", "", line[1].decode("ascii", "replace")).replace("(", " ").replace(")", " ").split()
        for term in terms:
            if term not in ("AND", "OR"):
                name = re.sub(r"(-only|-or-later|\+)$", "", term)
                found.add("BSD" if re.fullmatch(r"BSD-\d-Clause", name) else name)
    lower = text.lower()
    for match in (m for pattern in _SHORT for m in pattern.finditer(lower)):
        if match[0].startswith(b"under") and not _VERB.search(lower, max(0, match.start() - 14), match.start()):
            continue
        part = {k: v.decode().upper() for k, v in match.groupdict().items() if v}
        if "gnu" in part:
            version = part.get("version", "")
            found.add(part["gnu"] + (f"-{version if '.' in version else version + '.0'}" if version else ""))
        elif "cc" in part:
            found.add(f"CC-{part['cc']}-{part['cc_version']}")
        elif "plain" in part:
            found.add("Unlicense" if part["plain"] == "UNLICENSE" else part["plain"])
        else:
            found.add("Apache-2.0" if "apache" in part else f"{part['weak']}-2.0")
    return found


class LicenseScanner:
    """Templates indexed by window width and band. A template must have five words or more."""

    def __init__(self, templates: dict[str, list[str]]):
        self.templates = [(name, np.unique(_shingles(t.encode()))) for name, texts in templates.items() for t in texts]
        self.index: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for i, (name, own) in enumerate(self.templates):
            if not len(own):
                raise ValueError(f"a template of {name} has fewer than {SHINGLE} words")
            half = 1 << (len(own) - 1).bit_length()
            for low in _lowest(own * _SEEDS, len(own))[:, 0].tolist():
                self.index[half][low].add(i)
        #: Per width, which leading 16 bits occur among the templates: rules out most windows.
        self.leading = {half: np.zeros(1 << 16, bool) for half in sorted(self.index)}
        for half, leading in self.leading.items():
            leading[[low >> 48 for low in self.index[half]]] = True

    def scan(self, text: bytes | None) -> dict[str, float]:
        """License name -> largest containment of one of its templates, where it suffices."""
        shingles, found = _shingles(text), dict.fromkeys(short_declarations(text or b""), 1.0)
        if not len(shingles):
            return found
        blocks, width = shingles * _SEEDS, 1
        for half, leading in self.leading.items():
            blocks, width = _lowest(blocks, half // width), half
            # A window is two neighbouring blocks; the last block also stands alone. Windows of
            # a single shingle equal their template or miss it, so one band is enough.
            lows = blocks[:1] if half == 1 else np.minimum(blocks, np.concatenate([blocks[:, 1:], blocks[:, -1:]], axis=1))
            band, window = np.nonzero(leading[lows >> np.uint64(48)])
            pairs = {
                (at, i)
                for at, low in zip(window.tolist(), lows[band, window].tolist())
                for i in self.index[half].get(low, ())
            }
            for window, i in pairs:
                name, own = self.templates[i]
                share = float(np.isin(own, shingles[window * half : (window + 2) * half]).mean())
                if share >= (CONTAINMENT if len(own) > WHOLE else 1):
                    found[name] = max(share, found.get(name, 0.0))
        return found


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, license, containment): one row for each license found in each row of ``docs``.

    NULL, empty and unlicensed texts give no row; repeated rows give repeated results.
    """
    chosen = templates or TEMPLATES
    made: list[LicenseScanner] = []

    @F.arrow_udf("array<struct<license:string,containment:double>>")
    def found(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(LicenseScanner(chosen))
        kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64())]))
        return pa.array([sorted(made[0].scan(t).items()) for t in texts.to_pylist()], kind)

    scanned = docs.select("doc_id", F.explode(found(F.col("text").cast("binary"))).alias("f"))
    return scanned.select("doc_id", "f.license", "f.containment")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses declared in each document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
