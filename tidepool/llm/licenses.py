"""Find licence statements in texts by the Dice coefficient over word bigrams.

A statement may stand anywhere in a text. A passage can only reach the wanted coefficient
with a template if they share most bigrams, so one of the template's rarest bigrams must
occur. Around such places the closest run of words is searched. Of statements that
overlap, the closest counts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.batches import with_text_columns

#: Usual wordings of licence statements and grants, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                         "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
            "above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related rights to this work to the public domain worldwide."),
    *[(name, f"This {what} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as "
             f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
      for name, what, sign, kind, version in [
          ("GPL-2.0-or-later", "program", ";", "", "2"), ("LGPL-2.1-or-later", "library", ";", "Lesser ", "2.1"),
          ("LGPL-3.0-or-later", "library", ":", "Lesser ", "3"), ("AGPL-3.0-or-later", "program", ":", "Affero ", "3")]],
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    *[(name, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
             "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
             "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
             f"documentation and/or other materials provided with the distribution. {third}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
      for name, third in [
          ("BSD-2-Clause", ""),
          ("BSD-3-Clause", "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
                           "from this software without specific prior written permission. ")]],
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Words too frequent in any text to tell a licence.
FREQUENT = frozenset(b"a above all and any are as at be by for from in is it may of on or other that the this to use used with without you".split())
#: ASCII letters in lower case and digits stay; line ends stay; other ASCII signs become spaces.
NORMAL = bytes(b if b > 127 or b == 10 or chr(b).isalnum() else 32 for b in range(256))


def normalised(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").lower().translate(NORMAL)


def bigrams(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:], strict=False))


class Templates:
    """Templates ordered by size, for one least coefficient."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        known = sorted(((bigrams(normalised(text).split()), name) for name, text in templates), key=lambda t: len(t[0]))
        self.known, self.sizes = known, [len(grams) for grams, _ in known]
        self.any = set().union(*[grams for grams, _ in known])
        # A passage shares at least this part of a template's bigrams. One more than it may miss are looked for, the rarest.
        self.part = least / (2 - least)
        self.rare = defaultdict(list)
        for i, (grams, _) in enumerate(known):
            rarest = sorted(grams, key=lambda g: (len(FREQUENT.intersection(g)), -len(g[0] + g[1]), g))
            for gram in rarest[: int(len(grams) * (1 - self.part) + 1e-9) + 1]:
                self.rare[gram].append(i)

    def best(self, words: list[bytes]) -> tuple[float, str] | None:
        """The closest template's coefficient and name, if it reaches the least one."""
        # Of n words, n - 1 bigrams at most are distinct; a template may not have more than these allow.
        if len(words) < 2 or (self.sizes and len(words) - 1 < self.sizes[0] * self.least / (2 - self.least)):
            return None
        grams = bigrams(words)
        if self.any.isdisjoint(grams):
            return None
        wide = (2 - self.least) / self.least
        among = self.known[bisect_left(self.sizes, len(grams) / wide - 1e-9) : bisect_right(self.sizes, len(grams) * wide + 1e-9)]
        scored = [(2 * len(grams & own) / (len(grams) + len(own)), name) for own, name in among]
        return max((s for s in scored if s[0] >= self.least), key=lambda s: (s[0], s[1]), default=None)

    def closest(self, grams: list[tuple[bytes, bytes]], at: list[int], own: set[tuple[bytes, bytes]]) -> list[tuple[float, int, int]]:
        """Coefficient, start and end of the best run of bigrams from each place in ``at``, where ``own`` has the bigram."""
        found = []
        fewest, longest = len(own) * self.part - 1e-9, int(2 * len(own) / self.part) + 1
        for n, start in enumerate(at):
            last = bisect_left(at, start + longest, n)
            if last - n < fewest:
                continue
            seen: set[tuple[bytes, bytes]] = set()
            shared, done, best = 0, start, (0.0, 0, 0)
            for end in at[n:last]:
                seen.update(grams[done:end])
                shared += grams[end] not in seen
                seen.add(grams[end])
                done = end + 1
                best = max(best, (2 * shared / (len(seen) + len(own)), start, done))
                if len(seen) * self.part > len(own):
                    break
            if best[0] >= self.least:
                found.append(best)
        return found

    def scan(self, text: str) -> dict[str, float]:
        """Each licence found, with its highest coefficient."""
        words = normalised(text).split()
        if self.rare.keys().isdisjoint(zip(words, words[1:], strict=False)):
            return {}
        grams = list(zip(words, words[1:], strict=False))
        places = [i for i, g in enumerate(grams) if g in self.any]
        among = {i for g in {grams[p] for p in places} & self.rare.keys() for i in self.rare[g]}
        hits = []
        for i in among:
            own = self.known[i][0]
            for _, start, end in self.closest(grams, [p for p in places if grams[p] in own], own):
                if hit := self.best(words[start : end + 1]):
                    hits.append((-hit[0], start - end, start, hit[1]))
        found: dict[str, float] = {}
        taken = bytearray(len(words))
        for score, size, start, name in sorted(set(hits)):
            if not any(taken[start : start - size + 1]):
                taken[start : start - size + 1] = b"\1" * (1 - size)
                found[name] = max(-score, found.get(name, 0.0))
        return found


def with_licenses(docs: DataFrame, least: float = 0.8, text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``docs`` with ``licenses``: a map from each licence found to its highest coefficient.

    NULL and empty texts have none. An input column of that name is replaced.
    """

    def make():
        known = Templates(templates, least)
        return lambda texts: [pa.array([sorted(known.scan(t).items()) for t in texts], pa.map_(pa.string(), pa.float64()))]

    return with_text_columns(docs, text_col, "licenses map<string,double>", make)
