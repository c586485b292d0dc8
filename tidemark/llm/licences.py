"""Licence notices found in texts by the Dice coefficient over word bigrams.

A text is normalised (case and punctuation dropped) and its runs of words are
compared with licence templates; line breaks do not matter.  A Dice coefficient
of at least ``d`` needs d / (2 - d) of a template's bigrams, and sizes within a
factor of (2 - d) / d of each other, so each template meets only runs that begin
and end with one of its bigrams and have that many of them close together.
"""

from __future__ import annotations

import itertools
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.words import WordHashes, plain_words, run_keys
from tidemark.session import ship_library

MIN_DICE = 0.85

# licence identifier and the names used for it in notices
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
PHRASES = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}",
           "This work is licensed under the {}", "This software is released under the {}"]

# file headers of the GNU licences: name, version; then wordings of the terms and of the end
GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
       "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
GNU_TERMS = ["{gnu} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
             "{gnu} version {version} as published by the Free Software Foundation."]
GNU_ENDS = ["", "You should have received a copy of the {gnu} along with this {work}. If not, see <https://www.gnu.org/licenses/>.",
            """You should have received a copy of the {gnu} along with this {work}; if not, write to the Free Software Foundation,
            Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."""]
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {terms}
    This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {gnu} for more details. {end}"""

# short published texts and file headers, without copyright lines; long ones are in the folder licence_texts
TEXTS = {
    "Proprietary": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def gnu_headers() -> list[tuple[str, str]]:
    """(licence, text) of the GNU file headers in their usual wordings."""
    out = []
    for key, (kind, version) in GNU.items():
        for work, terms, end in itertools.product(("program", "library"), GNU_TERMS, GNU_ENDS):
            names = {"gnu": f"GNU {kind} Public License", "version": version, "work": work}
            out.append((key, GNU_HEADER.format(terms=terms.format(**names), end=end.format(**names), **names)))
    return out


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of the longer published licences."""
    files = sorted((f for f in resources.files("tidemark.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files]


def standard_templates() -> list[tuple[str, str]]:
    """(licence, text) of the short notices in every phrasing, the file headers and the whole licence texts."""
    notices = [(key, phrase.format(name)) for key, names in NAMES.items() for name in names for phrase in PHRASES]
    return notices + list(TEXTS.items()) + gnu_headers() + full_texts()


class Templates:
    """Bigram sets of the templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_dice: float):
        self.hash = WordHashes()
        self.min_dice = min_dice
        sets = [(name, np.unique(run_keys(self.hash.of(plain_words(text)), 2))) for name, text in templates]
        sets = [(name, s) for name, s in sets if len(s)]
        self.names, self.sizes = [name for name, _ in sets], np.array([len(s) for _, s in sets], np.int64)
        keys = np.concatenate([np.empty(0, np.uint64), *(s for _, s in sets)])
        order = np.argsort(keys, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.all, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.need = np.maximum(np.ceil(self.sizes * min_dice / (2 - min_dice) - 1e-9).astype(np.int64), 1)
        # longest run in bigrams; up to half of them may be repetitions
        self.span = np.floor(self.sizes * (2 - min_dice) / min_dice * 2 + 1e-9).astype(np.int64)

    def _hits(self, keys: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Templates that may match, with the positions of their bigrams and those where a run may begin."""
        spot = np.minimum(np.searchsorted(self.all, keys), len(self.all) - 1)
        at = np.flatnonzero(self.all[spot] == keys)
        count = self.count[spot[at]]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner, at = self.owner[np.repeat(self.first[spot[at]], count) + step], np.repeat(at, count)
        order = np.argsort(owner, kind="stable")
        owner, at = owner[order], at[order]
        last = np.arange(len(owner)) + self.need[owner] - 1
        begin = np.flatnonzero(last < len(owner))
        last = last[begin]
        begin = begin[(owner[last] == owner[begin]) & (at[last] - at[begin] < self.span[owner[begin]])]
        edges = np.searchsorted(owner, np.arange(len(self.names) + 1))
        return [(int(t), at[edges[t]:edges[t + 1]], at[begin[owner[begin] == t]]) for t in np.unique(owner[begin])]

    def _longest(self, fresh: np.ndarray, listed: np.ndarray, size: int) -> tuple[float, int, int]:
        """Best coefficient of the runs from the first position on, the end of the longest such run, and its bigrams in common."""
        common = np.cumsum(fresh & listed)
        dice = np.where(listed, 2 * common / (np.cumsum(fresh) + size), 0)
        end = len(dice) - int(dice[::-1].argmax())
        return float(dice[end - 1]), end, int(common[end - 1])

    def _runs(self, keys: np.ndarray, low: int, high: int) -> list[tuple[float, float, int, int, int]]:
        """Rank, coefficient, start, end and template of the matching runs of bigrams from ``low`` to ``high``."""
        keys, out = keys[low:high], []
        hits = self._hits(keys)
        if not hits:
            return out
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        before, after = np.full(len(keys), -1), np.full(len(keys), len(keys))      # nearest equal bigrams
        before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
        for t, at, begins in hits:
            listed = np.zeros(len(keys), bool)
            listed[at] = True
            size, span, free = int(self.sizes[t]), int(self.span[t]), 0
            for start in begins.tolist():
                if start < free:
                    continue
                forward = lambda a: self._longest(before[a:a + span] < a, listed[a:a + span], size)
                top, length, common = forward(start)
                if top < self.min_dice:
                    continue
                end = start + length
                while True:     # move both ends in turn while that helps
                    low_end = max(free, end - span)
                    _, length, _ = self._longest((after[low_end:end] >= end)[::-1], listed[low_end:end][::-1], size)
                    start = end - length
                    dice, length, common = forward(start)
                    end = start + length
                    if dice <= top + 1e-12:
                        break
                    top = dice
                out.append((common * dice ** 3, dice, low + start, low + end, t))
                free = end
        return out

    def scan(self, text: str | None) -> list[tuple[str, float, int, int, int, int]]:
        """Licence, coefficient, line span and word span (ends exclusive) of each notice, without overlaps."""
        lines = text.splitlines() if text else []
        keys = run_keys(self.hash.of(plain_words("\n".join(lines))), 2)
        if not len(keys) or not len(self.all):
            return []
        found, parts = [], [(0, len(keys))]
        while parts:
            low, high = parts.pop()
            runs = sorted(self._runs(keys, low, high), key=lambda r: (-r[0], -r[1], r[2], self.names[r[4]]))
            chosen, left = [], []
            for run in runs:        # the notice with most in common first, less what differs
                (left if any(run[2] <= c[3] and c[2] <= run[3] for c in chosen) else chosen).append(run)
            found += chosen
            # what a run left out had beyond the chosen ones may hold a notice of its own
            edges = [low - 1, *(e for c in sorted(chosen, key=lambda c: c[2]) for e in (c[2] - 1, c[3] + 1)), high + 1]
            for a, b in zip(edges[::2], edges[1::2]):
                a, b = max(a, low), min(b, high)
                if a < b and any(r[2] < b and a < r[3] for r in left):
                    parts.append((a, b))
        if not found:
            return []
        ends = np.cumsum([len(plain_words(line)) for line in lines])
        return [(self.names[t], dice, int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, end, "right")) + 1, start, end + 1)
                for _, dice, start, end, t in sorted(found, key=lambda r: r[2])]


@lru_cache(maxsize=4)
def _templates(templates: tuple[tuple[str, str], ...], min_dice: float) -> Templates:
    return Templates(templates, min_dice)


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Every licence notice in the whole ``text`` of each document.

    Returns ``doc_id``, ``licence``, ``dice``, and the lines ``first_line`` to
    ``end_line`` and words ``first_word`` to ``end_word`` (ends exclusive, from 0)
    of the notice: one row per notice, none for texts without one, for null and
    for empty texts.  Punctuation separates words.  ``templates`` are
    (licence, text) pairs; those of fewer than two words are not used.  Repeated
    rows are each reported; other columns of ``docs`` are ignored.
    """
    ship_library(docs.sparkSession)
    used = tuple(standard_templates() if templates is None else map(tuple, templates))

    def scan(batches):
        tool = _templates(used, min_dice)
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)) for hit in tool.scan(text.as_py())]
            cols = list(zip(*rows)) or [[]] * 7
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, kinds)], ["doc_id", "licence", "dice", "first_line", "end_line", "first_word", "end_word"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(scan, "doc_id long, licence string, dice double, first_line int, end_line int, first_word long, end_word long")
