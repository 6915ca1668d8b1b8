"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix; the middle moves to the
end. Cuts fall between units, such as lines, that are chosen by number. A skip list
over the units finds the character where a unit begins: each link of its lanes knows
how many units and how many characters it passes.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES = r"[^\n]*\n|[^\n]+"
MARKS = ("<P>", "<S>", "<M>")
STEP = 8  # links of a lane that one link of the lane above passes, on average
BATCH_CHARS = 8_000_000  # rearranged text given out at a time


class SkipList:
    """Units in order, found by their number."""

    def __init__(self, sizes: list[int]):
        chance = random.Random(len(sizes))
        #: From the lowest lane up: units and characters that each link passes, and where it begins in the lane below.
        self.lanes = [([1] * len(sizes), sizes, range(len(sizes) + 1))]
        while len(self.lanes[-1][0]) > 2 * STEP:
            below, chars, _ = self.lanes[-1]
            starts = [i for i in range(len(below)) if not i or chance.random() * STEP < 1]
            spans = list(zip(starts, [*starts[1:], len(below)]))
            self.lanes.append(([sum(below[a:b]) for a, b in spans], [sum(chars[a:b]) for a, b in spans], [*starts, len(below)]))

    def characters_before(self, number: int) -> int:
        """Characters before the unit with this number, counted from 0; the number of units gives them all."""
        at = passed = chars = 0
        for units, sizes, down in reversed(self.lanes):
            while at < len(units) and passed + units[at] <= number:
                passed += units[at]
                chars += sizes[at]
                at += 1
            at = down[at]
        return chars


def rearranged(text: str, unit: re.Pattern, draws: Sequence[int], percent: int, spm_percent: int, marks: Sequence[str]) -> tuple:
    """(units, form, output, characters of the prefix, characters of the middle) of one text."""
    sizes = list(map(len, unit.findall(text)))
    n = len(sizes)
    if not text or draws[2] % 100 >= percent or any(m in text for m in marks):
        return n, "plain", text, None, None
    units = SkipList(sizes)
    first, last = sorted(units.characters_before(d % (n + 1)) for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    p, s, m = marks
    if draws[3] % 100 < spm_percent:
        return n, "spm", "".join((s, suffix, p, prefix, m, middle)), len(prefix), len(middle)
    return n, "psm", "".join((p, prefix, s, suffix, m, middle)), len(prefix), len(middle)


def fill_in_middle(
    docs: DataFrame,
    unit: str = LINES,
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 0,
    marks: Sequence[str] = MARKS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows of `docs` with n, form, output, prefix_chars and middle_chars.

    `unit` is a pattern whose matches, from left to right, make up the text; n counts
    them. `percent` of the documents are rearranged, `spm_percent` of those as
    mark-suffix-mark-prefix-mark-middle (form `spm`), the others with the prefix first
    (`psm`). The SHA-256 of seed and key decides this and the cuts, so rows with equal
    keys and texts get equal results; a null key counts as empty. Null and empty texts,
    texts that hold a mark and those left as they are have form `plain`, their own text
    as output, and null for both lengths. Columns with these names are replaced.
    """
    if any(a[i:] == b[: len(a) - i] for a in marks for b in marks for i in range(1, len(a))) or len({*marks}) < 3 or "" in marks:
        raise ValueError("marks must be three different texts of which none begins as another ends")
    added = T.StructType.fromDDL("n long, form string, output string, prefix_chars long, middle_chars long")
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    given = docs.drop(*added.names).withColumns(
        {"__draws": F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), "__text": F.coalesce(F.col(text).cast("string"), F.lit(""))}
    )
    out = T.StructType([*given.drop("__draws", "__text").schema.fields, *added])
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(unit)
        for batch in batches:
            start, rows, size = 0, [], 0
            for i, (digest, value) in enumerate(zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1))):
                digits = digest.as_py()
                draws = [int(digits[at : at + 8], 16) for at in (0, 8, 16, 24)]
                rows.append(rearranged(value.as_py(), pattern, draws, percent, spm_percent, marks))
                size += len(rows[-1][2])
                if size >= BATCH_CHARS or i + 1 == batch.num_rows:
                    kept = batch.select(range(batch.num_columns - 2)).slice(start, len(rows))
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=out.names)
                    start, rows, size = i + 1, [], 0

    return given.mapInArrow(rearrange, out)


def restored(output: Column | str, form: Column | str, marks: Sequence[str] = MARKS) -> Column:
    """The text that `fill_in_middle` rearranged, from its output and form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    p, s, m = marks

    def between(start: str, stop: str) -> Column:
        after = F.substring(output, F.locate(start, output) + len(start), F.length(output))
        return F.substring_index(after, stop, 1)

    middle = F.substring(output, F.locate(m, output) + len(m), F.length(output))
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )
