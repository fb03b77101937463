"""Fill-in-the-middle transformation: a part of a document moves to its end, behind markers.

A document is cut at two places between lines.  An indexable skip list over its
lines finds them: every link of an express lane tells how many lines and how many
code points it passes, so descending the lanes by accumulated lines reaches a
line's rank and gives its place in the text at the same time.

Only the places come from Python.  The parts are cut out and put together, and
put back in order, by Spark's own text functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Links of one lane that a link of the lane above passes.
FAN = 8
# Code points that are searched for line breaks at once.
PART_CHARS = 1 << 20

_CUTS = "struct<n: long, first: long, second: long>"
_CUTS_ARROW = pa.struct([("n", pa.int64()), ("first", pa.int64()), ("second", pa.int64())])


def line_widths(text: str) -> np.ndarray:
    """Code points of every line of ``text``, line breaks included; an empty text has no lines."""
    ends = [
        start + 1 + np.flatnonzero(np.frombuffer(text[start : start + PART_CHARS].encode("utf-32-le", "surrogatepass"), "<u4") == 10)
        for start in range(0, len(text), PART_CHARS)
    ]
    if text and not text.endswith("\n"):
        ends.append(np.array([len(text)]))
    return np.diff(np.concatenate([[0], *ends]).astype(np.int64))


class LineIndex:
    """Indexable skip list over lines; lane 0 links every line, each further lane every ``FAN``-th link of the one below."""

    def __init__(self, widths: np.ndarray):
        units, chars = np.ones(len(widths), np.int64), widths
        self.lanes = [(units, chars)]
        while len(units) > FAN:
            heads = np.arange(0, len(units), FAN)
            units, chars = np.add.reduceat(units, heads), np.add.reduceat(chars, heads)
            self.lanes.append((units, chars))

    def place(self, rank: int) -> int:
        """Code points before line ``rank``; the number of lines stands for the end of the text."""
        link = passed = place = 0
        for units, chars in reversed(self.lanes):
            link *= FAN
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                place += int(chars[link])
                link += 1
        return place


def cut_places(text: str | Column, one: Column, other: Column) -> Column:
    """Struct of the number ``n`` of lines of ``text`` and the code points before its ``first`` and ``second`` cut.

    ``one`` and ``other`` are non-negative random numbers; their remainders by
    ``n + 1`` are the ranks of the cuts, the smaller one first.
    """

    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in columns:
            found = []
            for value, *ranks in zip(texts, *(d.to_pylist() for d in draws)):
                widths = line_widths(value.as_py() or "")
                index = LineIndex(widths)
                first, second = (index.place(r % (len(widths) + 1)) for r in sorted(ranks, key=lambda r: r % (len(widths) + 1)))
                found.append({"n": len(widths), "first": first, "second": second})
            yield pa.array(found, _CUTS_ARROW)

    return F.arrow_udf(cut, _CUTS)(text, one, other)


@dataclass(frozen=True)
class Markers:
    """What stands before the prefix, the suffix and the middle; none may overlap another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, markers: Markers = Markers(), into: str = "fim"
) -> DataFrame:
    """``docs`` (doc_id, text) with a struct ``into``: n, form, prefix_chars, middle_chars, output.

    ``percent`` of the documents are transformed, ``spm_percent`` of those with
    the suffix first (form ``spm``), the others with the prefix first
    (``psm``); all draws come from ``seed`` and doc_id.  The rest stays as it is (``plain``,
    without lengths), and so do empty texts and those that hold a marker.
    ``n`` counts lines.

    A null text counts as empty, a null doc_id as an empty one.  Equal rows get
    equal results.  A column named ``into`` is replaced; all others stay.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in markers.all():
        marked = marked | F.contains(text, F.lit(marker))
    plain = (text == "") | marked | (draw[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < spm_percent, "spm").otherwise("psm")
    placed = docs.withColumn(into, F.struct(cut_places("text", draw[0], draw[1]).alias("cut"), form.alias("form")))
    cut, form = F.col(into)["cut"], F.col(into)["form"]
    first, second = cut["first"].cast("int"), cut["second"].cast("int")
    prefix = F.concat(F.lit(markers.prefix), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(markers.middle), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(markers.suffix), F.substring(text, second + 1, F.length(text)))
    output = F.when(form == "plain", text).when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    moved = form != "plain"
    return placed.withColumn(
        into,
        F.struct(
            cut["n"].alias("n"),
            form.alias("form"),
            F.when(moved, cut["first"]).alias("prefix_chars"),
            F.when(moved, cut["second"] - cut["first"]).alias("middle_chars"),
            output.alias("output"),
        ),
    )


def original_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of, from it and ``form`` alone."""
    after = F.split(output, "|".join(rf"\Q{m}\E" for m in markers.all()), 4)
    return F.when(form == "plain", output).when(form == "psm", F.concat(after[1], after[3], after[2])).otherwise(F.concat(after[2], after[3], after[1]))
