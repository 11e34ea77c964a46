"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix. Markers go in at the
cuts, and the segments change places so that the middle comes last:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it was

All happens inside one byte buffer. With the markers inserted it reads prefix, middle,
suffix, and either order is one rotation away. A rotation is three reversals, each
of which swaps small pieces from both ends, so a very long text needs no second copy.
The opposite rotation restores the text exactly.

Cuts and forms follow from a hash of the document's id alone: the same document is
always rearranged the same way, also when a lost task runs again.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.text import slices

#: Markers that begin the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

#: Text bytes that one slice of a batch holds, and bytes that a reversal swaps at once.
SLICE_BYTES, PIECE = 4 << 20, 1 << 16

REARRANGED = "id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def rearrange(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7,
              percent: int = 100, suffix_first_percent: int = 50,
              markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``id_column``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``output``.

    ``percent`` of the documents are rearranged, and ``suffix_first_percent`` of those
    as ``spm``. Each of the two cuts falls before any line or at the end with the same
    chance, so segments may be empty. ``seed`` gives another set of cuts and forms.

    A null text counts as empty. Empty texts and texts that hold a marker stay
    ``plain``, with null lengths. A null id has cuts of its own, like any other id.
    Repeated rows give repeated results; other columns are ignored.
    """
    _check(markers)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_column].cast("string"), F.lit(""))), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring("drawn", 8 * number + 1, 8), 16, 10).cast("long")

    text = F.col("text")
    plain = (text == "") | (draw(2) % 100 >= percent)
    for marker in markers:
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = (docs.select(docs[id_column].cast("long").alias("id"), drawn.alias("drawn"),
                        F.coalesce(docs[text_column], F.lit("")).alias("text"))
            .select("id", text.cast("binary").alias("text"), form.alias("form"), draw(0).alias("one"),
                    draw(1).alias("other")))
    work = functools.partial(_rearrange_batches, markers=[m.encode() for m in markers])
    return (rows.mapInArrow(work, REARRANGED).withColumn("output", F.col("output").cast("string"))
            .withColumnRenamed("id", id_column))


def restore(rearranged: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The given rows with the column ``restored``: the text before it was rearranged.

    Only ``output`` and ``form`` are read. A null output stays null.
    """
    _check(markers)
    undo = functools.partial(_restored, markers=[m.encode() for m in markers])

    @F.arrow_udf("binary")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([None if output is None else undo(output, form)
                         for output, form in zip(_values(outputs), forms.to_pylist())], pa.binary())

    return rearranged.withColumn("restored", restored(F.col("output").cast("binary"), F.col("form")).cast("string"))


def _check(markers: tuple[str, str, str]) -> None:
    """Refuse markers that could be found in a wrong place: those that are empty, alike or overlap at their ends."""
    for place, one in enumerate(markers):
        others = markers[:place] + markers[place + 1:]
        if not one or any(one in other for other in others) or any(
                one.endswith(other[:size]) for other in markers for size in range(1, len(other))):
            raise ValueError(f"markers must differ and must not overlap: {markers}")


def _values(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes | None]:
    """One value after the other, so that no second copy of a batch exists."""
    return (value.as_py() for value in column)


def _rearrange_batches(batches: Iterator[pa.RecordBatch], markers: list[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            rows = [_rearranged(*row, markers) for row in zip(_values(part["text"]), *(
                part[name].to_pylist() for name in ("form", "one", "other")))]
            columns = list(zip(*rows))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, columns, kinds)],
                                             ["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _rearranged(text: bytes, form: str, one: int, other: int, markers: list[bytes]) -> tuple:
    """Number of lines, form, code points of prefix and middle, and the rearranged text."""
    line_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    lines = len(line_ends) + (len(text) > 0 and not text.endswith(b"\n"))
    if form == "plain":
        return lines, form, None, None, text
    first, second = sorted((one % (lines + 1), other % (lines + 1)))
    start, end = (int(line_ends[cut - 1]) if 0 < cut <= len(line_ends) else len(text) * (cut > 0)
                  for cut in (first, second))

    before, after, inside = markers
    buffer = bytearray(text)
    buffer[end:end] = after
    buffer[start:start] = inside
    buffer[:0] = before
    middle, suffix = len(before) + start, len(before) + len(inside) + end
    _rotate(buffer, middle if form == "psm" else 0, suffix)
    return lines, form, _code_points(text[:start]), _code_points(text[start:end]), bytes(buffer)


def _restored(output: bytes, form: str, markers: list[bytes]) -> bytes:
    """The opposite of ``_rearranged``: rotate back, then take the markers out."""
    if form == "plain":
        return output
    before, after, inside = markers
    buffer = bytearray(output)
    if form == "psm":
        _rotate(buffer, buffer.find(after), buffer.find(inside))
    else:
        _rotate(buffer, 0, buffer.find(before))
    for marker in (after, inside, before):
        at = buffer.find(marker)
        del buffer[at:at + len(marker)]
    return bytes(buffer)


def _code_points(text: bytes) -> int:
    """All bytes but those that continue a character."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _rotate(buffer: bytearray, start: int, turn: int) -> None:
    """Exchange ``buffer[start:turn]`` and ``buffer[turn:]`` in place: reverse each, then both together."""
    _reverse(buffer, start, turn)
    _reverse(buffer, turn, len(buffer))
    _reverse(buffer, start, len(buffer))


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while end - start > 1:
        size = min(PIECE, (end - start) // 2)
        head = buffer[start:start + size]
        buffer[start:start + size] = buffer[end - size:end][::-1]
        buffer[end - size:end] = head[::-1]
        start, end = start + size, end - size
