"""Fill-in-the-middle training texts: documents cut in three and written out of order.

A model that reads the beginning and the end of a text first learns to write what stands
between them. Cuts are drawn in characters but made in bytes. A sparse index holds only the
multibyte characters, with the bytes they take beyond one; a binary search in it turns either
kind of position into the other, and stretches of ASCII cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import byte_buffer, read_table, slices

#: What announces the beginning, the end and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class CharacterIndex:
    """Positions of characters in UTF-8 text, from its multibyte characters alone."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes]
        #: Bytes beyond one a character, of all multibyte characters before each one, and of all.
        self.excess = np.r_[0, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0), dtype=np.int64)]
        self.characters = self.bytes - self.excess[:-1]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        return characters + self.excess[np.searchsorted(self.characters, characters)]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """For places between characters."""
        return places - self.excess[np.searchsorted(self.bytes, places)]


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 for each doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rewrite ``docs`` (doc_id, text) for training: doc_id, n, form, prefix_chars, middle_chars and output.

    Two cuts, drawn from ``seed`` and doc_id, part a text of n characters in beginning, middle
    and end. The form ``psm`` puts the beginning first, ``spm`` the end; the middle always comes
    last. ``plain_percent`` of the texts stay as they are (``plain``, lengths null), and so do
    empty texts and those that hold a marker themselves. ``suffix_first_percent`` of the others
    are ``spm``. A null text counts as empty, a null doc_id as an id of its own. Repeated rows give
    repeated results; other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    one, two, three, four = _draws(seed)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | (three % 100 >= 100 - plain_percent) | marked, "plain")
            .when(four % 100 < suffix_first_percent, "spm").otherwise("psm"))
    first, second, last = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_data, all_offsets = byte_buffer(batch.column("text"))
            for lo, hi in slices(all_offsets):
                part, offsets = batch.slice(lo, hi - lo), all_offsets[lo:hi + 1] - all_offsets[lo]
                data = all_data[all_offsets[lo]:all_offsets[hi]]
                index = CharacterIndex(data)
                starts = index.to_characters(offsets)
                n = np.diff(starts)
                cuts = np.sort([part.column(c).to_numpy() % (n + 1) for c in ("one", "two")], axis=0)
                places = np.stack([offsets[:-1], *index.to_bytes(starts[:-1] + cuts), offsets[1:]], axis=1).tolist()
                forms, whole, out = part.column("form").to_pylist(), data.tobytes(), []
                for name, (a, b, c, d) in zip(forms, places):
                    if name == "plain":
                        out.append(whole[a:d])
                    elif name == "psm":
                        out.append(b"".join([first, whole[a:b], second, whole[c:d], last, whole[b:c]]))
                    else:
                        out.append(b"".join([second, whole[c:d], first, whole[a:b], last, whole[b:c]]))
                plain = np.array([name == "plain" for name in forms], dtype=bool)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(n), part.column("form"), pa.array(cuts[0], mask=plain),
                     pa.array(cuts[1] - cuts[0], mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two")).mapInArrow(
        rewrite, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rewritten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in fill-in-the-middle form, as checksums of the result and of the text restored from it."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
