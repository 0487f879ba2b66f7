"""Fill-in-the-middle training texts: a text's middle is moved behind what surrounds it.

Texts are cut between units: runs of the letters A-Z and a-z, and every other single
character. All cutting is done by ``pyarrow.compute`` on whole columns: texts become
lists of units, every unit gets its place in its text, and the units of each role are
joined again. Long texts pass through this in parts, so that memory stays near the size of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = "<[PSM]>"

#: A unit in UTF-8: letters, another ASCII character, or all bytes of a longer character.
UNIT = rb"([A-Za-z]+|[^A-Za-z\x80-\xff]|[\xc0-\xff][\x80-\xbf]*)"
#: A byte that is in no UTF-8 text.
END = b"\xff"
#: The start of a unit that isn't made of letters.
OTHER = re.compile(rb"[^A-Za-z\x80-\xbf]")


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text: str = "text", plain_percent: int = 10,
                   spm_percent: int = 20, seed: str = "1") -> DataFrame:
    """Rearrange every text into prefix, suffix and middle, each behind its mark.

    Returns the id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and the new
    ``text``. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) for
    ``spm_percent`` of the rearranged texts, or ``plain``: ``plain_percent`` of all texts, those
    that hold a mark already and empty ones (null counts as empty) stay as they are, with null
    lengths. Form and both cuts follow from a hash of seed and id, so rows with the same id and
    text give the same result, and a repeated run does too.
    """
    key = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    form = F.when((whole == "") | whole.rlike(MARKS) | (drawn[2] % 100 >= 100 - plain_percent), "plain").when(
        drawn[3] % 100 < spm_percent, "spm").otherwise("psm")
    source = docs.select(F.col(id_column).alias("id"), form.alias("form"), drawn[0].alias("one"), drawn[1].alias("other"),
                         whole.alias("text"))
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), *T.StructType.fromDDL(
        "n bigint, form string, prefix_chars bigint, middle_chars bigint, text string")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                columns = [some["id"], *rearrange(some["text"].cast(pa.binary()), some["form"], some["one"], some["other"])]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def restored(text: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle``."""
    cut = F.split(text, MARKS)
    return F.when(form == "psm", F.concat(cut[1], cut[3], cut[2])).when(
        form == "spm", F.concat(cut[2], cut[3], cut[1])).otherwise(text)


def slices(batch: pa.RecordBatch, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows in a row that together hold about ``size`` bytes of text, or one longer text."""
    group = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // size
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        if a < b:
            yield batch.slice(a, b - a)


def parts(text: bytes, size: int = 1_000_000) -> Iterator[bytes]:
    """Cut a text between two units about every ``size`` bytes."""
    start = 0
    while len(text) - start > size and (cut := OTHER.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Consecutive groups of values, of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def rearrange(texts: pa.Array, form: pa.Array, one: pa.Array, other: pa.Array) -> list[pa.Array]:
    """Units, form, characters of prefix and middle, and new text of each text.

    ``one`` and ``other`` are any numbers; their remainders by the number of places give the two cuts.
    """
    pieces = [list(parts(text)) for text in texts.to_pylist()]
    owner = np.repeat(np.arange(len(texts)), list(map(len, pieces)))
    flat = pa.array([piece for text in pieces for piece in text], pa.binary())
    units = pc.count_substring_regex(flat, pattern=UNIT).to_numpy()
    n = np.bincount(owner, units, len(texts)).astype(np.int64)
    before = np.cumsum(units) - units
    before -= (np.cumsum(n) - n)[owner]  # units of the same text that come before the part
    cuts = np.sort([one.to_numpy() % (n + 1), other.to_numpy() % (n + 1)], axis=0)

    roles = [[], [], []]
    # The parts of long texts go one by one.
    for rows in [slice(None)] if len(flat) == len(texts) else [slice(i, i + 1) for i in range(len(flat))]:
        for role, joined in zip(roles, split_roles(flat[rows], before[rows], cuts[:, owner[rows]]), strict=True):
            role.append(joined)
    sizes = np.bincount(owner, minlength=len(texts))
    prefix, middle, suffix = (pc.binary_join(lists(sizes, pa.concat_arrays(role)), b"") for role in roles)

    plain, spm = pc.equal(form, "plain"), pc.equal(form, "spm")
    psm_text = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b"")
    spm_text = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b"")
    lengths = [pc.if_else(plain, None, pc.utf8_length(role.cast(pa.string()))) for role in (prefix, middle)]
    return [pa.array(n), form, *lengths, pc.if_else(plain, texts, pc.if_else(spm, spm_text, psm_text))]


def split_roles(texts: pa.Array, before: np.ndarray, cuts: np.ndarray) -> list[pa.Array]:
    """What of each text lies before the first cut, between both, and after the second.

    ``before`` is the place of each text's first unit.
    """
    # Each unit is closed by a byte of its own; an empty string remains behind the last one.
    found = pc.split_pattern(pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\1" + END), END)
    flat, parent = found.flatten(), pc.list_parent_indices(found).to_numpy()
    sizes = pc.list_value_length(found).to_numpy()
    place = np.arange(len(flat)) - (np.cumsum(sizes) - sizes - before)[parent]
    role = (place >= cuts[0][parent]).astype(np.int8) + (place >= cuts[1][parent])
    return [pc.binary_join(lists(np.bincount(parent[role == r], minlength=len(texts)), flat.filter(pa.array(role == r))), b"")
            for r in range(3)]
