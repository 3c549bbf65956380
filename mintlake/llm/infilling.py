"""Build fill-in-the-middle examples by moving a text's middle to its end (Bavarian et al., 2022)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mintlake.llm.arrays import get_bytes_and_offsets, split_batch_by_size, split_bytes
from mintlake.llm.code_points import MultibyteIndex
from mintlake.llm.corpus import null_to_empty, with_struct_fields

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_BYTES_PER_BATCH = 4 << 20
_EXAMPLE_TYPE = pa.struct(
    {
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)


@dataclass(frozen=True)
class InfillingConfig:
    """Split settings and sentinel markers for fill-in-the-middle examples.

    Texts are split at unit boundaries: a ``line`` including its newline, or a ``char`` (code
    point). ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those begin
    with their suffix. Markers must not contain or overlap one another, or overlap themselves, so
    that outputs can be parsed back.
    """

    unit: str = "line"
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in ("line", "char"):
            raise ValueError("the unit must be 'line' or 'char'")
        if any(a in b for a, b in permutations(self.markers, 2)) or any(
            a.endswith(b[:n])
            for a, b in product(self.markers, repeat=2)
            for n in range(1, len(b))
        ):
            raise ValueError("the markers must not overlap")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each ``text`` into prefix, middle and suffix, and reorder them according to ``form``.

    A row's random values are the first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>``. Two
    select the split points, one decides whether the row is transformed, and one selects ``psm`` or
    ``spm``. The output is deterministic; change the seed to get new examples for another epoch.

    Adds these columns, replacing any of the same name: ``n_units``, ``form``, ``output``, and the
    code point counts ``prefix_chars`` and ``middle_chars``, which are null for the ``plain`` form.

    Text that is empty or contains a marker stays plain. Null text and null ids are treated as empty
    strings, and invalid UTF-8 becomes replacement characters. Equal split points give an empty
    middle. There is no shuffle: texts of any length are processed whole, duplicate rows get the
    same result, and empty input returns no rows.
    """

    def rearrange(texts: pa.Array, digests: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts, digests], ["text", "digest"])
        chunks = split_batch_by_size(batch, "text", _BYTES_PER_BATCH)
        return pa.concat_arrays([_rearrange_batch(chunk, config) for chunk in chunks])

    hash_key = F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string"))
    text = F.make_valid_utf8(null_to_empty("text"))
    digest = F.unhex(F.sha2(hash_key, 256))
    return with_struct_fields(
        docs, F.arrow_udf(rearrange, from_arrow_type(_EXAMPLE_TYPE))(text, digest)
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from an ``output`` of :func:`fill_in_middle`."""
    prefix, suffix, middle = config.markers

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    middle_text = F.substring_index(output, middle, -1)
    from_prefix_first = F.concat(
        extract_between(prefix, suffix), middle_text, extract_between(suffix, middle)
    )
    from_suffix_first = F.concat(
        extract_between(prefix, middle), middle_text, extract_between(suffix, prefix)
    )
    return (
        F.when(form == PLAIN, output)
        .when(form == PREFIX_FIRST, from_prefix_first)
        .when(form == SUFFIX_FIRST, from_suffix_first)
    )


def _rearrange_batch(batch: pa.RecordBatch, config: InfillingConfig) -> pa.Array:
    """Split and reorder a batch's texts using their shared byte buffer, without decoding it."""
    texts, (data, offsets) = batch["text"].cast(pa.string()), get_bytes_and_offsets(
        batch["text"]
    )
    random_values = (
        get_bytes_and_offsets(batch["digest"])[0]
        .view(">u4")
        .reshape(-1, 8)
        .T.astype(np.int64)
    )
    index = MultibyteIndex(data)
    if config.unit == "line":
        n_units, splits = _choose_line_splits(data, offsets, random_values[:2])
    else:
        starts = index.to_points(offsets)
        n_units = np.diff(starts)
        splits = index.to_bytes(
            starts[:-1] + np.sort(random_values[:2] % (n_units + 1), axis=0)
        )
    boundaries = np.vstack([offsets[:-1], splits])
    prefix_chars, middle_chars = np.diff(index.to_points(boundaries), axis=0)

    is_plain = (n_units == 0) | (random_values[2] % 100 >= config.percent)
    for marker in config.markers:
        is_plain |= np.asarray(pc.match_substring(texts, marker))
    is_suffix_first = random_values[3] % 100 < config.suffix_first_percent
    pieces = split_bytes(data, np.append(boundaries.T, len(data))).view(pa.string())
    rearranged = _join_pieces(pieces, is_suffix_first, config)
    columns = [
        pa.array(n_units),
        pa.array(
            np.select([is_plain, is_suffix_first], [PLAIN, SUFFIX_FIRST], PREFIX_FIRST)
        ),
        pa.array(prefix_chars, mask=is_plain),
        pa.array(middle_chars, mask=is_plain),
        pc.if_else(is_plain, texts, rearranged),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_EXAMPLE_TYPE))


def _choose_line_splits(
    data: np.ndarray, offsets: np.ndarray, random_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's line count and the byte offsets of its two split points."""
    boundaries = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    first_lines = np.searchsorted(boundaries, offsets)
    n_lines = np.diff(first_lines)
    return (
        n_lines,
        boundaries[first_lines[:-1] + np.sort(random_values % (n_lines + 1), axis=0)],
    )


def _join_pieces(
    pieces: pa.Array, is_suffix_first: np.ndarray, config: InfillingConfig
) -> pa.Array:
    """Reorder ``pieces`` (flattened prefix, middle, suffix triples) and join them with markers."""
    markers = pa.array([config.prefix, config.middle, config.suffix])
    leading_index = 2 * is_suffix_first
    text_starts = np.arange(0, len(pieces), 3)
    parts = []
    for piece_index in (leading_index, 2 - leading_index, np.ones_like(leading_index)):
        parts += [markers.take(piece_index), pieces.take(text_starts + piece_index)]
    return pc.binary_join_element_wise(*parts, "")
