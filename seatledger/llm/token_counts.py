"""Token counts for each field or section of a document.

Encoding sections separately would miscount, since a token can span two of them. Each document is
encoded once in full, and the character spans of its tokens are joined to those of its sections.
Both are in the same row and tokens are sorted, so the interval join is a binary search and needs
no shuffle.
"""

import re
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    size,
    struct,
    when,
)

from seatledger.llm.arrays import (
    lengths_to_offsets,
    to_python_strings,
    concat_ranges,
    ragged_row_indices,
)
from seatledger.llm.encoding import BATCH_BYTES, Vocabulary
from seatledger.llm.frames import (
    Columns,
    select_id_and_text,
    map_text_batches,
    text_or_empty,
)

PARAGRAPH_END = re.compile(r"\n\n*")

# Each rule maps a token's start and exclusive end to the character that determines its section.
BOUNDARY_RULES = {
    "first": lambda start, end: start,
    "middle": lambda start, end: start + (end - start) // 2,
    "last": lambda start, end: np.maximum(end - 1, start),
}

_SECTION_TYPE = "struct<name: string, start: long, end: long>"
_SECTION_ARRAY_TYPE = f"array<{_SECTION_TYPE}>"
_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)


def join_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text of the fields and an array with a named section for each.

    A null field is treated as empty, and a separator belongs to the preceding field.
    """
    parts = [coalesce(value.cast("string"), lit("")) for value in fields.values()]
    parts[:-1] = [concat(part, lit(separator)) for part in parts[:-1]]
    sections, start = [], lit(0)
    for name, part in zip(fields, parts):
        sections.append(
            struct(lit(name), start, start + length(part)).cast(_SECTION_TYPE)
        )
        start += length(part)
    return concat(*parts), array(*sections)


def _split_after_matches(pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    ends = (match.end() for match in pattern.finditer(text))
    return list(pairwise([0, *(end for end in ends if 0 < end < len(text)), len(text)]))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | re.Pattern = PARAGRAPH_END,
    rule: str = "middle",
) -> DataFrame:
    """Return ``doc_id``, ``section``, ``name``, ``start``, ``end`` and token counts per section.

    ``sections`` is either a pattern whose matches each end an unnamed section, or an array of
    (name, start, end) in code points, end exclusive. Explicit sections may overlap or leave gaps
    and are clipped to the text. A null bound defaults to the start or end of the text.

    A token counts in ``n_tokens`` of the sections that contain its first, middle or last character,
    depending on ``rule``; for even lengths the later middle character is used. Sections that
    partition a text therefore sum to ``doc_tokens``, which excludes the end-of-document token.
    ``n_crossing`` counts the tokens that lie only partly in the section.

    Null text is treated as empty. A document without text or without sections gets one unnamed
    section that covers it. Every row is counted, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {', '.join(BOUNDARY_RULES)}")
    if isinstance(sections, re.Pattern):
        pattern, input_df = sections, select_id_and_text(docs)
    else:
        default_sections = array(struct(lit(None), lit(0), length(text_or_empty())))
        explicit_sections = when(size(sections) > 0, sections.cast(_SECTION_ARRAY_TYPE))
        pattern, input_df = None, select_id_and_text(
            docs,
            explicit_sections.otherwise(
                default_sections.cast(_SECTION_ARRAY_TYPE)
            ).alias("at"),
        )

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        texts = to_python_strings(batch["text"])
        lengths = np.array([len(text) for text in texts])
        if pattern:
            section_spans = [_split_after_matches(pattern, text) for text in texts]
            sections_per_doc = np.array([len(spans) for spans in section_spans])
            start, end = np.array([span for spans in section_spans for span in spans]).T
            names = pa.nulls(len(start), pa.string())
        else:
            sections_per_doc = np.asarray(batch["at"].value_lengths())
            names, start, end = batch["at"].flatten().flatten()
            start = pc.fill_null(start, 0)
            end = pc.fill_null(end, int(lengths.max()))
        doc_indices = ragged_row_indices(sections_per_doc)
        start = np.clip(np.asarray(start), 0, lengths[doc_indices])
        end = np.clip(np.asarray(end), start, lengths[doc_indices])

        token_spans, token_offsets = vocabulary.token_spans(batch["text"])
        token_starts, token_ends = np.ascontiguousarray(token_spans.T)
        anchors = BOUNDARY_RULES[rule](token_starts, token_ends)
        low, high = (lengths_to_offsets(lengths)[doc_indices] + [start, end]).astype(
            token_spans.dtype
        )
        num_overlapping = np.searchsorted(token_starts, high) - np.searchsorted(
            token_ends, low, "right"
        )
        num_contained = np.searchsorted(token_ends, high, "right") - np.searchsorted(
            token_starts, low
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section": concat_ranges(0, sections_per_doc),
            "name": names,
            "start": start,
            "end": end,
            "n_tokens": np.searchsorted(anchors, high) - np.searchsorted(anchors, low),
            "n_crossing": np.where(
                end > start, num_overlapping - np.maximum(num_contained, 0), 0
            ),
            "doc_tokens": np.diff(token_offsets)[doc_indices],
        }

    return map_text_batches(input_df, count_batch_tokens, _COUNTS_SCHEMA, BATCH_BYTES)
