"""Secret detection in text, using regex rules and formats inferred from labelled credentials.

The rules match credentials with a recognisable pattern or context, such as a preceding ``token =``.
These matches, plus any credentials the caller supplies, train automata that model secret formats.
All other candidates are then scored by format, which detects the same kinds without that context.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, length, lit, rtrim

from seatledger.llm.arrays import lengths_to_offsets, to_list_array, to_python_strings
from seatledger.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    map_text_batches,
)
from seatledger.llm.sampling import approx_bottom_k_per_group, hash_to_uniform
from seatledger.llm.secret_formats import (
    NON_SECRET_KIND,
    SecretFormats,
    count_class_transitions,
    shape_of,
)
from seatledger.sources.scratch import materialize

INFERRED_KIND = "inferred"


class SecretRule(NamedTuple):
    """A regex rule. Group 1 of each leftmost non-overlapping match is a secret if long enough."""

    kind: str
    pattern: str
    min_length: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]+)", 18),
    SecretRule("hex", r"([0-9a-f]{16,})", 16),
)

_MIN_CANDIDATE_LENGTH = 12
_IS_TOKEN_BYTE = bytes(
    chr(code) in ascii_letters + digits + "+/_.-" for code in range(256)
)
_BATCH_BYTES = 1 << 20
_SPAN_FIELDS = "kind: string, start: long, end: long"


def _find_token_runs(texts: list[str]) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, end) for each token character run of at least candidate length."""
    joined = "\n".join(["", *texts, ""]).encode("ascii", "replace")
    in_run = np.frombuffer(joined.translate(_IS_TOKEN_BYTE), bool)
    starts, ends = np.flatnonzero(in_run[1:] != in_run[:-1]).reshape(-1, 2).T
    long_run_indices = np.flatnonzero(ends - starts >= _MIN_CANDIDATE_LENGTH)
    starts = starts[long_run_indices]
    ends = ends[long_run_indices]

    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    text_indices = text_offsets.searchsorted(starts, "right") - 1
    return zip(
        text_indices.tolist(), *([starts, ends] - text_offsets[text_indices]).tolist()
    )


def _find_candidates(batch: pa.RecordBatch) -> Columns:
    """Return the rule matches and any token runs they do not fully cover, sorted by position."""
    texts = to_python_strings(batch["text"])
    spans = [[] for _ in texts]
    match_masks = {}
    for rule_index, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in np.flatnonzero(
            pc.match_substring_regex(batch["text"], rule.pattern)
        ):
            for match in pattern.finditer(texts[row]):
                start, end = match.span(1)
                if end - start >= rule.min_length:
                    spans[row].append(
                        (start, rule_index, end, rule.kind, match.start())
                    )
                    if row not in match_masks:
                        match_masks[row] = np.zeros(len(texts[row]), bool)
                    match_masks[row][start:end] = True
    for row, start, end in _find_token_runs(texts):
        end = start + len(texts[row][start:end].rstrip("."))
        start = end - len(texts[row][start:end].lstrip("."))
        if end - start >= _MIN_CANDIDATE_LENGTH and not (
            row in match_masks and match_masks[row][start:end].all()
        ):
            spans[row].append((start, len(RULES), end, NON_SECRET_KIND, start))
    candidates = [
        [
            (kind, start, end, shape_of(text[start:end]), match_start)
            for start, _, end, kind, match_start in sorted(doc_spans)
        ]
        for text, doc_spans in zip(texts, spans)
    ]
    return {"doc_id": batch["doc_id"], "spans": candidates}


def _extract_shapes(batch: pa.RecordBatch) -> Columns:
    return {
        "kind": batch["kind"],
        "shape": list(map(shape_of, to_python_strings(batch["text"]))),
    }


def learn_formats(
    examples: DataFrame, max_examples: int, max_length: int
) -> SecretFormats:
    """Fit on every non-secret ``shape`` and a frequency-weighted sample of each secret ``kind``."""
    unpadded_df = examples.select(
        "kind", rtrim("shape", lit("=")).alias("shape")
    ).filter("shape != ''")
    is_non_secret = col("kind") == NON_SECRET_KIND
    labelled_df = unpadded_df.filter(~is_non_secret & (length("shape") <= max_length))
    counts_df = labelled_df.groupBy("kind", "shape").count()
    sample_df = approx_bottom_k_per_group(
        counts_df, "kind", hash_to_uniform("shape") / col("count"), max_examples
    )
    shapes_by_kind = defaultdict(list)
    for kind, shape, _ in sorted(sample_df.collect()):
        shapes_by_kind[kind].append(shape)
    return SecretFormats.learn(
        shapes_by_kind, count_class_transitions(unpadded_df.filter(is_non_secret))
    )


def scan_secrets(
    docs: DataFrame,
    known_secrets: DataFrame | None = None,
    min_log_odds: float = 4.0,
    max_examples: int = 900,
    max_example_length: int = 512,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of (kind, start, end, log_odds, match_start) per input row.

    The secret itself begins at ``start``. The full rule match, including any context such as
    ``token =``, begins at ``match_start``.

    Offsets are in code points, end exclusive, and spans are ordered by start and then by rule.
    Matches of ``RULES`` are always kept. A candidate that they do not cover is added with the kind
    ``inferred`` if its log odds of a learned format versus non-secret text reach ``min_log_odds``.
    Every run of 12 or more ASCII letters, digits and ``+/_.-``, after stripping leading and
    trailing dots, is a candidate.

    ``known_secrets`` may supply more labelled credentials, as ``kind`` and ``text``. Each format is
    fitted on at most ``max_examples`` credentials of at most ``max_example_length`` characters.
    Non-secret text is modelled on all other candidates, and all candidates are scored regardless
    of length. The texts are read once and never shuffled.

    Null text is treated as empty and has no spans. Every row is scanned, including duplicates and
    rows with a null id. Nothing is inferred if there are no labelled credentials. Other columns
    are ignored, and empty input returns no rows.
    """
    candidate_schema = f"doc_id long, spans array<struct<{_SPAN_FIELDS}, shape: string, match_start: long>>"
    candidates_df = materialize(
        map_text_batches(
            select_id_and_text(docs), _find_candidates, candidate_schema, _BATCH_BYTES
        )
    )
    examples_df = candidates_df.select(inline("spans")).select("kind", "shape")
    if known_secrets is not None:
        known_df = known_secrets.select(
            col("kind").cast("string"), col("text").cast("string")
        )
        known_shapes_df = map_text_batches(
            known_df, _extract_shapes, "kind string, shape string", _BATCH_BYTES
        )
        examples_df = examples_df.union(known_shapes_df)
    formats = learn_formats(examples_df, max_examples, max_example_length)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cached_log_odds = lru_cache(1 << 14)(formats.log_odds)
        for batch in batches:
            kinds, starts, ends, shapes, match_starts = (
                batch["spans"].flatten().flatten()
            )
            log_odds = np.array(
                [
                    cached_log_odds(shape.rstrip("="))
                    for shape in to_python_strings(shapes)
                ],
                float,
            )
            is_unmatched = pc.equal(kinds, NON_SECRET_KIND)
            spans = pa.StructArray.from_arrays(
                [
                    pc.if_else(is_unmatched, INFERRED_KIND, kinds),
                    starts,
                    ends,
                    log_odds,
                    match_starts,
                ],
                ["kind", "start", "end", "log_odds", "match_start"],
            )
            keep_mask = ~np.asarray(is_unmatched) | (log_odds >= min_log_odds)
            offsets = lengths_to_offsets(keep_mask)[
                lengths_to_offsets(np.asarray(batch["spans"].value_lengths()))
            ]
            yield {
                "doc_id": batch["doc_id"],
                "spans": to_list_array(spans.filter(keep_mask), offsets),
            }

    output_schema = f"doc_id long, spans array<struct<{_SPAN_FIELDS}, log_odds: double, match_start: long>>"
    return map_batches(candidates_df, score_batches, output_schema)
