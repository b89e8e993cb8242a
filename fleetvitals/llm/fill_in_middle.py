"""Apply the fill-in-the-middle (FIM) transformation so that a left-to-right model learns infilling.

This follows Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Each text is split
at two random unit indices, which a ``SkipList`` converts to code point offsets, and is output in one of three formats:

    plain   the text
    psm     <P>prefix<S>suffix<M>middle
    spm     <S>suffix<P>prefix<M>middle

All random draws come from a hash of the seed and document id. No shuffle is needed, and task retries are deterministic.
"""

import hashlib
import struct
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.corpus import doc_id, text_or_empty
from fleetvitals.llm.skip_list import SkipList
from fleetvitals.llm.tasks import Batches, map_batches, split_batches

# Patterns for units coarser than code points. Each unit extends to the end of a match.
GRAPHEMES = r"\X"
WORDS = r"\s+"
LINES = r"\r\n?|\n"

_EXAMPLE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of all texts are transformed, and ``spm_percent`` of those use the suffix-first format.

    Texts are split only at unit boundaries. ``unit_end`` is a regex that matches the end of a unit; by default each
    code point is a unit. The sentinel tokens must not overlap each other, or the output would be ambiguous.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    unit_end: str | None = None
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        is_nested = any(inner in outer for inner, outer in permutations(self.marks, 2))
        suffixes = [
            sentinel[start:]
            for sentinel in self.marks
            for start in range(1, len(sentinel))
        ]
        if is_nested or any(
            sentinel.startswith(suffix)
            for sentinel, suffix in product(self.marks, suffixes)
        ):
            raise ValueError(f"The marks {self.marks} overlap.")

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinel tokens."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return (doc_id, n_units, form, prefix_chars, middle_chars, output) for each (doc_id, text) row.

    Both lengths are in code points, and null for the 'plain' format. Texts are never truncated or chunked. Null is
    treated as empty, and invalid UTF-8 is replaced. A text that is empty or already contains a sentinel stays plain.
    Equal split points give an empty middle. Rows with the same id, including null, use the same random draws. Empty
    input returns no rows. Other columns are ignored.
    """

    def transform_batches(batches: Batches) -> Batches:
        rng = np.random.default_rng(0)
        for batch in split_batches(batches, "text"):
            rows = zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
            )
            yield pa.RecordBatch.from_pylist(
                [_build_example(key, text, config, rng) for key, text in rows],
                _EXAMPLE_SCHEMA,
            )

    return map_batches(
        docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text")),
        transform_batches,
        _EXAMPLE_SCHEMA,
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the exact original text from a ``fill_in_middle`` output, locating its parts by sentinel alone."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = config.marks
    middle_text = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == "psm",
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def unit_lengths(text: str, unit_end: str | None) -> np.ndarray:
    """Return the length of each unit in code points, in order. Any text after the last match is also a unit."""
    if unit_end is None:
        return np.broadcast_to(1, len(text))
    ends = np.fromiter(
        (match.end() for match in regex.finditer(unit_end, text)), np.int64
    )
    lengths = np.diff(ends, prepend=0, append=len(text))
    return lengths[lengths > 0]


def _build_example(
    key: int | None, text: str, config: InfillingConfig, rng: np.random.Generator
) -> dict:
    digest = hashlib.sha256(
        f"{config.seed}:{'' if key is None else key}".encode()
    ).digest()
    *split_draws, form_draw, order_draw = struct.unpack_from(">4I", digest)
    lengths = unit_lengths(text, config.unit_end)
    example = {"doc_id": key, "n_units": len(lengths)}
    if (
        not text
        or form_draw % 100 >= config.percent
        or any(sentinel in text for sentinel in config.marks)
    ):
        return example | {"form": "plain", "output": text}

    units = SkipList(lengths, rng)
    start, end = sorted(
        units.code_points_before(draw % (units.n_units + 1)) for draw in split_draws
    )
    prefix = config.prefix_mark + text[:start]
    suffix = config.suffix_mark + text[end:]
    form, context = (
        ("spm", suffix + prefix)
        if order_draw % 100 < config.spm_percent
        else ("psm", prefix + suffix)
    )
    output = context + config.middle_mark + text[start:end]
    return example | {
        "form": form,
        "prefix_chars": start,
        "middle_chars": end - start,
        "output": output,
    }
