"""Secret detection and redaction, using only built-in Spark functions and no shuffle.

Three regular expressions detect secrets with a known format. Others are detected by entropy: a
window slides over each candidate string of a character class, and the candidate is a secret if
any window's Shannon entropy reaches the class's threshold. Each step changes only two character
counts, so the entropy is updated incrementally. An allow-list suppresses false positives.

A span is ``(start, end, kind)`` in code points, with an exclusive end.
"""

import codecs
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import cast_id_to_long, text_or_empty
from tidemark.llm.expressions import indices, let, cumulative_sum

# Known secret formats: credential assignments, cloud access keys and long hex strings.
PATTERN_KINDS = ("assign", "access", "hex")
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"


@dataclass(frozen=True)
class CharacterClass:
    """ASCII ``characters`` in regex bracket syntax, with a window size and entropy threshold."""

    name: str
    characters: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not 2 <= self.window <= 127:
            raise ValueError("a window has 2 to 127 characters")


@dataclass(frozen=True)
class EntropyRules:
    """Character classes to scan, and patterns that exempt any candidate containing a match.

    The thresholds are about two standard deviations below the entropy of a random window.
    """

    classes: tuple[CharacterClass, ...] = (
        CharacterClass("hex", "0-9a-fA-F", window=20, min_bits=2.95),
        CharacterClass("base32", "A-Z2-7", window=20, min_bits=3.45),
        CharacterClass("base64", "A-Za-z0-9+/_-", window=24, min_bits=3.95),
    )
    allow_list: tuple[str, ...] = (
        # Numbers; words, identifiers and paths; UUIDs; placeholders; sequential characters.
        r"^[0-9+/_-]+$",
        r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[+/_-](?:[a-z]?[0-9]*+(?![A-Za-z]))?)++$",
        r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"(?i)example|placeholder|changeme",
        r"(?i)abcdefgh|01234567",
    )


def find_secret_spans(text: Column, rules: EntropyRules = EntropyRules()) -> Column:
    """Return all secret spans in a non-null text, sorted by start with pattern kinds first on ties.

    Spans of each kind are the leftmost non-overlapping matches. Entropy spans cover the whole
    candidate and have kind ``entropy_<class>``. The allow-list applies only to entropy spans.
    """

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def make_entropy_predicate(
        char_class: CharacterClass,
    ) -> Callable[[Column], Column]:
        allow_pattern = (
            "|".join(f"(?:{pattern})" for pattern in rules.allow_list) or "(?!)"
        )
        return lambda candidate: ~candidate.rlike(allow_pattern) & (
            peak_entropy(candidate, char_class.window) >= char_class.min_bits
        )

    detectors = [
        ("assign", _ASSIGNMENT_PATTERN, has_min_value_length),
        ("access", _ACCESS_KEY_PATTERN, None),
        ("hex", _HEX_PATTERN, None),
    ]
    for char_class in rules.classes:
        candidate_pattern = f"(?<![{char_class.characters}])[{char_class.characters}]{{{char_class.window},}}"
        detectors.append(
            (
                f"entropy_{char_class.name}",
                candidate_pattern,
                make_entropy_predicate(char_class),
            )
        )

    def run_detectors(full_text: Column) -> Column:
        return F.concat(
            *(
                _find_pattern_spans(full_text, rank, *detector)
                for rank, detector in enumerate(detectors)
            )
        )

    return F.transform(
        F.sort_array(let(text, run_detectors)), lambda span: span.dropFields("rank")
    )


def scan_secrets(
    documents: DataFrame, rules: EntropyRules = EntropyRules()
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for every row.

    Null and empty texts have no spans. Null and duplicate ids pass through, and other columns are
    ignored.
    """
    return documents.select(
        cast_id_to_long(), find_secret_spans(text_or_empty(), rules).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, rules: EntropyRules = EntropyRules(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by secret spans with ``mask``.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a character can be indexed without scanning from the start.
        segments = let(
            F.encode(text_or_empty(), "UTF-32"),
            lambda utf32_text: _split_around_spans(utf32_text, spans),
        )
        return F.when(F.size(spans) > 0, F.array_join(segments, mask)).otherwise(
            F.col("text")
        )

    return documents.withColumn(
        "text", let(find_secret_spans(text_or_empty(), rules), redact)
    )


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return an ASCII string's maximum sliding-window entropy, in bits per character.

    With ``S`` the sum of ``n log n`` over the character counts in the window, the entropy is
    ``log(window) - S / window``. Counts are stored as a string with one character per ASCII code.
    """
    n_log_n = F.array(*(F.lit(n * math.log2(max(n, 1))) for n in range(window + 1)))

    def update_count(state: Column, code: Column, delta: int) -> Column:
        return let(
            F.ascii(F.substr(state["counts"], code + 1, F.lit(1))),
            lambda n: F.struct(
                F.overlay(state["counts"], F.char(n + delta), code + 1, 1).alias(
                    "counts"
                ),
                (state["sum"] + n_log_n[n + delta] - n_log_n[n]).alias("sum"),
                state["least"].alias("least"),
            ),
        )

    def find_min_window_sum(codes: Column) -> Column:
        def advance_window(state: Column, position: Column) -> Column:
            without_oldest = update_count(state, codes[position - window], -1)
            trimmed_state = F.when(position < window, state).otherwise(without_oldest)
            return let(
                let(
                    trimmed_state,
                    lambda trimmed: update_count(trimmed, codes[position], 1),
                ),
                lambda updated: updated.withField(
                    "least",
                    F.when(
                        position >= window - 1,
                        F.least(updated["least"], updated["sum"]),
                    ),
                ),
            )

        initial_state = F.expr(
            "struct(repeat(char(0), 128) AS counts, 0D AS sum, double(NULL) AS least)"
        )
        return F.aggregate(indices(F.size(codes)), initial_state, advance_window)[
            "least"
        ]

    codes = F.transform(F.split(candidate, ""), lambda character: F.ascii(character))
    return math.log2(window) - let(codes, find_min_window_sum) / window


def _find_pattern_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None,
) -> Column:
    """Return spans of the matches passing ``predicate``, with offsets from cumulative lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, cumulative_sum(offset_deltas), build_span)
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(F.array())

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": rank,
            "end": end,
            "kind": kind,
        }
        span = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        return F.when(predicate(match), span) if predicate else span

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _split_around_spans(utf32_text: Column, spans: Column) -> Column:
    """Return the segments of a UTF-32 text before, between and after possibly overlapping spans.

    With starts and ends sorted separately, a gap exists wherever an end precedes the next start.
    """

    def extract_segment(prev_end: Column, next_start: Column) -> Column:
        start = F.coalesce(4 * prev_end, F.lit(0)).cast("int")
        end = F.coalesce(4 * next_start, F.length(utf32_text)).cast("int")
        segment = F.concat(
            F.lit(codecs.BOM_UTF32_BE), F.substring(utf32_text, start + 1, end - start)
        )
        return F.when(
            F.coalesce(prev_end < next_start, F.lit(True)), F.decode(segment, "UTF-32")
        )

    ends = F.concat(F.array(F.lit(None)), F.sort_array(spans["end"]))
    return F.zip_with(ends, spans["start"], extract_segment)
