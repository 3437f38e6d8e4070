"""Format conversations for training, with a round-trip parse to verify that content cannot inject a turn.

    conversation := turn*
    turn         := role's opening delimiter, content, role's closing delimiter
                  | fallback opening delimiter, content, separator, content, fallback closing delimiter

Content never contains a delimiter. If the input does, the delimiter's first character is escaped as a numeric
character reference such as `&#91;`. The ampersand of any text that matches such a reference is escaped too.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from lenslake.functions.matrices import chunk_slices
from lenslake.runtime.shipping import map_batches

_ROWS_PER_BATCH = 64
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.struct({"stretch": pa.int64(), "piece": pa.int64()}),
        "n_turns": pa.int32(),
        "n_escaped": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ParsedTurn(NamedTuple):
    """A turn with the code point offsets of its text in the formatted conversation."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing delimiters per role (`marks`), and three around the name and text of any `other` role."""

    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def format(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[ParsedTurn], int]:
        """Return text that parses back to exactly `turns`, the parsed turns, and the number of escaped turns.

        Turns are first rendered unescaped. Those that fail the round trip are retried at increasing escape
        levels. Raises `ValueError` if the template's delimiters are still ambiguous at the highest level.
        """
        escape_levels = [0] * len(turns)
        while max(escape_levels, default=0) < len(self._conflicts):
            rendered = [
                self._render(*turn, level) for turn, level in zip(turns, escape_levels)
            ]
            text = "".join(rendered)
            if (parsed := self._recovered(text, turns)) is not None:
                return text, parsed, len(escape_levels) - escape_levels.count(0)
            failed_indices = [
                i
                for i, turn in enumerate(turns)
                if not self._recovered(rendered[i], [turn])
            ]
            for i in failed_indices or range(len(turns)):
                escape_levels[i] += 1
        raise ValueError(
            "the template is ambiguous: its marks can't be told apart even with all content escaped"
        )

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse formatted text into turns in one left-to-right pass. Raises `ValueError` on malformed input."""
        delimiters, turns, position = self._mark_pattern.finditer(text), [], 0

        def expect_delimiter(expected: str) -> re.Match:
            delimiter = next(delimiters, None)
            if delimiter is None or delimiter[0] != expected:
                raise ValueError(
                    f"the turn at {position} doesn't go on with {expected}"
                )
            return delimiter

        for opening in delimiters:
            if opening.start() != position or opening[0] not in (
                *self._roles,
                self.other[0],
            ):
                raise ValueError(f"no turn starts at {position}")
            if opening[0] in self._roles:
                role = self._roles[opening[0]]
                start = opening.end()
                closing = expect_delimiter(self.marks[role][1])
            else:
                separator = expect_delimiter(self.other[1])
                role = self.unescape(text[opening.end() : separator.start()])
                start = separator.end()
                closing = expect_delimiter(self.other[2])
            turns.append(
                ParsedTurn(
                    role,
                    self.unescape(text[start : closing.start()]),
                    start,
                    closing.start(),
                )
            )
            position = closing.end()
        if position != len(text):
            raise ValueError(f"no turn starts at {position}")
        return turns

    def unescape(self, content: str) -> str:
        """Decode the template's character references in a turn's content."""
        return self._reference_pattern.sub(
            lambda match: chr(int(match[0][2:-1])), content
        )

    def _render(self, role: str, text: str, escape_level: int) -> str:
        escape = functools.partial(
            self._conflicts[escape_level].sub,
            lambda character: _to_char_reference(character[0]),
        )
        if role in self.marks:
            return escape(text).join(self.marks[role])
        return (
            self.other[0] + escape(role) + self.other[1] + escape(text) + self.other[2]
        )

    def _recovered(
        self, text: str, expected_turns: Sequence[tuple[str, str]]
    ) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(text)
        except ValueError:
            return None
        return (
            parsed
            if [(turn.role, turn.text) for turn in parsed] == list(expected_turns)
            else None
        )

    @functools.cached_property
    def _roles(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.marks.items()}

    @functools.cached_property
    def _special_characters(self) -> set[str]:
        return {
            "&",
            *(
                delimiter[0]
                for delimiter in itertools.chain(self.other, *self.marks.values())
            ),
        }

    @functools.cached_property
    def _mark_pattern(self) -> re.Pattern:
        return _compile_alternation(itertools.chain(self.other, *self.marks.values()))

    @functools.cached_property
    def _reference_pattern(self) -> re.Pattern:
        return _compile_alternation(map(_to_char_reference, self._special_characters))

    @functools.cached_property
    def _conflicts(self) -> tuple[re.Pattern, ...]:
        """Patterns to escape by level: nothing, the first character of a delimiter or reference, all special ones."""
        first_char_pattern = (
            f"(?s)(?={self._mark_pattern.pattern}|{self._reference_pattern.pattern})."
        )
        return (
            re.compile(r"\A(?!)"),
            re.compile(first_char_pattern),
            _compile_alternation(self._special_characters),
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    marks={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training texts with a loss mask.

    Returns `conv_id`, `part`, `n_turns`, `n_escaped`, `text`, and `loss_spans`: the code point range
    [`start`, `end`) of each turn's text whose role is in `loss_roles`. Each conversation produces one row unless
    it extends beyond `part_turns` turns, in which case it is split across tasks into multiple rows ordered
    by `part`. Individual turns are never split or truncated.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as an empty string, and rows with a null `conv_id` form one conversation.
    Other columns are ignored. Empty input produces empty output.
    """

    def format_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, bucket), group in itertools.groupby(
            rows, itemgetter("conv_id", "stretch")
        ):
            for chunk_idx, chunk in enumerate(
                _chunks(map(itemgetter("role", "text"), group), part_turns)
            ):
                text, parsed, n_escaped = template.format(chunk)
                spans = [
                    (turn.start, turn.end) for turn in parsed if turn.role in loss_roles
                ]
                yield dict(
                    zip(
                        _PART_SCHEMA.names,
                        (
                            conv_id,
                            (bucket, chunk_idx),
                            len(parsed),
                            n_escaped,
                            text,
                            spans,
                        ),
                    )
                )

    bucketed_df = turns.select(
        col("conv_id").cast("bigint"),
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    ).withColumn("stretch", expr(f"turn div {part_turns}"))
    sorted_df = bucketed_df.repartition("conv_id", "stretch").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    return _map_rows(sorted_df, format_partition, _PART_SCHEMA)


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Audit the output of `format_conversations` using only its texts and loss masks.

    Returns, per `conv_id`: `n_turns`; `turns_sha256` over each turn's role and text, each followed by a newline;
    `loss_chars` and `loss_sha256` of the unescaped text in the loss spans; and `formatted_chars`. Hashing is
    sequential, so each conversation is processed by a single task, which holds only a few parts at a time.
    """

    def summarize_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in itertools.groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                text, turns = part["text"], template.parse(part["text"])
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            summary = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield dict(zip(_SUMMARY_SCHEMA.names, summary))

    parts_df = formatted_df.select("conv_id", "part", "text", "loss_spans")
    return _map_rows(
        parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        summarize_partition,
        _SUMMARY_SCHEMA,
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through `func`, materializing only a small batch of rows as Python objects at a time."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(len(batch), _ROWS_PER_BATCH)
        )
        for results in _chunks(
            func(row for chunk in chunks for row in chunk.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(results, schema)

    return map_batches(df, process_batches, from_arrow_schema(schema))


def _chunks(items: Iterator, size: int) -> Iterator[list]:
    return iter(lambda: list(itertools.islice(items, size)), [])


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _compile_alternation(strings: Iterable[str]) -> re.Pattern:
    return re.compile(
        "|".join(
            map(
                re.escape,
                sorted(set(strings), key=lambda string: (-len(string), string)),
            )
        )
    )
