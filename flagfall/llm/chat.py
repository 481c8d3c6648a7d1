"""Chat formatting: a state machine over roles checks the order of turns and emits text segments with loss flags.

The machine and the markers are declared in a :class:`ChatTemplate`. Its state is the role that spoke last, so after
an illegal turn it carries on and reports every later fault as well. Built-in functions do all the work.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    instr,
    lag,
    lit,
    max_by,
    regexp_extract_all,
    replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from flagfall.functions.columns import make_struct
from flagfall.llm.corpus import text_or_empty

# The state before the first turn.
START_STATE = None

_ESCAPE = "\\"
_ESCAPE_CODES = string.digits + string.ascii_letters
# A conversation is worked on in stretches of 2**10 turn numbers, so a long one is shared among many tasks.
_TURN_BUCKET_BITS = 10


@dataclass(frozen=True)
class Role:
    """The markers around a role's text, the states in which it may speak, and what of it a model should learn."""

    opening: str
    closing: str
    after: tuple[str | None, ...]
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The roles, the states in which a conversation is ``complete``, and the markers for an ``unknown`` role.

    The three markers of an unknown role stand before its name, between the name and the text, and after the text.
    """

    roles: Mapping[str, Role]
    complete: tuple[str, ...]
    unknown: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        controls = self.controls
        if len(controls) >= len(_ESCAPE_CODES) or any(
            not c or _ESCAPE in c or c[0] in _ESCAPE_CODES for c in controls
        ):
            raise ValueError(
                "markers must start with punctuation, hold no backslash and number 61 at most"
            )
        if len(
            {self.unknown[0], *(role.opening for role in self.roles.values())}
        ) <= len(self.roles):
            raise ValueError("every role needs an opening marker of its own")
        for first, second in product(controls, controls):
            if (first != second and first in second) or any(
                second.startswith(first[i:]) for i in range(1, len(first))
            ):
                raise ValueError(f"the markers {first} and {second} can overlap")

    @property
    def controls(self) -> list[str]:
        """The strings that no text may show as they are."""
        markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return list(dict.fromkeys([*markers, *self.unknown]))

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (plain, _ESCAPE + code)
            for plain, code in zip([_ESCAPE, *self.controls], _ESCAPE_CODES)
        ]

    def escape(self, text: Column) -> Column:
        """``text`` with a backslash and a one-character code in place of each control string and each backslash."""
        for plain, escaped in self._escapes():
            text = replace(text, lit(plain), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        for plain, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(plain))
        return text

    def allows(self, state: Column, speaker: Column) -> Column:
        """Whether the machine has a transition for ``speaker`` in ``state``."""
        legal = lit(False)
        for name, role in self.roles.items():
            for before in role.after:
                legal |= (speaker == name) & state.eqNullSafe(before)
        return legal

    def emit(self, speaker: Column, text: Column) -> Column:
        """The three segments of a turn: opening marker, escaped text and closing marker."""

        def segments(
            opening: Column, closing: str, loss: bool, loss_on_closing: bool
        ) -> Column:
            parts = (
                (opening, False),
                (self.escape(text), loss),
                (lit(closing), loss_on_closing),
            )
            return array(
                *[make_struct(text=part, loss=lit(flag)) for part, flag in parts]
            )

        named = concat(lit(self.unknown[0]), self.escape(speaker), lit(self.unknown[1]))
        emitted = segments(named, self.unknown[2], False, False)
        for name, role in self.roles.items():
            own = segments(
                lit(role.opening), role.closing, role.loss, role.loss_on_closing
            )
            emitted = when(speaker == name, own).otherwise(emitted)
        return emitted


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", after=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", after=(START_STATE, "system", "assistant")),
        "assistant": Role("<s>", "</s>", after=("user", "tool"), loss=True),
        "tool": Role("[TOOL]", "[/TOOL]", after=("assistant", "tool")),
    },
    complete=("assistant",),
)


def _with_states(turns: DataFrame) -> DataFrame:
    """Each turn with its ``position`` in the conversation and the ``state`` in which it is spoken.

    Only a stretch's length and last speaker travel to the one task that sees the whole conversation.
    """
    stretch = make_struct(
        conv_id="conv_id",
        number=shiftright(col("turn").cast("long"), _TURN_BUCKET_BITS),
    )
    turns = turns.select(
        stretch.alias("stretch"),
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    earlier = Window.partitionBy("stretch.conv_id").orderBy(
        asc_nulls_last("stretch.number")
    )
    entries = (
        turns.groupBy("stretch")
        .agg(
            count("*").alias("length"),
            F.max(struct("turn", "role"))["role"].alias("exit"),
        )
        .select(
            "stretch",
            (F.sum("length").over(earlier) - col("length")).alias("turns_before"),
            lag("exit").over(earlier).alias("entry"),
        )
    )
    within = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    return turns.join(entries, "stretch").withColumns(
        {
            "position": col("turns_before") + row_number().over(within) - 1,
            "state": coalesce(lag("role").over(within), "entry"),
        }
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Per row of (``conv_id``, ``turn``, ``role``, ``text``): ``position``, ``role``, ``legal`` and ``segments``.

    A null text or role is empty. Turns go by number, null last, then by role and text; a repeated row is one more
    turn. Rows without a ``conv_id`` form one conversation. A turn out of order or of an unknown role is not ``legal``
    but is formatted all the same. Other columns are ignored.
    """
    speaker = col("role")
    return _with_states(turns).select(
        "conv_id",
        "position",
        "role",
        template.allows(col("state"), speaker).alias("legal"),
        template.emit(speaker, col("text")).alias("segments"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, turns_per_row: int = 0
) -> DataFrame:
    """Training examples: per ``conv_id``, its ``segments`` (``text``, ``loss``) and their ``formatted`` whole.

    ``first_fault`` is the position of the first illegal turn, or null, and ``complete`` says whether the last turn
    leaves the machine in a final state. A conversation is one row, unless ``turns_per_row`` is given: then longer ones
    go on in further rows, numbered by ``part``. Odd rows are treated as in :func:`format_turns`.
    """
    part = (
        floor(col("position") / turns_per_row) if turns_per_row else lit(0).cast("long")
    )
    return (
        format_turns(turns, template)
        .groupBy("conv_id", part.alias("part"))
        .agg(
            flatten(
                sort_array(collect_list(struct("position", "segments")))["segments"]
            ).alias("segments"),
            F.min(when(~col("legal"), col("position"))).alias("first_fault"),
            max_by("role", "position").isin(*template.complete).alias("complete"),
        )
        .withColumn("formatted", array_join("segments.text", ""))
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""
    before_name, before_text, after_text = template.unknown
    frames = [(role.opening, role.closing) for role in template.roles.values()] + [
        (before_name, after_text)
    ]
    pattern = "(?s)" + "|".join(
        f"{re.escape(opening)}.*?{re.escape(closing)}" for opening, closing in frames
    )

    def between(framed: Column, opening: str, closing: str) -> Column:
        return substring_index(
            substr(framed, instr(framed, opening) + len(opening)), closing, 1
        )

    def parsed(framed: Column) -> Column:
        speaker = template.unescape(between(framed, before_name, before_text))
        text = between(framed, before_text, after_text)
        for name, role in template.roles.items():
            speaks = framed.startswith(role.opening)
            speaker = when(speaks, name).otherwise(speaker)
            text = when(speaks, between(framed, role.opening, role.closing)).otherwise(
                text
            )
        return make_struct(role=speaker, text=template.unescape(text))

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parsed)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """All text under the loss mask, unescaped and with nothing between the segments."""
    return template.unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )
