"""Render conversation turns as delimited plain text, with escaping that prevents delimiter injection and is lossless."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from bidslate.llm.piece_model import SPACE_SYMBOL

_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ESCAPE_PATTERN = re.compile(r"&#([0-9]+);")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as its role's opening delimiter, the text and the closing delimiter.

    If the text contains a delimiter or reserved string, its first character is escaped as a numeric character
    reference, such as `&#91;INST]`. The `&` of any existing `&#` is escaped the same way.

    Attributes:
        marks: Opening and closing delimiters for each standard role.
        named_marks: Delimiters for any other role: before the role name, between name and text, and after the text.
        reserved: Additional strings that have special meaning to the tokenizer.
        trained_roles: Roles whose text is included in the loss mask.
        trains_closing: Whether their closing delimiters are also included, which teaches the model to stop.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    named_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    reserved: tuple[str, ...] = ("<s>", "<unk>", SPACE_SYMBOL)
    trained_roles: tuple[str, ...] = ("assistant",)
    trains_closing: bool = False

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        invalid_first_chars = {
            "",
            *"&#;0123456789",
            *(char for control in self.controls for char in control[1:]),
        }
        openings = sorted(
            [self.named_marks[0], *(opening for opening, _ in self.marks.values())]
        )
        if first_chars & invalid_first_chars or any(
            map(str.startswith, openings[1:], openings)
        ):
            raise ValueError(
                "marks must start with a character that none holds elsewhere, and openings must differ"
            )

    @cached_property
    def controls(self) -> tuple[str, ...]:
        return (
            *(delimiter for pair in self.marks.values() for delimiter in pair),
            *self.named_marks,
            *self.reserved,
        )

    def escape(self, text: str) -> str:
        return self._unsafe.sub(
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
        )

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the turn's opening delimiter, escaped text and closing delimiter."""
        if role in self.marks:
            return self.marks[role][0], self.escape(text), self.marks[role][1]
        prefix, separator, closing = self.named_marks
        return f"{prefix}{self.escape(role)}{separator}", self.escape(text), closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered conversation."""
        pos = 0
        while pos < len(formatted):
            role = next(
                (
                    role
                    for role, (opening, _) in self.marks.items()
                    if formatted.startswith(opening, pos)
                ),
                None,
            )
            opening, *remaining_delimiters = self.marks.get(role, self.named_marks)
            if not formatted.startswith(opening, pos):
                raise ValueError(f"no turn starts at character {pos}")
            pos, parts = pos + len(opening), [role]
            for delimiter in remaining_delimiters:
                end = formatted.index(delimiter, pos)
                parts.append(self.unescape(formatted[pos:end]))
                pos = end + len(delimiter)
            yield parts[-2], parts[-1]

    @cached_property
    def _unsafe(self) -> re.Pattern[str]:
        return re.compile("|".join(map(re.escape, ("&#", *self.controls))))
