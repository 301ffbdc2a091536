"""Chat templates, with escaping that prevents message text from being parsed as a turn marker."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

# Unicode SYMBOL FOR ESCAPE (U+241B). It is rare, so nearly all texts are written unchanged.
ESCAPE = "␛"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Within a role or text, each control token in ``controls`` is replaced by its index between two escape characters,
    and the escape character itself is doubled. In roles, ``role_end`` is also escaped.
    """

    turn_start: str
    role_end: str
    turn_end: str
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(
            not token or token.isdigit() or ESCAPE in token for token in self._reserved
        ):
            raise ValueError(
                "a marker must not be empty, all digits, or hold the escape symbol"
            )
        if not any(token in self.turn_end for token in self.controls):
            raise ValueError(
                "turn_end must hold a control string, or a text could end its turn"
            )
        if any(
            end.endswith(end[:size])
            for end in (self.role_end, self.turn_end)
            for size in range(1, len(end))
        ):
            raise ValueError(
                "role_end and turn_end must not end as they begin, or a text could move them"
            )

    @property
    def _reserved(self) -> tuple[str, ...]:
        return (*self.controls, self.role_end)

    def escape(self, values: pa.Array, *, are_roles: bool = False) -> pa.Array:
        values = pc.replace_substring(values, ESCAPE, 2 * ESCAPE)
        for index, token in enumerate(self._reserved if are_roles else self.controls):
            values = pc.replace_substring(values, token, f"{ESCAPE}{index}{ESCAPE}")
        return values

    def unescape(self, value: str) -> str:
        pattern = re.compile(f"{ESCAPE}([0-9]*){ESCAPE}")
        return pattern.sub(
            lambda match: self._reserved[int(match[1])] if match[1] else ESCAPE, value
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into the original ``(role, text)`` pair for each turn."""
        pattern = "(.*?)".join(
            map(re.escape, (self.turn_start, self.role_end, self.turn_end))
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(pattern, formatted, re.DOTALL)
        ]


BRACKETS = ChatTemplate(
    "[INST]", "[/INST]", "</s>", ("<s>", "</s>", "[INST]", "[/INST]")
)
CHATML = ChatTemplate(
    "<|im_start|>",
    "\n",
    "<|im_end|>\n",
    ("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)
