"""Extract name-literal pairs from source code, configuration files and prose, with constant propagation.

A single lexer handles ``name = value``, ``name: value``, ``:=``, ``=>``, ``<-``, ``+=``, typed declarations,
subscripts, command-line options, ``#define``, setter calls, key-value calls, XML elements,
entries with name and value fields, and passwords in URLs. A value is a quoted or unquoted literal, a
previously assigned name, or a concatenation or interpolation of these.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_REFERENCE = r"\$\{[\w.]++\}|\$\(\w++\)|\$[A-Za-z_]\w*+|%[A-Za-z_]\w*+%"
_TOKEN = re.compile(
    rf"""
      (?<![\w\\])[rbufRBUF]{{0,2}}(?:
          \"\"\"(?P<long_double>.*?)\"\"\" | '''(?P<long_single>.*?)'''
        | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<backtick>[^`\n]*+)` )
    | <(?P<tag>[\w:.-]++)>(?P<element>[^<>\n]++)</(?P=tag)>
    | ://[^\s:/@"']*+:(?P<url_password>[^\s/@"']++)@
    | (?P<reference>{_REFERENCE})
    | (?P<word>\w++(?:[.-]\w++)*+)
    | (?P<other>[=!<>]=++|::|://)
    | (?P<append>[+.]=)
    | (?P<assign>:=|=>|<-|[=:])
    | (?P<plus>\+|\|\||\.\.?)
    | (?P<mark>[\S\n])
    """,
    re.VERBOSE | re.DOTALL,
)
_INTERPOLATION = re.compile(rf"{_REFERENCE}|#?\{{\w++\}}")
_BARE_VALUE = re.compile(r"""[^\s,;&"'`<>()\[\]{}]++""")
_QUOTED = {"long_double", "long_single", "double", "single", "backtick"}
_NAME_TOKEN_KINDS = {"string", "word", "reference"}
_DELIMITED = {"string", "element", "url_password"}
# Function name prefixes: setters take one value, and keyed calls take a key plus a value or default.
_SETTERS = ("set", "with")
_KEYED_CALLS = (*_SETTERS, "put", "add", "define", "get", "fetch")
# Type annotation tokens that can appear between a declared name and its equals sign.
_TYPE_TOKENS = {
    "str",
    "string",
    "bytes",
    "byte",
    "text",
    "final",
    "optional",
    "[",
    "]",
    ":",
    "&",
    "?",
}
_MAX_TYPE_TOKENS = 6


@dataclass(frozen=True, eq=False)
class Constant:
    """A literal at ``span``, or the concatenation of ``parts``.

    The text is never materialized, since its length can double with each line of input.
    """

    length: int
    alphabet: frozenset[str]
    is_bare: bool = False
    span: tuple[int, int] | None = None
    parts: tuple["Constant", ...] = ()


class Assignment(NamedTuple):
    """A constant assigned to ``name`` by the statement at ``position``."""

    name: str
    position: int
    value: Constant


class _Token(NamedTuple):
    kind: str
    text: str
    start: int
    end: int


_END = _Token("mark", "\n", -1, -1)


def assignments(text: str) -> Iterator[Assignment]:
    """Yield the constant assignments in ``text`` in order. Positions are code point offsets."""
    entry_name = None
    for name, position, value in _Reader(text).read(0, len(text)):
        yield Assignment(
            entry_name if entry_name and name.lower() == "value" else name,
            position,
            value,
        )
        is_entry_name = (
            name.lower() in ("name", "key") and value.span and value.span[0] >= position
        )
        entry_name = text[slice(*value.span)] if is_entry_name else None


def _as_token(match: re.Match) -> _Token:
    group = match.lastgroup
    return _Token(
        "string" if group in _QUOTED else group, match[group], *match.span(group)
    )


def _concat_constants(parts: list[Constant]) -> Constant:
    if len(parts) == 1:
        return parts[0]
    alphabet = frozenset().union(*(part.alphabet for part in parts))
    return Constant(sum(part.length for part in parts), alphabet, parts=tuple(parts))


def _strip_sigils(name: str) -> str:
    return name.strip("$#%{}()")


def _callee(tokens: list[_Token], idx: int) -> str:
    """Return the name of the function whose first argument is ``tokens[idx]``, or an empty string."""
    return (
        tokens[idx - 2].text.rpartition(".")[2] if tokens[idx - 1].text == "(" else ""
    )


class _Reader:
    def __init__(self, text: str):
        self.text = text
        self.known: dict[str, Constant] = {}
        self.scanned_to = 0

    def read(
        self, start: int, end: int, *, is_nested: bool = False
    ) -> Iterator[Assignment]:
        tokens = [
            *map(_as_token, _TOKEN.finditer(self.text, start, end)),
            _END,
            _END,
            _END,
        ]
        bare_end = 0
        for idx, token in enumerate(tokens[:-3]):
            if token.start < bare_end and token.kind != "url_password":
                continue
            if name := self._target(tokens, idx):
                value = self._value(tokens, idx + (token.kind in ("assign", "append")))
                previous = self.known.pop(name, None)
                if value:
                    bare_end = (
                        value.span[1]
                        if value.is_bare and value.span[0] > token.start
                        else 0
                    )
                    self.known[name] = (
                        _concat_constants([previous, value])
                        if previous and token.kind == "append"
                        else value
                    )
                    yield Assignment(name, token.start, self.known[name])
            if (
                token.kind == "string"
                and not is_nested
                and ("=" in token.text or ":" in token.text)
            ):
                yield from self.read(token.start, token.end, is_nested=True)

    def _target(self, tokens: list[_Token], idx: int) -> str | None:
        """Return the target name if ``tokens[idx]`` is an assignment operator or an implicitly assigned value."""
        token = tokens[idx]
        if token.kind in ("assign", "append"):
            for candidate in reversed(tokens[max(0, idx - _MAX_TYPE_TOKENS) : idx]):
                if candidate.text.lower() not in _TYPE_TOKENS:
                    return (
                        _strip_sigils(candidate.text)
                        if candidate.kind in _NAME_TOKEN_KINDS
                        else None
                    )
        elif token.kind == "element":
            return self.text[
                self.text.rindex("<", 0, token.start) + 1 : token.start - 1
            ]
        elif token.kind == "url_password":
            return "password"
        elif token.kind == "string":
            first, second = tokens[idx - 2], tokens[idx - 1]
            if first.text == "define" and second.kind == "word":
                return second.text
            if (method := _callee(tokens, idx)).startswith(_SETTERS):
                return method
            follows_key = first.kind == "string" and second.text == ","
            if follows_key and _callee(tokens, idx - 2).lower().startswith(
                _KEYED_CALLS
            ):
                return first.text
        return None

    def _value(self, tokens: list[_Token], idx: int) -> Constant | None:
        """Parse the constant parts of the expression starting at ``tokens[idx]``."""
        while tokens[idx].text == "(":
            idx += 1
        first, parts = tokens[idx], []
        if first.text.lower() in _TYPE_TOKENS and first.kind != "string":
            return None
        while (
            term := tokens[idx]
        ).kind in _NAME_TOKEN_KINDS or term.kind in _DELIMITED:
            if term.kind in _DELIMITED:
                parts += self._fragments(term.start, term.end)
            elif _strip_sigils(term.text) in self.known:
                parts.append(self.known[_strip_sigils(term.text)])
            if term.kind == "url_password":
                break
            if tokens[idx + 1].kind == "plus":
                idx += 2
            elif term.kind != "word" and tokens[idx + 1].kind in (
                "string",
                "reference",
            ):
                idx += 1
            else:
                break
        if parts:
            return _concat_constants(parts)
        return (
            None
            if first.kind in (*_DELIMITED, "reference")
            else self._bare_value(first.start)
        )

    def _bare_value(self, start: int) -> Constant | None:
        """Parse the unquoted literal at ``start``, skipping calls, subscripts and already scanned text."""
        if start < self.scanned_to or not (
            match := _BARE_VALUE.match(self.text, start)
        ):
            return None
        self.scanned_to = match.end()
        return (
            None
            if self.text.startswith(("(", "["), match.end())
            else self._literal(*match.span(), is_bare=True)
        )

    def _fragments(self, start: int, end: int) -> Iterator[Constant]:
        """Yield the literal segments and interpolated constants of a quoted string in order."""
        for placeholder in _INTERPOLATION.finditer(self.text, start, end):
            resolved = self.known.get(_strip_sigils(placeholder[0]))
            if resolved or placeholder[0][-1] in "})":
                if placeholder.start() > start:
                    yield self._literal(start, placeholder.start())
                if resolved:
                    yield resolved
                start = placeholder.end()
        if end > start:
            yield self._literal(start, end)

    def _literal(self, start: int, end: int, *, is_bare: bool = False) -> Constant:
        return Constant(
            end - start, frozenset(self.text[start:end]), is_bare, (start, end)
        )
