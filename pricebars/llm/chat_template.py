"""Chat formatting: compile a small template language and render conversations with it.

A template is text with ``{{ value }}``, ``{% for m in messages %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}``, ``{% set name = value %}`` and ``{% generation %}``
blocks, each closed by its ``end...`` tag; ``{# remarks #}`` vanish, and a ``-`` inside a
tag strips the white space beside it. ``{% generation %}`` marks what a model shall
learn to write: its text is reported as spans, the loss mask.

Values are texts, whole numbers, true, false, none, names, fields (``m.text`` or
``m['text']``), ``+``, ``==``, ``!=``, ``<``, ``<=``, ``>``, ``>=``, ``in``, ``not``,
``and``, ``or``, ``a if b else c`` and the filters of ``FILTERS``. Nothing else can be
reached: no calls, no attributes of Python objects, and loops over messages only.

A template is parsed to a syntax tree, constant parts are folded, and every node left
becomes a Python closure. ``messages`` is read as a stream, so it can be looped over
once; ``loop.first``, ``loop.last`` and ``loop.index`` tell the place in it.
"""

from __future__ import annotations

import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from pricebars.llm import turns as conversation_turns


class TemplateError(ValueError):
    """The template has a mistake, or asks for something that templates may not do."""


# --- control strings inside texts ------------------------------------------------


def escape(text: str) -> str:
    """Break up ``<|`` reversibly, so that no text can hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    """Write line ends as ``\\n``, reversibly."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": lambda v: escape(_text(v)),
    "one_line": lambda v: one_line(_text(v)),
    "trim": lambda v: _text(v).strip(),
    "upper": lambda v: _text(v).upper(),
    "lower": lambda v: _text(v).lower(),
    "length": lambda v: len(_text(v)),
}

CHATML = (
    "{% for message in messages %}<|im_start|>{{ message.role | one_line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


# --- syntax tree --------------------------------------------------------------------


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of ``OPERATIONS`` or ``FILTERS`` and its operands."""

    function: str
    operands: tuple


@dataclass(frozen=True)
class Choice:
    """The first operand that decides: ``and``, ``or`` and ``if`` leave the rest unread."""

    kind: str
    operands: tuple


@dataclass(frozen=True)
class Emit:
    value: Any


@dataclass(frozen=True)
class Assign:
    name: str
    value: Any


@dataclass(frozen=True)
class Branch:
    test: Any
    body: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    body: tuple


@dataclass(frozen=True)
class Generated:
    body: tuple


def _text(value: Any) -> str:
    if value is None:
        return ""
    return str(value).lower() if isinstance(value, bool) else str(value)


def _field(base: Any, key: Any) -> Any:
    if not isinstance(base, dict):
        raise TemplateError(f"only messages have fields, not {type(base).__name__}")
    return base.get(key)


def _plus(a: Any, b: Any) -> Any:
    return a + b if type(a) is type(b) is int else _text(a) + _text(b)


OPERATIONS: dict[str, Callable[..., Any]] = {
    "+": _plus, "==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt,
    ">=": operator.ge, "in": lambda a, b: _text(a) in _text(b), "not": operator.not_, "field": _field,
}

_TAG = re.compile(r"""(\{#.*?#\}|\{%(?:'[^']*'|"[^"]*"|[^'"])*?%\}|\{\{(?:'[^']*'|"[^"]*"|[^'"])*?\}\})""", re.S)
_TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|<=|>=|[+<>|.()\[\]=]))""")
_WORDS = {"true": True, "false": False, "none": None}
_KEYWORDS = {"and", "or", "not", "in", "if", "else", *_WORDS}


class _Expression:
    """Reads one expression from the inside of a tag."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of ``wanted``; texts never are."""
        kind, token = self.tokens[0]
        return self.tokens.pop(0)[1] if kind > 1 and token in wanted else None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self.source!r}")

    def name(self) -> str:
        kind, token = self.tokens.pop(0)
        if kind != 3 or token in _KEYWORDS:
            raise TemplateError(f"a name is missing in {self.source!r}")
        return token

    def end(self) -> None:
        if self.tokens[0][0]:
            raise TemplateError(f"{self.tokens[0][1]!r} is too much in {self.source!r}")

    def whole(self) -> Any:
        value = self.value()
        self.end()
        return value

    def value(self) -> Any:
        value = self.either()
        if self.take("if"):
            test = self.either()
            value = Choice("if", (test, value, self.value() if self.take("else") else Const(None)))
        return value

    def either(self) -> Any:
        value = self.both()
        while self.take("or"):
            value = Choice("or", (value, self.both()))
        return value

    def both(self) -> Any:
        value = self.negated()
        while self.take("and"):
            value = Choice("and", (value, self.negated()))
        return value

    def negated(self) -> Any:
        return Apply("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Any:
        value = self.sum()
        while sign := self.take("==", "!=", "<", "<=", ">", ">=", "in"):
            value = Apply(sign, (value, self.sum()))
        return value

    def sum(self) -> Any:
        value = self.filtered()
        while self.take("+"):
            value = Apply("+", (value, self.filtered()))
        return value

    def filtered(self) -> Any:
        value = self.atom()
        while self.take("|"):
            name = self.name()
            if name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            value = Apply(name, (value,))
        return value

    def atom(self) -> Any:
        if self.take("("):
            value = self.value()
            self.need(")")
        elif self.tokens[0][0] == 1:
            value = Const(self.tokens.pop(0)[1][1:-1])
        elif self.tokens[0][0] == 2:
            value = Const(int(self.tokens.pop(0)[1]))
        elif word := self.take(*_WORDS):
            value = Const(_WORDS[word])
        else:
            value = Name(self.name())
        while sign := self.take(".", "["):
            value = Apply("field", (value, Const(self.name()) if sign == "." else self.value()))
            if sign == "[":
                self.need("]")
        return value


def parse(template: str) -> tuple:
    """The syntax tree of a template."""
    pieces = _TAG.split(template)
    for i in range(1, len(pieces), 2):
        if pieces[i][2] == "-":
            pieces[i - 1] = pieces[i - 1].rstrip()
        if pieces[i][-3] == "-":
            pieces[i + 1] = pieces[i + 1].lstrip()
    steps = [(i % 2, piece) for i, piece in enumerate(pieces) if piece]
    body, end = _block(steps, ())
    return body


def _block(steps: list[tuple[int, str]], closing: tuple[str, ...]) -> tuple[tuple, _Expression | None]:
    """The nodes up to a tag that begins with a word of ``closing``, and the rest of that tag."""
    nodes: list = []
    while steps:
        is_tag, piece = steps.pop(0)
        if not is_tag:
            nodes.append(Emit(Const(piece)))
            continue
        if piece.startswith("{#"):
            continue
        inside = _Expression(piece[2:-2].removeprefix("-").removesuffix("-"))
        if piece.startswith("{{"):
            nodes.append(Emit(inside.whole()))
            continue
        if end := inside.take(*closing):
            inside.closed_by = end
            return tuple(nodes), inside
        nodes.append(_statement(inside, steps))
    if closing:
        raise TemplateError(f"{closing[-1]!r} is missing")
    return tuple(nodes), None


def _statement(inside: _Expression, steps: list[tuple[int, str]]) -> Any:
    if inside.take("set"):
        name = inside.name()
        inside.need("=")
        return Assign(name, inside.whole())
    if inside.take("generation"):
        inside.end()
        return Generated(_block(steps, ("endgeneration",))[0])
    if inside.take("for"):
        name = inside.name()
        inside.need("in")
        if inside.whole() != Name("messages"):
            raise TemplateError("loops go over messages only")
        return Loop(name, _block(steps, ("endfor",))[0])
    if inside.take("if"):
        return _branch(inside, steps)
    raise TemplateError(f"there is no tag {inside.source.strip()!r}")


def _branch(inside: _Expression, steps: list[tuple[int, str]]) -> Branch:
    test = inside.whole()
    body, end = _block(steps, ("elif", "else", "endif"))
    if end.closed_by == "elif":
        return Branch(test, body, (_branch(end, steps),))
    return Branch(test, body, _block(steps, ("endif",))[0] if end.closed_by == "else" else ())


def fold(node: Any) -> Any:
    """Compute what is constant in an expression."""
    if not isinstance(node, (Apply, Choice)):
        return node
    node = replace(node, operands=tuple(fold(x) for x in node.operands))
    if isinstance(node, Choice) and isinstance(node.operands[0], Const):
        first, *rest = node.operands
        if node.kind == "if":
            return rest[0] if first.value else rest[1]
        return rest[0] if bool(first.value) == (node.kind == "and") else first
    if all(isinstance(x, Const) for x in node.operands):
        return Const(_value(node)({}))
    return node


def fold_body(body: tuple) -> tuple:
    """Fold all expressions, drop dead branches and join neighbouring constant texts."""
    out: list = []
    for node in body:
        if isinstance(node, Branch):
            test = fold(node.test)
            if isinstance(test, Const):
                new = fold_body(node.body if test.value else node.otherwise)
            else:
                new = (Branch(test, fold_body(node.body), fold_body(node.otherwise)),)
        elif isinstance(node, (Loop, Generated)):
            new = (replace(node, body=fold_body(node.body)),)
        else:
            new = (replace(node, value=fold(node.value)),)
        for part in new:
            if out and all(isinstance(x, Emit) and isinstance(x.value, Const) for x in (part, out[-1])):
                part = Emit(Const(_text(out.pop().value.value) + _text(part.value.value)))
            out.append(part)
    return tuple(out)


# --- closures ---------------------------------------------------------------------------


class Output:
    """What a template writes: texts and the spans of generated ones, in parts.

    A part ends after a message once it has ``part_chars`` characters, so that long
    conversations are written in pieces, each with whole turns.
    """

    def __init__(self, part_chars: int):
        self.part_chars, self.texts, self.spans, self.size = part_chars, [], [], 0

    def write(self, text: str) -> None:
        self.texts.append(text)
        self.size += len(text)

    def part(self) -> tuple[str, list[dict]]:
        done = "".join(self.texts), self.spans
        self.texts, self.spans, self.size = [], [], 0
        return done


def _value(node: Any) -> Callable[[dict], Any]:
    if isinstance(node, Const):
        return lambda names, value=node.value: value
    if isinstance(node, Name):
        return lambda names, name=node.name: names.get(name)
    operands = [_value(x) for x in node.operands]
    if isinstance(node, Choice):
        first, second = operands[:2]
        if node.kind == "if":
            return lambda names, other=operands[2]: second(names) if first(names) else other(names)
        if node.kind == "and":
            return lambda names: first(names) and second(names)
        return lambda names: first(names) or second(names)
    function = OPERATIONS.get(node.function) or FILTERS[node.function]
    if len(operands) == 1:
        return lambda names, a=operands[0]: function(a(names))
    return lambda names, a=operands[0], b=operands[1]: function(a(names), b(names))


Step = Callable[[dict, Output], Iterator]


def _steps(body: tuple) -> Step:
    """One closure for a sequence of nodes; it yields a part whenever one is full."""
    steps = [_step(node) for node in body]

    def run(names: dict, out: Output) -> Iterator:
        for step in steps:
            yield from step(names, out) or ()

    return run


def _step(node: Any) -> Callable:
    if isinstance(node, Emit):
        if isinstance(node.value, Const):
            return lambda names, out, text=_text(node.value.value): out.write(text)
        return lambda names, out, value=_value(node.value): out.write(_text(value(names)))
    if isinstance(node, Assign):
        return lambda names, out, value=_value(node.value): names.__setitem__(node.name, value(names))
    if isinstance(node, Branch):
        test, body, otherwise = _value(node.test), _steps(node.body), _steps(node.otherwise)
        return lambda names, out: (body if test(names) else otherwise)(names, out)
    body = _steps(node.body)

    def generated(names: dict, out: Output) -> Iterator:
        start = out.size
        yield from body(names, out)
        out.spans.append({"start": start, "end": out.size})

    def loop(names: dict, out: Output) -> Iterator:
        messages = names["messages"]
        following, index = next(messages, None), 0
        while following is not None:
            message, following, index = following, next(messages, None), index + 1
            names |= {node.name: message, "loop": {"first": index == 1, "last": following is None, "index": index}}
            yield from body(names, out)
            if out.size >= out.part_chars:
                yield out.part()

    return generated if isinstance(node, Generated) else loop


def _loops(body: tuple, generated: bool = False) -> int:
    """The number of loops; generation blocks may hold neither loops nor one another."""
    n = 0
    for node in body:
        if generated and isinstance(node, (Loop, Generated)):
            raise TemplateError("a generation block holds a loop or another one")
        if isinstance(node, Branch):
            n += _loops(node.body, generated) + _loops(node.otherwise, generated)
        elif isinstance(node, (Loop, Generated)):
            n += isinstance(node, Loop) + _loops(node.body, generated or isinstance(node, Generated))
    return n


def compile_template(template: str, part_chars: int = 1_000_000) -> Callable[[Iterable[dict]], Iterator[tuple[str, list[dict]]]]:
    """A function from messages to the parts of their formatted text, each with its generated spans."""
    body = parse(template)
    if _loops(body) > 1:
        raise TemplateError("messages can be looped over once")
    run = _steps(fold_body(body))

    def render(messages: Iterable[dict]) -> Iterator[tuple[str, list[dict]]]:
        out = Output(part_chars)
        yield from run({"messages": iter(messages)}, out)
        yield out.part()

    return render


# --- tables ---------------------------------------------------------------------------------


_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def format_conversations(turns: DataFrame, template: str = CHATML, part_chars: int = 1_000_000) -> DataFrame:
    """Format every conversation: its text in parts, with the spans a model shall learn.

    Rows are (conv_id, part, formatted, generated); spans count code points from the start
    of their part. Nearly all conversations have one part; each further one starts with a
    whole turn, so memory is bounded by ``part_chars`` and the longest text. The parts of a
    conversation follow one another. Null roles and texts count as empty, rows of the same
    turn are ordered by role and a digest of their text, repeated rows are formatted each
    time, and other columns are ignored. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, part_chars)
        formatted = (
            (conv_id, number, text, spans)
            for conv_id, rows in conversation_turns.streamed(batches)
            for number, (text, spans) in enumerate(render({"role": role or "", "text": text or ""} for _, role, text in rows))
        )
        return conversation_turns.batched(formatted, _PARTS)

    compile_template(template)
    rows = conversation_turns.in_order(turns.select("conv_id", "turn", "role", "text")).select("conv_id", "role", "text")
    return rows.mapInArrow(run, "conv_id long, part long, formatted string, generated array<struct<start: long, end: long>>")


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _read_back(conv_id: Any, parts: Iterable[tuple]) -> tuple:
    n_turns = loss_chars = formatted_chars = 0
    turns, loss = hashlib.sha256(), hashlib.sha256()
    for _, formatted, spans in parts:
        formatted_chars += len(formatted)
        at = 0
        for found in _CHATML_TURN.finditer(formatted):
            if found.start() != at:
                break
            n_turns, at = n_turns + 1, found.end()
            turns.update(f"{many_lines(unescape(found[1]))}\n{unescape(found[2])}\n".encode())
        if at != len(formatted):
            raise ValueError(f"conversation {conv_id} is not in the format of CHATML")
        for span in spans:
            learned = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(learned)
            loss.update(learned.encode())
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Read conversations in the format of ``CHATML`` back from their text, and digest them.

    Per conversation: its turns and the SHA-256 of role, line end, text and line end of
    each; the characters and SHA-256 of all text under the loss mask, unescaped; and the
    length of the formatted text. The parts of a conversation must follow one another, as
    ``format_conversations`` returns them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return conversation_turns.batched((_read_back(*run) for run in conversation_turns.streamed(batches)), _DIGESTS)

    return formatted.select("conv_id", "formatted", "generated").mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
