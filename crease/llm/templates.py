"""A small, closed template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and ``{% statement %}`` tags, and ``{# notes #}``.  Statements are
``for name in list`` with ``endfor``, ``if`` with ``elif``, ``else`` and ``endif``, and ``generation`` with
``endgeneration`` around what a model is to write.  Expressions hold texts, whole numbers, names, ``a.b``,
``a['b']``, ``+``, ``==``, ``!=``, ``and``, ``or``, ``not``, brackets and ``| filter``.  Inside a loop, ``loop`` has
``first``, ``last`` and ``index`` (from 1).

Nothing can be called and names reach only the values given to :meth:`Template.render`, so a template from
elsewhere can't touch the machine it runs on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from operator import eq, ne

_TAG = re.compile(r"\{\{(?P<value>.*?)\}\}|\{%(?P<statement>.*?)%\}|\{#.*?#\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<number>\d+)|'(?P<one>(?:[^'\\]|\\.)*)'|"(?P<two>(?:[^"\\]|\\.)*)"|"""
                    r"""(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+.|()\[\]]))""", re.DOTALL)
_ESCAPED = {"n": "\n", "t": "\t"}
FILTERS = {"trim": str.strip, "lower": str.lower, "upper": str.upper}


class TemplateError(ValueError):
    """A template that can't be compiled."""


# ---------------------------------------------------------------- syntax tree

@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of expressions without side effects."""
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Output:
    value: Constant | Name | Apply


@dataclass(frozen=True)
class Loop:
    name: str
    items: Constant | Name | Apply
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: Constant | Name | Apply
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


# ---------------------------------------------------------------- parsing

class _Expression:
    """Recursive descent over the tokens of one tag."""

    def __init__(self, source: str, names: frozenset[str], filters: Mapping[str, Callable]):
        self.source, self.names, self.filters, self.tokens, at = source, names, filters, [], 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.reverse()

    def whole(self):
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[-1][1]!r} in {self.source.strip()!r}")
        return value

    def taken(self, *words: str) -> str | None:
        """The next token if it is one of the given signs or keywords."""
        if self.tokens and self.tokens[-1][0] in ("sign", "name") and self.tokens[-1][1] in words:
            return self.tokens.pop()[1]
        return None

    def either(self):
        value = self.both()
        while self.taken("or"):
            value = Apply(lambda a, b: a or b, (value, self.both()))
        return value

    def both(self):
        value = self.negated()
        while self.taken("and"):
            value = Apply(lambda a, b: a and b, (value, self.negated()))
        return value

    def negated(self):
        return Apply(lambda a: not a, (self.negated(),)) if self.taken("not") else self.compared()

    def compared(self):
        value = self.joined()
        while sign := self.taken("==", "!="):
            value = Apply(eq if sign == "==" else ne, (value, self.joined()))
        return value

    def joined(self):
        value = self.filtered()
        while self.taken("+"):
            value = Apply(_plus, (value, self.filtered()))
        return value

    def filtered(self):
        value = self.item()
        while self.taken("|"):
            name = self.word()
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = Apply(lambda a, f=self.filters[name]: f(_text(a)), (value,))
        return value

    def item(self):
        value = self.single()
        while sign := self.taken(".", "["):
            value = Apply(_item, (value, Constant(self.word()) if sign == "." else self.either()))
            if sign == "[" and not self.taken("]"):
                raise TemplateError(f"a bracket stays open in {self.source.strip()!r}")
        return value

    def single(self):
        if self.taken("("):
            value = self.either()
            if not self.taken(")"):
                raise TemplateError(f"a bracket stays open in {self.source.strip()!r}")
            return value
        kind, token = self.tokens.pop() if self.tokens else (None, None)
        if kind == "number":
            return Constant(int(token))
        if kind in ("one", "two"):
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPED.get(m[1], m[1]), token, flags=re.DOTALL))
        if kind == "name" and token in self.names:
            return Name(token)
        raise TemplateError(f"no value {token!r} in {self.source.strip()!r}")

    def word(self) -> str:
        kind, token = self.tokens.pop() if self.tokens else (None, None)
        if kind != "name":
            raise TemplateError(f"a name is missing in {self.source.strip()!r}")
        return token


class _Parser:
    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters, self.parts, at = filters, [], 0
        for tag in _TAG.finditer(source):
            self.parts += [("text", source[at:tag.start()])]
            if tag.lastgroup:
                self.parts += [(tag.lastgroup, tag[tag.lastgroup])]
            at = tag.end()
        self.parts += [("text", source[at:])]
        self.parts.reverse()

    def body(self, names: frozenset[str], *ends: str) -> tuple[tuple, str, str]:
        """Nodes up to one of the statements in ``ends``, that statement and what follows it."""
        nodes: list = []
        while self.parts:
            kind, source = self.parts.pop()
            if kind == "text":
                nodes.append(Output(Constant(source)))
            elif kind == "value":
                nodes.append(Output(self.expression(source, names)))
            else:
                word, _, rest = source.strip().partition(" ")
                if word in ends:
                    return tuple(nodes), word, rest
                nodes.append(self.statement(word, rest, names))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(nodes), "", ""

    def statement(self, word: str, rest: str, names: frozenset[str]):
        if word == "if":
            return self.choice(rest, names)
        if word == "generation":
            return Generation(self.body(names, "endgeneration")[0])
        if word == "for":
            name, _, items = rest.partition(" in ")
            if not name.strip().isidentifier():
                raise TemplateError(f"can't read 'for {rest}'")
            body = self.body(names | {name.strip(), "loop"}, "endfor")[0]
            return Loop(name.strip(), self.expression(items, names), body)
        raise TemplateError(f"no statement {word!r}")

    def choice(self, test: str, names: frozenset[str]) -> Choice:
        then, end, rest = self.body(names, "elif", "else", "endif")
        otherwise: tuple = ()
        if end == "elif":
            otherwise = (self.choice(rest, names),)
        elif end == "else":
            otherwise = self.body(names, "endif")[0]
        return Choice(self.expression(test, names), then, otherwise)

    def expression(self, source: str, names: frozenset[str]):
        return _Expression(source, names, self.filters).whole()


# ---------------------------------------------------------------- constant folding

def _folded(node):
    """The expression with everything computed that needs no values."""
    if not isinstance(node, Apply):
        return node
    arguments = tuple(map(_folded, node.arguments))
    if all(isinstance(a, Constant) for a in arguments):
        return Constant(node.function(*[a.value for a in arguments]))
    return Apply(node.function, arguments)


def fold_constants(nodes: tuple) -> tuple:
    """The nodes with constants computed, neighbouring texts joined and branches that never run left out."""
    kept: list = []
    for node in nodes:
        if isinstance(node, Output):
            made: tuple = (Output(_folded(node.value)),)
        elif isinstance(node, Loop):
            made = (Loop(node.name, _folded(node.items), fold_constants(node.body)),)
        elif isinstance(node, Generation):
            made = (Generation(fold_constants(node.body)),)
        else:
            test, then, otherwise = _folded(node.test), fold_constants(node.then), fold_constants(node.otherwise)
            made = (then if test.value else otherwise) if isinstance(test, Constant) else (Choice(test, then, otherwise),)
        for one in made:
            if kept and _is_text(one) and _is_text(kept[-1]):
                one = Output(Constant(_text(kept.pop().value.value) + _text(one.value.value)))
            if not (_is_text(one) and _text(one.value.value) == ""):
                kept.append(one)
    return tuple(kept)


def _is_text(node) -> bool:
    return isinstance(node, Output) and isinstance(node.value, Constant)


# ---------------------------------------------------------------- closures

@dataclass
class _Page:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value_of(node) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope[node.name]
    arguments = [_value_of(a) for a in node.arguments]
    return lambda scope: node.function(*[a(scope) for a in arguments])


def _writer_of(nodes: tuple) -> Callable[[dict, _Page], None]:
    writers = [_one_writer(node) for node in nodes]

    def write(scope: dict, page: _Page) -> None:
        for writer in writers:
            writer(scope, page)
    return write


def _one_writer(node) -> Callable[[dict, _Page], None]:
    if _is_text(node):
        text = _text(node.value.value)
        return lambda scope, page: page.add(text)
    if isinstance(node, Output):
        value = _value_of(node.value)
        return lambda scope, page: page.add(_text(value(scope)))
    if isinstance(node, Choice):
        test, then, otherwise = _value_of(node.test), _writer_of(node.then), _writer_of(node.otherwise)
        return lambda scope, page: (then if test(scope) else otherwise)(scope, page)
    body = _writer_of(node.body)
    if isinstance(node, Generation):
        def mark(scope: dict, page: _Page) -> None:
            start = page.length
            body(scope, page)
            page.generated.append((start, page.length))
        return mark
    items = _value_of(node.items)

    def repeat(scope: dict, page: _Page) -> None:
        some = items(scope)
        some = some if isinstance(some, list) else []
        for i, item in enumerate(some):
            loop = {"first": i == 0, "last": i == len(some) - 1, "index": i + 1}
            body({**scope, node.name: item, "loop": loop}, page)
    return repeat


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _plus(a: object, b: object) -> object:
    return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)


def _item(of: object, key: object) -> object:
    """An entry of a mapping or a list, or None; nothing else has entries."""
    if isinstance(of, dict):
        return of.get(key)
    return of[key] if isinstance(of, list) and isinstance(key, int) and key < len(of) else None


class Template:
    """A compiled template that uses the given names; ``filters`` adds to :data:`FILTERS`."""

    def __init__(self, source: str, names: tuple[str, ...], filters: Mapping[str, Callable[[str], str]] | None = None):
        nodes, _, _ = _Parser(source, {**FILTERS, **(filters or {})}).body(frozenset(names))
        self.nodes = fold_constants(nodes)
        self._write = _writer_of(self.nodes)

    def render(self, **values: object) -> tuple[str, list[tuple[int, int]]]:
        """The text, and where in it a model's own words start and end (characters, end exclusive)."""
        page = _Page()
        self._write(values, page)
        return "".join(page.parts), page.generated
