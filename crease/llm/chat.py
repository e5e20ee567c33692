"""Conversations as training texts: chat templates, loss masks, and reading a text back."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.templates import Template

#: What stands before a turn's role, before its text and after it.  Texts can't forge them: see :func:`escaping`.
TURN, TEXT, END = "<turn>", "<text>", "</turn>"
CHAT_TEMPLATE = (
    "{% for message in messages %}"
    f"{TURN}{{{{ message.role | escape }}}}{TEXT}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    f"{END}\n"
    "{% endfor %}"
    f"{{% if add_generation_prompt %}}{TURN}assistant{TEXT}{{% endif %}}")
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", re.DOTALL)
FORMATTED = "formatted string, loss array<struct<start: int, end: int>>"
READ = "turns array<struct<role: string, text: string>>, loss string"


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE,
                         controls: tuple[str, ...] = (TURN, TEXT, END), add_generation_prompt: bool = False,
                         conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One text per conversation, and which parts of it a model learns to write.

    The template (see :mod:`crease.llm.templates`) gets ``messages``, a list with ``role`` and ``text``, and
    ``add_generation_prompt``.  Its filter ``escape`` breaks the ``controls`` up where a text holds them.

    Returns ``conv_id``, ``formatted`` and ``loss``, an array of ``start`` and ``end`` (characters, exclusive).
    Turns are ordered by number, a missing one first; rows with the same number by role, then text.  A NULL
    role or text is empty, rows without a conversation id are one conversation, and repeated rows are repeated turns.
    """
    render = _renderer(template, controls, add_generation_prompt)
    turns = conversations.select(
        conversations[conv_col].alias("conv_id"),
        F.struct(conversations[turn_col].alias("turn"), F.coalesce(conversations[role_col], F.lit("")).alias("role"),
                 F.coalesce(conversations[text_col], F.lit("")).alias("text")).alias("message"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
            .select("conv_id", F.arrow_udf(render, FORMATTED)("messages").alias("page")).select("conv_id", "page.*"))


def read_conversation(formatted: Column, loss: Column) -> Column:
    """Undo the standard template: a struct of ``turns`` and of ``loss``, all that the mask covers, as first written."""
    def read(texts: pa.Array, masks: pa.Array) -> pa.Array:
        turns, learned = [], []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
            turns.append([{"role": unescaped(role), "text": unescaped(said)} for role, said in _TURNS.findall(text or "")])
            learned.append("".join(unescaped(text[span["start"]:span["end"]]) for span in mask or []))
        message = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.StructArray.from_arrays([pa.array(turns, pa.list_(message)), pa.array(learned, pa.string())], ["turns", "loss"])
    return F.arrow_udf(read, READ)(formatted, loss)


def escaping(controls: tuple[str, ...]) -> Callable[[str], str]:
    """A function that puts a backslash before every backslash and after the first character of every control string.

    No control string is left whole, and :func:`unescaped` gives the text back.  Controls have at least two
    characters and no backslash.
    """
    if any(len(c) < 2 or "\\" in c for c in controls):
        raise ValueError("control strings have at least two characters and no backslash")
    places = re.compile("|".join([r"(?=\\)", *[f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in controls]]))
    return lambda text: places.sub(r"\\", text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@lru_cache(maxsize=8)
def _compiled(template: str, controls: tuple[str, ...]) -> Template:
    return Template(template, ("messages", "add_generation_prompt"), {"escape": escaping(controls)})


def _renderer(template: str, controls: tuple[str, ...], prompt: bool) -> Callable[[pa.Array], pa.Array]:
    _compiled(template, controls)  # a faulty template fails before any task starts

    def render(conversations: pa.Array) -> pa.Array:
        page = _compiled(template, controls).render  # closures don't travel, so each worker compiles once
        made = [page(messages=messages, add_generation_prompt=prompt) for messages in conversations.to_pylist()]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays(
            [pa.array([text for text, _ in made], pa.string()),
             pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in made], pa.list_(span))],
            ["formatted", "loss"])
    return render
