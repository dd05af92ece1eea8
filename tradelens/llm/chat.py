"""Rendering conversations in a chat template that reads back exactly.

A user turn is ``[INST] text [/INST]``, an assistant turn ``<s> text </s>``,
and any other role ``[ROLE] role [TEXT] text [/ROLE]``. Texts may hold those
marks themselves. So a rendered conversation is parsed again, the turns found
are compared with the source, and turns that differ are escaped: a backslash
goes behind the first character of each mark, and one more where backslashes
already stand. The parser takes one backslash away again. This repeats until
the parsed turns are the source's.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPENING = {"user": "[INST] ", "assistant": "<s> "}
CLOSING = {"user": " [/INST]", "assistant": " </s>"}
OTHER_OPENING, OTHER_TEXT, OTHER_CLOSING = "[ROLE] ", " [TEXT] ", " [/ROLE]"

_PLAIN = re.compile(r"([\[<])(\\*)(?=/?(?:INST\]|ROLE\]|TEXT\]|s>))")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(?=/?(?:INST\]|ROLE\]|TEXT\]|s>))")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The turns in the template as they are, and where each assistant text lies."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        known = role in OPENING
        before = OPENING[role] if known else f"{OTHER_OPENING}{role}{OTHER_TEXT}"
        after = CLOSING[role] if known else OTHER_CLOSING
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(text)))
        parts += [before, text, after]
        at += len(before) + len(text) + len(after)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns of a rendered conversation; reading stops where no turn begins or ends."""
    turns, at = [], 0
    while at < len(formatted):
        role = next((r for r, mark in OPENING.items() if formatted.startswith(mark, at)), None)
        if role:
            begin, mark = at + len(OPENING[role]), CLOSING[role]
        elif formatted.startswith(OTHER_OPENING, at):
            end = formatted.find(OTHER_TEXT, at + len(OTHER_OPENING))
            if end < 0:
                break
            role = unescape(formatted[at + len(OTHER_OPENING) : end])
            begin, mark = end + len(OTHER_TEXT), OTHER_CLOSING
        else:
            break
        end = formatted.find(mark, begin)
        if end < 0:
            break
        turns.append((role, unescape(formatted[begin:end])))
        at = end + len(mark)
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render turns so that :func:`parse` returns them, escaping only what has to be."""
    written = list(turns)
    while True:
        formatted, spans = render(written)
        found = parse(formatted)
        wrong = [i for i, turn in enumerate(turns) if i >= len(found) or found[i] != turn]
        if not wrong and len(found) == len(turns):
            return formatted, spans
        # A turn that swallows the next one shifts all later turns, so the first is mended first.
        i = next((i for i in wrong if written[i] == turns[i] and _marked(turns[i])), None)
        if i is None:
            i = next(i for i, turn in enumerate(turns) if written[i] == turn and _marked(turn))
        role, text = turns[i]
        written[i] = (role if role in OPENING else escape(role), escape(text))


def _marked(turn: Turn) -> bool:
    return bool(_PLAIN.search(turn[1]) or turn[0] not in OPENING and _PLAIN.search(turn[0]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One rendered text for each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, ties by role and text; a null role or text
    counts as empty and a null turn comes last. Rows without a conv_id form one
    conversation. ``loss`` holds the start and end of each assistant text in
    ``formatted``. A conversation is one text, so its rows meet in one task.
    """

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [
                format_turns([(row["role"], row["text"]) for row in sorted(
                    rows, key=lambda r: (r["turn"] is None, r["turn"] or 0, r["role"], r["text"])
                )])
                for rows in batch["turns"]
            ]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "formatted": [text for text, _ in done],
                "loss": [[{"start": a, "end": b} for a, b in spans] for _, spans in done],
            })

    kind = turns.schema["conv_id"].dataType.simpleString()
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return turns.groupBy("conv_id").agg(F.collect_list(turn).alias("turns")).mapInPandas(
        rendered, f"conv_id {kind}, formatted string, loss array<struct<start: int, end: int>>"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what rendered conversations hold, read from the texts and their loss spans.

    Columns: conv_id, n_turns, turns_sha256 (role and text, each with a line
    break after it, turn by turn), loss_chars and loss_sha256 (all text under
    the loss spans, unescaped) and formatted_chars.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, text, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"], strict=True):
                turns = parse(text)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                learned = "".join(unescape(text[span["start"] : span["end"]]) for span in loss)
                out.append((conv_id, len(turns), _sha256(told), len(learned), _sha256(learned), len(text)))
            yield pd.DataFrame(out, columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
