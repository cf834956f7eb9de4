"""Chat formatting: records of many layouts become canonical turns, then one marked-up training text.

A record is JSON. The paths of its fields, however nested, are hashed to a schema fingerprint, and the
fingerprint selects a declarative mapping that tells where roles and texts stand. New layouts are added as
mappings; no code looks at particular field names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per layout: each turn source is (role, path of the text) for one turn, or (path of the role, path of the
# text) within a list of messages. Optional paths may be missing from a record.
MAPPINGS = [
    {"turns": [("messages[].role", "messages[].content")], "optional": ["messages[].role", "messages[].content"]},
    {"turns": [("conversations[].from", "conversations[].value")], "optional": []},
    {"turns": [("user", "prompt"), ("assistant", "completion")], "optional": []},
    {"turns": [("user", "prompt"), ("assistant", "response")], "optional": []},
    {"turns": [("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")], "optional": ["system", "input"]},
    {"turns": [("user", "question"), ("assistant", "answer")], "optional": []},
]
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# A turn is START role newline text END. ESCAPE goes before any mark or escape that a text itself holds.
START, END, ESCAPE = "<|turn|>", "<|end|>", "\\"
MARKS = re.compile(r"\\|<\|(?:turn|end)\|>|</?s>|\[/?INST\]")
TURN = re.compile(r"<\|turn\|>((?:\\.|[^\\\n])*?)\n((?:\\.|[^\\])*?)<\|end\|>", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
SCHEMA = (
    "conv_id long, layout string, turns array<struct<role: string, text: string>>, formatted string, "
    "loss array<struct<start: bigint, end: bigint>>"
)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all plain values; list elements share one path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union({f"{path}[]"} if not value else (), *(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    """The schema fingerprint of a set of field paths."""
    return xxhash.xxh3_64_hexdigest("\n".join(sorted(paths)))


def known_layouts(mappings: list[dict] = MAPPINGS) -> dict[str, dict]:
    """The mapping of each fingerprint, with every choice of optional fields left out."""
    out = {}
    for mapping in mappings:
        own = {p for turn in mapping["turns"] for p in turn if "[]" in p} | {p for _, p in mapping["turns"]}
        for n in range(len(mapping["optional"]) + 1):
            for missing in combinations(mapping["optional"], n):
                out[fingerprint(own - set(missing) or {own.copy().pop().split("[]")[0] + "[]"})] = mapping
    return out


def canonical_turns(record: dict, mapping: dict) -> list[tuple[str, str]]:
    """(role, text) of each turn, as the mapping says; missing roles and texts are empty."""
    turns = []
    for role, text in mapping["turns"]:
        if "[]." in text:
            messages, field = text.split("[].")
            found = [(m.get(role.split("[].")[1]) or "", m.get(field) or "") for m in record[messages]]
        else:
            found = [(role, record[text] or "")] if text in record else []
        turns += [(ROLES.get(r, r), t) for r, t in found]
    return turns


def _escape(text: str) -> str:
    """Puts an escape inside each control string, so that none stands in the result."""
    return MARKS.sub(lambda m: "".join(ESCAPE + c for c in m[0]), text)


def _unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text and the spans in it that a model learns from: the assistant's texts."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape(role).replace(chr(10), ESCAPE + chr(10))}\n", _escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked-up text."""
    return [(_unescape(m[1]), _unescape(m[2])) for m in TURN.finditer(formatted)]


def read_loss(formatted: str, loss: list[tuple[int, int]]) -> str:
    """What a model learns to say: the text under the loss mask, without escapes."""
    return "".join(_unescape(formatted[a:b]) for a, b in loss)


def format_chats(records: DataFrame, mappings: list[dict] = MAPPINGS) -> DataFrame:
    """Each record (``conv_id``, ``record`` as JSON) in canonical turns, as marked-up text with its loss mask.

    ``layout`` is the record's schema fingerprint. Records of an unknown layout, and null or broken ones, keep
    their row with null ``turns``, so they can be found. Repeated rows are each formatted; other columns are
    ignored. ``loss`` spans count code points of ``formatted``.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        layouts = known_layouts(mappings)
        for rows in batches:
            out = []
            for conv_id, text in zip(rows["conv_id"], rows["record"], strict=True):
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                layout = fingerprint(field_paths(record))
                if layout not in layouts:
                    out.append((conv_id, layout, None, None, None))
                    continue
                turns = canonical_turns(record, layouts[layout])
                formatted, loss = format_turns(turns)
                turns = [{"role": r, "text": t} for r, t in turns]
                out.append((conv_id, layout, turns, formatted, [{"start": a, "end": b} for a, b in loss]))
            yield pd.DataFrame(out, columns=["conv_id", "layout", "turns", "formatted", "loss"]).astype({"conv_id": "Int64"})

    return records.select(F.col("conv_id").cast("long"), F.col("record").cast("string")).mapInPandas(convert, SCHEMA)


def turn_records(turns: DataFrame) -> DataFrame:
    """Rows by turn (``conv_id``, ``turn``, ``role``, ``text``) as one record of messages per conversation.

    Turns are ordered by ``turn``, then role and text; rows that repeat are all kept.
    """
    turn = F.struct("turn", "role", "text")
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), F.coalesce(t["text"], F.lit("")).alias("content")))
    grouped = turns.groupBy("conv_id").agg(messages.alias("messages"))
    return grouped.select("conv_id", F.to_json(F.struct("messages")).alias("record"))


def chat_report(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted chats, read back from their marked-up text and loss mask."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = rows["formatted"].fillna("")
            loss = [[(s["start"], s["end"]) for s in spans] if spans is not None else [] for spans in rows["loss"]]
            turns = [read_turns(text) for text in texts]
            yield pd.DataFrame({
                "conv_id": rows["conv_id"].astype("Int64"), "n_turns": [len(t) for t in turns],
                "turns": ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns],
                "learned": [read_loss(text, spans) for text, spans in zip(texts, loss, strict=True)],
                "formatted_chars": [len(text) for text in texts],
            })

    schema = "conv_id long, n_turns long, turns string, learned string, formatted_chars long"

    def digest(name: str) -> Column:
        return F.sha2(F.col(name), 256).alias(f"{name}_sha256")

    rows = chats.select("conv_id", "formatted", "loss").mapInPandas(read, schema)
    return rows.select(
        "conv_id", "n_turns", digest("turns"), F.length("learned").cast("long").alias("loss_chars"),
        digest("learned").alias("loss_sha256"), "formatted_chars",
    )
