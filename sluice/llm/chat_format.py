"""Chat formatting: conversations merged into prefix trees for training.

Many conversations begin alike. Sorted by their turns, those that do stand next
to each other, and the sorted order visits their prefix tree depth-first. Each
shared turn is therefore written once, directly followed by what continues it. A
*pack* is such a text with one segment per tree node:

* ``start`` and ``end``: the node's place in the pack's text;
* ``position``: the position id of its first character within the conversation,
  as if the conversation stood alone;
* ``ancestors``: the intervals of the pack's text that the node may attend to
  besides itself;
* ``loss``: the intervals inside the node that are trained on (assistant texts).

Tokens are characters here. A pack stays near a size limit; when it is full the
next one repeats the turns it needs, so a first turn shared by very many
conversations is spread over many packs and tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read_table, staged

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = len(TURN + TEXT + END)
TRAINED_ROLE = "assistant"
PACK_CHARACTERS = 100_000
# Beginnings of strings that chat templates and tokenizers treat as control tokens.
CONTROL = re.compile(r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)")
PACKS = (
    "text string, segments array<struct<start:int,end:int,position:int,ancestors:array<struct<start:int,end:int>>,"
    "loss:array<struct<start:int,end:int>>>>, leaves array<struct<conv_id:long,segment:int>>"
)


def escape(text: str) -> str:
    """Break up control strings: backslashes are doubled, and one is put behind a control string's first character."""
    return CONTROL.sub(r"\1" + "\\\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", lambda m: m[1], text)


def pack_conversations(rows: Iterator[tuple[int, list[tuple[str, str]]]], most: int = PACK_CHARACTERS) -> Iterator[dict]:
    """Packs of conversations that arrive sorted by their turns."""
    pack, path, size = None, [], 0
    for conv_id, turns in rows:
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        if pack is None or size + sum(len(r) + len(t) + MARKS for r, t in turns[shared:]) > most:
            if pack:
                yield pack | {"text": "".join(pack["text"])}
            pack, path, size, shared = {"text": [], "segments": [], "leaves": []}, [], 0, 0
        del path[shared:]
        for role, text in turns[shared:]:
            head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
            above = pack["segments"][path[-1][1]] if path else None
            start, end = size, size + len(head) + len(body) + len(END)
            ancestors = []
            if above:
                ancestors = list(above["ancestors"])
                # A node that directly follows its parent extends the parent's interval.
                if ancestors and ancestors[-1]["end"] == above["start"]:
                    ancestors[-1] = {"start": ancestors[-1]["start"], "end": above["end"]}
                else:
                    ancestors.append({"start": above["start"], "end": above["end"]})
            loss = [{"start": start + len(head), "end": end - len(END)}] if role == TRAINED_ROLE else []
            position = above["position"] + above["end"] - above["start"] if above else 0
            path.append(((role, text), len(pack["segments"])))
            pack["segments"].append({"start": start, "end": end, "position": position, "ancestors": ancestors, "loss": loss})
            pack["text"].append(head + body + END)
            size = end
        pack["leaves"].append({"conv_id": conv_id, "segment": path[-1][1] if path else -1})
    if pack:
        yield pack | {"text": "".join(pack["text"])}


def format_conversations(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", most: int = PACK_CHARACTERS
) -> DataFrame:
    """Packs of all conversations, as described above.

    Turns are ordered by ``turn`` (NULL first), ties by role and text; repeated rows
    are repeated turns. NULL roles and texts are empty. Rows without a conversation
    id form one conversation without an id. A conversation's turns are put together
    in one task, as they are one training text. Other columns are ignored.
    """
    rows = conversations.select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # Fixed before sorting, since range partitioning reads its input twice.
    path = F.transform("rows", lambda r: F.xxhash64(r["role"], r["text"]))
    turns = staged(
        whole.select("conv_id", path.alias("path"), F.transform("rows", lambda r: F.struct(r["role"], r["text"])).alias("turns")),
        "conversation_turns",
    )

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def sorted_rows() -> Iterator[tuple]:
            for frame in frames:
                for number, said in zip(frame["conv_id"], frame["turns"]):
                    yield None if pd.isna(number) else int(number), [tuple(t.values()) if isinstance(t, dict) else tuple(t) for t in said]

        for found in pack_conversations(sorted_rows(), most):
            yield pd.DataFrame([found], columns=["text", "segments", "leaves"])

    # Turns are sorted by their hashes, which puts equal beginnings side by side just as well. The id
    # parts conversations that begin (or are) alike between tasks.
    dealt = turns.repartitionByRange(F.slice("path", 1, 8), "conv_id").sortWithinPartitions("path", "conv_id")
    return dealt.select("conv_id", "turns").mapInPandas(pack, PACKS)


def read_back(text: str, segments: list, segment: int) -> tuple[str, list[tuple[str, str]], list[str]]:
    """One conversation of a pack: its formatted text, its turns, and the texts under the loss mask."""
    if segment < 0:
        return "", [], []
    leaf = segments[segment]
    spans = [*((a["start"], a["end"]) for a in leaf["ancestors"]), (leaf["start"], leaf["end"])]
    whole = "".join(text[a:b] for a, b in spans)
    turns = []
    for part in whole.split(TURN)[1:]:
        role, _, said = part.removesuffix(END).partition(TEXT)
        turns.append((unescape(role), unescape(said)))
    inside = [s for s in segments if any(a <= s["start"] and s["end"] <= b for a, b in spans)]
    trained = [unescape(text[x["start"] : x["end"]]) for s in inside for x in s["loss"]]
    return whole, turns, trained


def conversation_digests(packs: DataFrame) -> DataFrame:
    """Every conversation read back from the packs, as counts and digests of its turns and trained texts."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, segments, leaves in zip(frame["text"], frame["segments"], frame["leaves"]):
                for leaf in leaves:
                    whole, turns, trained = read_back(text, segments, leaf["segment"])
                    said, loss = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(trained)
                    rows.append((leaf["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(whole)))
            out = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            yield out.astype({"conv_id": "Int64"})

    return packs.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
