"""Reply trees as training conversations.

Every message names the message that it answers. Self-joins that double their reach
each round find each message's root and the mean score of the branch above it, the
best branches of a tree are picked by score, and the messages on them are gathered and
formatted as one conversation each. A branch of ``n`` messages takes about
``2 log2(n)`` joins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickpress.llm.frames import map_slices, own_columns
from tickpress.session import cut_lineage

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
# Only the replies of this role are learned.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Text in which no control string can stand: ``<|`` gets a backslash, one more if it has some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_chat(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """One text of (role, text) turns, and the code point spans of it that are to be learned.

    A null role or text counts as empty. Line breaks and backslashes in roles are escaped.
    """
    parts, spans, length = [], [], 0
    for role, text in turns:
        name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{START}{name}\n", escape(text or "")
        if role == LEARNED_ROLE:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        length += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_chat(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(body))
            for role, body in TURN.findall(text)]


def _reach(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Doubles each message's view up its branch until it meets the root.

    Returns, for k = 0, 1, ..., each message that has an ancestor 2**k steps ``up``, and
    for every message its ``root`` and the ``total`` score and number ``n`` of the messages
    from there down to it. Messages that have met their root take no part in later rounds.
    """
    known = messages.select(F.col("id").alias("up"))
    state = cut_lineage(
        messages.join(known, F.col("parent") == F.col("up"), "left")  # an unknown parent makes a root
        .select("id", "up", F.col("id").alias("root"), F.col("score").alias("total"), F.lit(1).cast("long").alias("n")))
    levels, done, count = [], state.where("up is null"), state.count()
    climbing = state.where("up is not null")
    while 2 ** len(levels) <= count and not climbing.isEmpty():  # beyond it, only circles are left
        levels.append(climbing)
        above = climbing.unionByName(done).select(F.col("id").alias("up"), F.struct("up", "root", "total", "n").alias("above"))
        state = cut_lineage(climbing.join(above, "up").select(
            "id", F.col("above.up").alias("up"), F.col("above.root").alias("root"),
            (F.col("total") + F.col("above.total")).alias("total"), (F.col("n") + F.col("above.n")).alias("n")))
        done, climbing = done.unionByName(state.where("up is null")), state.where("up is not null")
    return levels, done


def choose_branches(reached: DataFrame, messages: DataFrame, keep: int) -> DataFrame:
    """``leaf`` and ``root`` of the ``keep`` branches of each tree with the highest mean score."""
    leaves = reached.join(messages.select(F.col("parent").alias("id")).distinct(), "id", "left_anti")
    best = Window.partitionBy("root").orderBy(F.desc(F.col("total") / F.col("n")), F.desc("n"), "id")
    return leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep).select(
        F.col("id").alias("leaf"), "root", "rank")


def format_replies(messages: DataFrame, message_id: str = "message_id", parent_id: str = "parent_id",
                   score: str = "score", role: str = "role", text: str = "text", keep: int = 1) -> DataFrame:
    """One row per chosen branch: ``root``, ``rank``, ``text`` and ``learned`` (start, end spans).

    Of each reply tree the ``keep`` branches from root to leaf with the highest mean
    score are formatted; of equal ones the longer, then the smaller leaf id. A null
    score counts as 0. A message whose parent is null or missing is a root. Messages that
    answer each other in a circle belong to no tree and are left out, as are null ids.
    Ids should be unique: repeated ones multiply the branches that pass them. One
    conversation is one row, so its length is bounded by memory.
    """
    rows = cut_lineage(own_columns(messages, id=message_id, parent=parent_id, score=score, role=role, text=text)
                       .withColumn("score", F.coalesce(F.col("score").cast("double"), F.lit(0.0)))
                       .where("id is not null"))
    levels, reached = _reach(rows)
    chosen = cut_lineage(choose_branches(reached, rows, keep))
    path = chosen.select("leaf", F.col("leaf").alias("id"), F.lit(0).cast("long").alias("steps"))
    for k, level in reversed(list(enumerate(levels))):  # from the longest steps to single ones: each message once
        higher = path.join(level.select("id", "up"), "id").select(
            "leaf", F.col("up").alias("id"), (F.col("steps") + 2 ** k).alias("steps"))
        path = cut_lineage(path.unionByName(higher))
    turns = path.join(rows, "id").groupBy("leaf").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("place"), "role", "text"))).alias("turns"))

    def build(batch: pd.DataFrame) -> pd.DataFrame:
        made = [format_chat((t["role"], t["text"]) for t in turns) for turns in batch["turns"]]
        return pd.DataFrame({"root": batch["root"], "rank": batch["rank"], "text": [text for text, _ in made],
                             "learned": [[{"start": a, "end": b} for a, b in spans] for _, spans in made]})

    return map_slices(
        turns.join(chosen, "leaf").select(F.col("root").cast("string"), "rank", "turns"), build,
        root=pa.string(), rank=pa.int32(), text=pa.string(),
        learned=pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each answering the one before.

    Rows with equal turns stay apart, ordered by role and text; rows without a turn come last.
    """
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(place).alias("place"))
    return placed.select(
        F.concat_ws(":", "conv_id", "place").alias("message_id"),
        F.when(F.col("place") > 1, F.concat_ws(":", "conv_id", F.col("place") - 1)).alias("parent_id"),
        F.lit(0.0).alias("score"), "role", "text")
