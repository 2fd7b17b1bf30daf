"""Format conversations into training windows of a token budget.

A window holds whole turns. Running sums of turn tokens tell when the next turn no longer
fits; then a new window begins with the system turn and the latest turns before, up to a
limit, as history. History gives way to the new turn, oldest first. The loss mask covers every assistant text in one window only: where it
is repeated as history it is masked. Conversations are read as a sorted stream, so a task
holds one window at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from bidlake.llm.chat_template import format_turn, parse_turns, unescape
from bidlake.llm.storage import written

VOCABULARY = "byte_bpe_50k.json"
BUDGET, HISTORY = 2048, 512
TARGET_ROLE = "assistant"


@dataclass
class _Turn:
    role: str
    text: str
    tokens: int


@dataclass
class _Conversation:
    """Turns since the open window began. before and total are running sums of their tokens."""

    budget: int
    history_limit: int
    system: list[_Turn] = field(default_factory=list)
    history: list[_Turn] = field(default_factory=list)
    fresh: list[_Turn] = field(default_factory=list)
    before: int = 0
    total: int = 0
    windows: int = 0

    def add(self, turn: _Turn) -> dict | None:
        """Take the next turn; returns a window if that closes one."""
        closed = None
        room = self.budget - sum(t.tokens for t in [*self.system * (self.windows > 0), *self.history])
        if self.fresh and self.total + turn.tokens - self.before > room:
            closed = self.close()
        if not self.windows and not self.fresh and turn.role == "system":
            self.system = [turn]
        if not self.fresh:
            used = turn.tokens + sum(t.tokens for t in [*self.system * (self.windows > 0), *self.history])
            while self.history and used > self.budget:
                used -= self.history.pop(0).tokens
        self.fresh.append(turn)
        self.total += turn.tokens
        return closed

    def close(self) -> dict:
        repeated = [*self.system * (self.windows > 0), *self.history]
        pieces, starts, ends, length = [], [], [], 0
        for i, turn in enumerate([*repeated, *self.fresh]):
            text, at = format_turn(turn.role, turn.text)
            if i >= len(repeated) and turn.role == TARGET_ROLE:
                starts.append(length + at)
                ends.append(length + text.rindex("<|im_end|>"))
            pieces.append(text)
            length += len(text)
        window = {"window": self.windows, "text": "".join(pieces), "n_repeated": len(repeated), "loss_starts": starts,
                  "loss_ends": ends, "n_tokens": sum(t.tokens for t in [*repeated, *self.fresh])}
        latest, used = [], 0
        for turn in reversed([*self.history, *self.fresh]):
            used += turn.tokens
            if used > self.history_limit or turn in self.system:
                break
            latest.append(turn)
        self.history, self.fresh, self.before, self.windows = latest[::-1], [], self.total, self.windows + 1
        return window


def _format(tokenizer: str, budget: int, history: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Tokenizer.from_file(tokenizer)
        model.encode_special_tokens = True
        now, conversation, schema = None, None, None
        for batch in batches:
            schema = pa.schema([pa.field("conv_id", batch.schema.field(0).type), ("window", pa.int64()), ("text", pa.string()),
                                ("n_repeated", pa.int64()), ("loss_starts", pa.list_(pa.int64())),
                                ("loss_ends", pa.list_(pa.int64())), ("n_tokens", pa.int64())])
            rows = batch.to_pylist()
            texts = [format_turn(r["role"] or "", r["text"] or "")[0] for r in rows]
            out = []
            for row, encoded in zip(rows, model.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                if conversation is None or row["conv_id"] != now:
                    if conversation:
                        out.append(conversation.close() | {"conv_id": now})
                    now, conversation = row["conv_id"], _Conversation(budget, history)
                if closed := conversation.add(_Turn(row["role"] or "", row["text"] or "", len(encoded.ids))):
                    out.append(closed | {"conv_id": now})
            yield pa.RecordBatch.from_pylist(out, schema)
        if conversation:
            yield pa.RecordBatch.from_pylist([conversation.close() | {"conv_id": now}], schema)
    return run


def chat_windows(conversations: DataFrame, tokenizer: str | None = None, budget: int = BUDGET, history: int = HISTORY
                 ) -> DataFrame:
    """Windows of every conversation (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id, window, text, n_repeated (turns at its start that earlier windows hold),
    loss_starts and loss_ends (character spans to learn from) and n_tokens. Turns of equal number
    come by role and text, repeated rows are turns each, and null roles and texts are empty. Nothing
    is cut: a turn that does not fit beside the system turn gets a window of its own, the only kind
    that exceeds the budget. Rows without conv_id are one conversation.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(_format(tokenizer, budget, history),
                        f"conv_id {id_type}, window long, text string, n_repeated long, loss_starts array<long>, "
                        "loss_ends array<long>, n_tokens long"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read windows back, in order, into one row per conversation."""
    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    for conv_id, windows in groupby(rows(), key=lambda r: r["conv_id"]):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted = count = 0
        for row in windows:
            fresh = parse_turns(row["text"])[row["n_repeated"]:]
            for role, text in fresh:
                turns.update(f"{role}\n{text}\n".encode())
            for start, end in zip(row["loss_starts"], row["loss_ends"], strict=True):
                target = unescape(row["text"][start:end])
                loss.update(target.encode())
                loss_chars += len(target)
            n_turns, formatted, count = n_turns + len(fresh), formatted + len(row["text"]), count + 1
        yield pa.RecordBatch.from_pylist([{
            "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
            "loss_sha256": loss.hexdigest(), "formatted_chars": formatted, "n_windows": count}])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the windows back and sum up what they hold, a row for each conversation."""
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    windows = written(chat_windows(conversations), "windows")
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        _digest, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, n_windows long")
