"""Format conversations as training text with a loss mask, and audit the output by parsing it back."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import PIECE_SIZE, map_batches, split_batches
from fleetledger.llm.chat_template import parse, render, unescape
from fleetledger.llm.columns import text_or_empty
from fleetledger.operators.skew import SizedJoinTable

TRAINED_ROLE = "assistant"
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
# Intermediate schema: each row is either a completed audit or an unaudited part of a multi-part conversation.
_AUDIT_OR_PART_SCHEMA = pa.unify_schemas([AUDIT_SCHEMA, FORMATTED_SCHEMA])
# Fixed size added per row or turn, so that empty ones still count toward the batch or part size limit.
_OVERHEAD_CHARS = 64


def format_conversations(
    turns_df: DataFrame, turns_per_section: int = 256, part_chars: int = 1 << 20
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` using the template in `chat_template`.

    Returns FORMATTED_SCHEMA rows. `loss_spans` holds the end-exclusive code point ranges of the assistant's texts.
    A typical conversation produces one row with `whole` set. A longer one is split into rows that concatenate in
    (`section`, `part`) order, nulls last. Each section covers `turns_per_section` turn numbers and can run on any
    task. A part ends with the turn that brings it to about `part_chars`. A single turn is never split or truncated.

    Null roles and texts are treated as empty, rows with a null id form one conversation, and null turn numbers
    sort last. Rows with the same turn number, including duplicates, are all retained and ordered by role and text.
    Other columns are ignored. Empty input gives empty output.
    """

    def format_parts(batches):
        for (conv_id, section), rows in groupby(
            _rows(batches), itemgetter("conv_id", "section")
        ):
            for part, (chunk, next_chunk) in enumerate(
                pairwise(chain(_chunk_rows(rows, part_chars), [None]))
            ):
                text, parsed = render([(row["role"], row["text"]) for row in chunk])
                spans = [
                    {"start": turn.start, "end": turn.end}
                    for turn in parsed
                    if turn.role == TRAINED_ROLE
                ]
                is_whole = not (part or next_chunk or chunk[0]["divided"])
                yield dict(
                    zip(
                        FORMATTED_SCHEMA.names,
                        (conv_id, section, part, is_whole, text, spans),
                    )
                )

    section_col = F.expr(f"CAST(turn AS bigint) div {turns_per_section:d}").alias(
        "section"
    )
    text_cols = (
        F.make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    sectioned_df = turns_df.select(
        F.col("conv_id").cast("long"), section_col, "turn", *text_cols
    )
    partitioned_df = _flag_multi_section(sectioned_df).repartition("conv_id", "section")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "section", "turn", "role", "text"
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_record_batches(format_parts(batches), FORMATTED_SCHEMA),
        FORMATTED_SCHEMA,
    )


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Parse FORMATTED_SCHEMA rows into one AUDIT_SCHEMA row per conversation, for reconciliation with the source.

    `turns_sha256` hashes role, LF, text, LF for each parsed turn. `loss_chars` and `loss_sha256` cover the unescaped
    text in the loss spans. `whole` conversations are audited before the shuffle. A digest must be computed
    sequentially, so the rows of a multi-part conversation are shuffled to one task, which streams them a few at a time.
    """

    def audit_single_part(batches):
        return _to_record_batches(
            (
                _audit_conversation([row]) if row["whole"] else row
                for row in _rows(batches)
            ),
            _AUDIT_OR_PART_SCHEMA,
        )

    def audit_multi_part(batches):
        for _, rows in groupby(_rows(batches), itemgetter("conv_id")):
            first_row = next(rows)
            yield (
                first_row
                if first_row["text"] is None
                else _audit_conversation(chain([first_row], rows))
            )

    partitioned_df = map_batches(
        formatted_df, audit_single_part, _AUDIT_OR_PART_SCHEMA
    ).repartition("conv_id")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_record_batches(audit_multi_part(batches), AUDIT_SCHEMA),
        AUDIT_SCHEMA,
    )


def _flag_multi_section(turns_df: DataFrame) -> DataFrame:
    """Add `divided`: true for multi-section conversations, otherwise null. Detecting them does not read the text."""
    keyed_df = turns_df.withColumn("conversation", F.xxhash64("conv_id"))
    is_multi_section = (F.min(F.struct("section")) != F.max(F.struct("section"))).alias(
        "divided"
    )
    multi_section_table = SizedJoinTable(
        keyed_df.groupBy("conversation").agg(is_multi_section).filter("divided")
    )
    return multi_section_table.join(keyed_df, ["conversation"], "left").drop(
        "conversation"
    )


def _audit_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in parts:
        parsed = parse(row["text"])
        loss_text = "".join(
            unescape(row["text"][span["start"] : span["end"]])
            for span in row["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(parsed)
        loss_chars += len(loss_text)
        formatted_chars += len(row["text"])
    values = (
        row["conv_id"],
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(AUDIT_SCHEMA.names, values))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in split_batches(batches, "text"):
        yield from chunk.to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in _chunk_rows(rows, PIECE_SIZE)
    )


def _chunk_rows(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row.get("text") or "") + _OVERHEAD_CHARS
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
