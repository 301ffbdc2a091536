"""Vectorized formatting of conversations for training.

Each turn consists of five segments. NumPy computes offsets from their lengths and scatters each segment column into a
preallocated Arrow buffer that backs the output column. This avoids creating a Python string per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from buyerscope.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    slice_by_budget,
    concat_ranges,
)
from buyerscope.llm.chat_templates import BRACKETS, ChatTemplate
from buyerscope.llm.frames import with_join_hint, sanitize_text
from buyerscope.operators.ranking import with_running_total
from buyerscope.sources.scratch import pin

_FORMATTED_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_COLUMN_TYPES = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}
_TURN_OVERHEAD_BYTES = 32
_ASSEMBLY_BYTES = 1 << 20


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = BRACKETS,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one ``text`` per conversation.

    ``loss_spans`` holds end-exclusive code point offsets of the escaped text of each turn in ``trained_roles``. A
    conversation of up to ``part_bytes`` produces one row with ``whole`` set to true. Longer conversations are
    range-sorted across tasks and split at turn boundaries into rows of about that size. Concatenating their texts in
    ``part`` order gives the full conversation.

    Turns are not deduplicated. They are ordered by ``turn`` (nulls last), then by role and text. A null role or text
    is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    df = turns_df.select(
        col("conv_id").cast("long"), "turn", sanitize_text("role"), sanitize_text()
    )
    df = df.withColumn(
        "bytes",
        expr(f"{_TURN_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text)"),
    )
    sort_cols = [asc_nulls_last("turn"), "role", "text"]

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part_offsets in _rebatch_by_part(batches):
            part_sizes = np.add.reduceat(batch["bytes"].to_numpy(), part_offsets[:-1])
            for chunk in slice_by_budget(part_sizes, _ASSEMBLY_BYTES):
                bounds = part_offsets[chunk.start : chunk.stop + 1]
                yield _format_parts(
                    batch[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                    template,
                    trained_roles,
                )

    def apply_template(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", *sort_cols
        )
        formatted_df = sorted_df.select(
            "conv_id", "part", "role", "text", "bytes"
        ).mapInArrow(format_batches, _FORMATTED_SCHEMA)
        return formatted_df.withColumn("whole", lit(is_whole))

    sizes_df = df.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("bytes").alias("total")
    )
    oversized_df = pin(sizes_df.filter(col("total") > part_bytes))
    if oversized_df.isEmpty():
        return apply_template(df.selectExpr("*", "0L AS part"), True)

    join_cond = expr("conv_id <=> long_id")
    offsets_df = with_running_total(oversized_df, ["long_id"], "total")
    offsets_df = offsets_df.selectExpr("long_id", "running_total - total AS origin")
    cumulative_df = with_running_total(
        df.join(with_join_hint(offsets_df), join_cond), ["conv_id", *sort_cols], "bytes"
    )
    split_df = cumulative_df.selectExpr(
        "*", f"(running_total - bytes - origin) DIV {part_bytes} AS part"
    )
    unsplit_df = df.join(
        with_join_hint(oversized_df), join_cond, "left_anti"
    ).selectExpr("*", "0L AS part")
    return apply_template(unsplit_df, True).unionByName(apply_template(split_df, False))


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = BRACKETS
) -> DataFrame:
    """Parse formatted conversations and compute checksums to verify model inputs and training targets.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, both newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and ``formatted_chars``. Hashing is
    sequential, so all parts of a split conversation stream through one task. Unsplit conversations are not shuffled.
    """
    schema = pa.schema(
        {
            name: pa.int64() if dtype == "long" else pa.string()
            for name, dtype in _DIGEST_COLUMN_TYPES.items()
        }
    )

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _digest_conversation(conv_id, parts, template)
            for conv_id, parts in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(digests, 4_096)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    split_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in _DIGEST_COLUMN_TYPES.items())
    return (
        formatted_df.filter("whole")
        .mapInArrow(digest_batches, ddl)
        .union(split_df.mapInArrow(digest_batches, ddl))
    )


def _rebatch_by_part(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted turns so that no part spans two batches. Yield each batch with its part offsets."""
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        keys = (
            batch["conv_id"].is_null(),
            batch["conv_id"].fill_null(0),
            batch["part"],
        )
        key_changed = np.any(
            [
                pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
                for key in keys
            ],
            axis=0,
        )
        part_offsets = np.flatnonzero(np.concatenate(([True], key_changed)))
        if len(part_offsets) > 1:
            yield batch[: part_offsets[-1]], part_offsets
        pending = [batch[part_offsets[-1] :]]
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])


def _format_parts(
    turns: pa.RecordBatch,
    part_offsets: np.ndarray,
    template: ChatTemplate,
    trained_roles: Sequence[str],
) -> pa.RecordBatch:
    markers = (template.turn_start, template.role_end, template.turn_end)
    start, role_end, end = (pa.repeat(marker, turns.num_rows) for marker in markers)
    segments = [
        start,
        template.escape(turns["role"], are_roles=True),
        role_end,
        template.escape(turns["text"]),
        end,
    ]
    contents = [RaggedArray.from_bytes(segment) for segment in segments]
    segments_per_turn = len(segments)

    byte_offsets = sizes_to_offsets(
        np.column_stack([content.sizes for content in contents]).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for segment_index, content in enumerate(contents):
        output[
            concat_ranges(
                byte_offsets[segment_index:-1:segments_per_turn], content.sizes
            )
        ] = content.values
    text_offsets = pa.py_buffer(byte_offsets[part_offsets * segments_per_turn])
    texts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, text_offsets, buffer
    ).cast(pa.string())

    char_offsets = sizes_to_offsets(
        np.column_stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments]
        ).ravel()
    )
    loss_turns = np.flatnonzero(
        pc.is_in(turns["role"], pa.array(trained_roles, pa.string())).to_numpy(
            zero_copy_only=False
        )
    )
    loss_turns_by_part = RaggedArray(
        loss_turns, np.searchsorted(loss_turns, part_offsets)
    )
    part_starts = char_offsets[
        part_offsets[loss_turns_by_part.rows] * segments_per_turn
    ]
    span_bounds = [
        char_offsets[loss_turns * segments_per_turn + segment_index] - part_starts
        for segment_index in (3, 4)
    ]
    spans = loss_turns_by_part.to_lists(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    )
    keys = turns.select(["conv_id", "part"]).take(part_offsets[:-1])
    return keys.append_column("text", texts).append_column("loss_spans", spans)


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
