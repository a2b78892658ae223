"""Render each conversation once per participant, with that participant in the assistant role.

Long conversations are split into chunks across tasks, so no task has to hold one in full. Message text is shuffled
before it is replicated per participant, and all processing runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.llm.frames import KeyedTable, fingerprint, stored

MESSAGE_OVERHEAD_BYTES = 64
PARTS_PER_TASK = 10_000
CHUNK_KEY_COLUMNS = ("conv_id", "first_turn", "slice")


@dataclass(frozen=True)
class ChatFormat:
    """Message markers (ChatML by default) and chunk size limits."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"
    turns_per_part: int = 512
    bytes_per_part: int = 4 << 20


def render_perspectives(
    conversations: DataFrame,
    config: ChatFormat = ChatFormat(),
    speaker_col: str = "role",
) -> DataFrame:
    """Return the rendered `text` and its `loss_spans` for each conversation, participant and chunk.

    The participant's messages get the assistant role, system messages keep theirs, and other speakers become named
    users. Loss spans cover only the participant's text and closing markers, as end-exclusive code point offsets.
    Chunk order is given by first_turn and slice; a typical conversation fits in one chunk.

    Within each run of `turns_per_part` turn numbers, consecutive turns are grouped, and a new chunk starts after the
    turn where the cumulative size reaches a multiple of `bytes_per_part`. Message size is its byte length plus a fixed
    overhead, capped at half a chunk so that one long message does not split a short conversation. A turn is sliced by
    message hash only if it exceeds the chunk size on its own. Messages are never truncated or dropped to fit.

    Messages are deduplicated and ordered by turn (nulls first), speaker and text. Null text is treated as empty, a null
    speaker is an unknown user who gets no perspective, and null conv_ids form a single conversation. Conversations
    without participants produce no rows. Markers within text are escaped with a space to prevent message injection.
    Only conv_id, turn, text and the speaker column are read.
    """
    messages = conversations.select(
        "conv_id",
        "turn",
        F.col(speaker_col).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    messages = _assign_chunks(messages, config)
    # Duplicates always land in the same chunk, so deduplicate oversized runs map-side to avoid skew.
    reduced_df = messages.filter("crowded IS NULL").union(
        messages.filter("crowded IS NOT NULL").distinct()
    )
    deduped_df = reduced_df.drop("crowded").repartition("part").distinct()
    perspectives = deduped_df.join(
        _join_participants(messages, config).hint("merge"), "part"
    )

    is_assistant = F.col("speaker").eqNullSafe(F.col("perspective"))
    user_name = F.regexp_replace(
        F.coalesce("speaker", F.lit(config.unknown_speaker)), r"[^\p{L}\p{N}.-]", "_"
    )
    role = F.when(is_assistant, "assistant").when(
        F.col("speaker") == config.system_speaker, "system"
    )
    header = F.concat(
        F.lit(config.opening),
        role.otherwise(F.concat(F.lit("user name="), user_name)),
        F.lit("\n"),
    )
    body = F.concat(_escape_markers(F.col("text"), config), F.lit(config.closing))
    rendered_df = perspectives.withColumn("body", body).withColumn(
        "message", F.concat(header, "body", F.lit("\n"))
    )

    message_window = Window.partitionBy("part", "perspective").orderBy(
        "turn", "speaker", "text"
    )
    offsets_df = rendered_df.withColumn(
        "end", F.sum(F.length("message")).over(message_window) - 1
    )
    loss_span = F.when(
        is_assistant, F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    )
    chunks = offsets_df.groupBy("part", *CHUNK_KEY_COLUMNS, "perspective").agg(
        F.count("*").alias("n_messages"),
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("end", "message"))).message
        ).alias("text"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )
    return chunks.select(
        "conv_id",
        "perspective",
        "first_turn",
        "slice",
        "n_messages",
        "text",
        "loss_spans",
    )


def _assign_chunks(messages: DataFrame, config: ChatFormat) -> DataFrame:
    """Assign each message to a chunk. A run within the size limit is a single chunk and needs no cumulative sum."""
    turn_lookup = KeyedTable(_chunk_oversized_runs(messages, config), "key", "n_rows")
    joined_df = turn_lookup.attach(
        messages,
        fingerprint("conv_id", "turn"),
        "crowded",
        F.xxhash64("speaker", "text"),
    )
    n_slices = F.col("crowded.n_slices")
    chunk_cols = {
        "first_turn": F.coalesce("crowded.first_turn", _run_start(config)),
        "slice": F.when(n_slices > 1, _message_hash() % n_slices).otherwise(0),
    }
    return joined_df.withColumns(chunk_cols).withColumn(
        "part", fingerprint(*CHUNK_KEY_COLUMNS)
    )


def _chunk_oversized_runs(messages: DataFrame, config: ChatFormat) -> DataFrame:
    """For each turn in a run exceeding the chunk size, return its slice count and its chunk's first_turn."""
    message_size = F.least(
        F.octet_length("text") + MESSAGE_OVERHEAD_BYTES,
        F.lit(config.bytes_per_part // 2),
    )
    sized_df = messages.withColumns(
        {"run": fingerprint("conv_id", _run_start(config)), "size": message_size}
    )
    runs = sized_df.groupBy("run").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("size")
    )
    oversized_runs = KeyedTable(
        stored(runs.filter(F.col("size") > config.bytes_per_part), "crowded"),
        "run",
        "n_rows",
    )

    hashed_df = sized_df.select(
        "run", "conv_id", "turn", "speaker", "size", _message_hash().alias("hash")
    )
    oversized_df = oversized_runs.attach(
        hashed_df, F.col("run"), "crowded", F.col("hash")
    ).filter("crowded IS NOT NULL")
    deduped_df = oversized_df.groupBy(hashed_df.columns).count()
    turns = deduped_df.groupBy("run", "conv_id", "turn").agg(
        F.sum("count").alias("n_rows"), F.sum("size").alias("size")
    )

    preceding_bytes = F.sum("size").over(
        Window.partitionBy("run").orderBy("turn")
    ) - F.col("size")
    first_turn = F.min("turn").over(Window.partitionBy("run", "number"))
    turn_chunks = turns.withColumn(
        "number", F.floor(preceding_bytes / config.bytes_per_part)
    ).select(
        fingerprint("conv_id", "turn").alias("key"),
        "n_rows",
        F.when(F.col("number") == 0, _run_start(config))
        .otherwise(first_turn)
        .alias("first_turn"),
        F.ceil(F.col("size") / config.bytes_per_part).alias("n_slices"),
    )
    return stored(turn_chunks, "turns")


def _run_start(config: ChatFormat) -> Column:
    return F.col("turn") - F.pmod("turn", F.lit(config.turns_per_part))


def _message_hash() -> Column:
    """Hash the speaker and text to 60 bits, using MD5 so that other engines can reproduce the result."""
    return F.conv(
        F.substring(F.md5(F.concat_ws("\n", "speaker", "text")), 1, 15), 16, 10
    ).cast("long")


def _join_participants(messages: DataFrame, config: ChatFormat) -> DataFrame:
    """Pair each chunk with every participant in its conversation, including those with no messages in that chunk.

    Very long conversations use a salted join: chunks are salted and participants are replicated for each salt.
    """
    conv_key = fingerprint("conv_id").alias("conversation")
    chunk_speakers = stored(
        messages.select(
            conv_key, "part", F.col("speaker").alias("perspective")
        ).distinct(),
        "present",
    )
    hot_keys = stored(
        chunk_speakers.groupBy("conversation")
        .count()
        .filter(F.col("count") > PARTS_PER_TASK),
        "lengthy",
    )
    sized_df = KeyedTable(hot_keys, "conversation", "count").attach(
        chunk_speakers, F.col("conversation"), "whole", F.col("part")
    )
    sized_df = sized_df.withColumn(
        "n_salts", F.coalesce(F.ceil(F.col("whole.count") / PARTS_PER_TASK), F.lit(1))
    )
    chunks = sized_df.select(
        "conversation", "part", F.pmod(F.xxhash64("part"), "n_salts").alias("salt")
    ).distinct()
    speakers = sized_df.filter(F.col("perspective") != config.system_speaker).select(
        "conversation", "perspective", "n_salts"
    )
    participants = speakers.distinct().withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    )
    return chunks.join(participants, ["conversation", "salt"]).select(
        "part", "perspective"
    )


def _escape_markers(text: Column, config: ChatFormat) -> Column:
    for marker in (config.opening, config.closing):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text
