"""Chat training examples from dialogues of several people, one for each of them.

For each participant the dialogue is rendered with that speaker as the
assistant and everybody else as users under their names, and the text ranges to
learn from are the speaker's own turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Turns that one example spans, so that a dialogue of any length makes rows of a bounded size.
PART_TURNS = 1000


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a marker of the template."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _spans(segments: Column) -> Column:
    """Start and end of each learned segment in the joined text, from ``text, head, learn``."""
    empty = F.lit(0).cast("long")
    state = F.struct(empty.alias("at"), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("found"))

    def step(so_far: Column, segment: Column) -> Column:
        end = so_far["at"] + F.length(segment["text"])
        # The line break after the end marker belongs to the template.
        span = F.struct((so_far["at"] + segment["head"]).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(segment["learn"], F.array_append(so_far["found"], span)).otherwise(so_far["found"]).alias("found"))

    return F.aggregate(segments, state, step, lambda done: done["found"])


def rotate(turns: DataFrame, context_role: str = "system", part_turns: int = PART_TURNS) -> DataFrame:
    """One chat example for each speaker of each dialogue: ``conv_id, part, speaker, n_turns, text, learn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``;
    other columns are ignored. Turns follow their numbers, equal numbers the
    speakers' names and texts, and turns without a number come last. A dialogue
    makes a new ``part`` after every ``part_turns`` turns. Each part has an
    example for everyone in the dialogue, also for who is silent in it, and
    opens with the dialogue's first ``context_role`` turns. Turns of that role
    are shown to all and are nobody's perspective. A null speaker is called
    unknown, a null text is empty, and repeated rows stay.

    ``n_turns`` counts the part's own turns. ``learn`` lists the ``start`` and
    ``end`` in ``text`` of what the speaker says, each with its end marker.
    """
    speaker = F.regexp_replace(_plain(F.coalesce("role", F.lit("unknown"))), r"\s+", " ")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "speaker", "text")
    placed = turns.select("conv_id", "turn", speaker.alias("speaker"), _plain(F.coalesce("text", F.lit(""))).alias("text"))
    placed = placed.withColumn("place", F.row_number().over(order) - 1)
    said = F.struct("place", "speaker", "text")
    parts = placed.groupBy("conv_id", F.floor(F.col("place") / part_turns).alias("part")).agg(F.array_sort(F.collect_list(said)).alias("said"))
    # The context that a dialogue opens with is in its first part; the others need it too.
    first_other = F.array_position(F.transform("said", lambda t: t["speaker"] == context_role), False)
    opening = F.slice("said", F.lit(1), F.when(first_other > 0, first_other - 1).otherwise(F.size("said")).cast("int"))
    openings = parts.where("part = 0").select("conv_id", opening.alias("opening"))
    speakers = placed.where(F.col("speaker") != context_role).select("conv_id", "speaker").distinct()
    shown = F.when(F.col("part") > 0, F.concat("opening", "said")).otherwise(F.col("said"))
    key = lambda rows: rows.withColumnRenamed("conv_id", "_conv")
    same = lambda other: F.col("conv_id").eqNullSafe(other["_conv"])
    openings, speakers = key(openings), key(speakers)
    views = parts.join(openings, same(openings)).drop("_conv").join(speakers, same(speakers)).drop("_conv").withColumn("shown", shown)

    def segment(turn: Column) -> Column:
        own = turn["speaker"] == F.col("speaker")
        who = F.when(own, "assistant").when(turn["speaker"] == context_role, "system").otherwise(F.concat(F.lit("user name="), turn["speaker"]))
        head = F.concat(F.lit(START), who, F.lit("\n"))
        return F.struct(
            F.concat(head, turn["text"], F.lit(END + "\n")).alias("text"), F.length(head).alias("head"), own.alias("learn")
        )

    return views.withColumn("segments", F.transform("shown", segment)).select(
        "conv_id",
        "part",
        "speaker",
        F.size("said").alias("n_turns"),
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"),
        _spans(F.col("segments")).alias("learn"),
    )
