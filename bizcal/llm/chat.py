"""Training views of multi-party dialogues: every speaker in turn is the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
ASSISTANT = "<|assistant|>\n"
END = "<|end|>\n"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", turns_per_part: int | None = None) -> DataFrame:
    """One rendered dialogue per conversation and participant, with the spans to train on.

    The participant's own turns are rendered as the assistant's, all others as
    named users', and system turns as they are.  Returns the conversation's id,
    ``perspective``, ``part``, ``n_turns``, ``rendered`` and ``trained``: the
    character ranges (end exclusive) of the participant's words and end marks.

    Dialogues are rendered whole, as part 0.  With ``turns_per_part`` they are
    cut by turn number, for dialogues too long for a row; each part then has a
    view for those who speak in it.  Turns are ordered by number, speaker and
    text, nulls first.  Repeated rows count once.  Turns without a speaker are
    an unnamed user's, who gets no view; null texts are empty.  A null
    conversation id is a conversation of its own.
    """
    part = F.coalesce(F.floor(F.col(turn) / turns_per_part), F.lit(0)) if turns_per_part else F.lit(0)
    said = turns.select(F.col(conversation).alias("conversation"), part.cast("long").alias("part"),
                        F.col(turn).cast("long").alias("turn"), F.col(speaker).alias("speaker"),
                        F.coalesce(text, F.lit("")).alias("text")).distinct()
    user = lambda name: F.concat(F.lit("<|user"), F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("|>\n"))
    head = F.when(F.col("speaker") == SYSTEM, "<|system|>\n").otherwise(user(F.col("speaker")))
    # Where each turn ends if nobody is the assistant; a view only shifts this by its own earlier heads.
    so_far = Window.partitionBy("conversation", "part").orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, 0)
    dialogues = (
        said.withColumn("head", head)
        .withColumn("ends", F.sum(F.length("head") + F.length("text") + len(END)).over(so_far))
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text", "head", "ends"))).alias("turns"),
             F.collect_set(F.when(F.col("speaker") != SYSTEM, F.col("speaker"))).alias("people"))
    )
    own = lambda t: t["speaker"].eqNullSafe(F.col("perspective"))
    shift = len(ASSISTANT) - F.length(user(F.col("perspective")))

    def trained(t, i):
        end = t["ends"] + (i + 1) * shift
        return F.struct((end - len(END) - F.length(t["text"])).alias("start"), end.alias("end"))

    return dialogues.withColumn("perspective", F.explode("people")).select(
        F.col("conversation").alias(conversation), "perspective", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.when(own(t), ASSISTANT).otherwise(t["head"]), t["text"], F.lit(END))), "").alias("rendered"),
        F.transform(F.filter("turns", own), trained).alias("trained"),
    )
