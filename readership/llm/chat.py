"""Chat formatting: reply trees written out as one training text per branch.

A message answers its parent, so the messages of a tree form branches from the
first message to each one without an answer.  Self-joins enumerate them: jump
tables, each joined from the one before, lead 1, 2, 4, ... messages up, and
the same tables, largest first, then collect all messages above each leaf.  A
branch of n messages takes about 2 log2(n) joins, and only ids travel in them.

In the formatted text each message is

    <|im_start|>ROLE
    TEXT<|im_end|>

A control string inside a text gets a backslash after its first character, and
one more if it has some already, so nothing in a text can pass for markup and
``unescaped`` restores it exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readership.sources.workspace import cut_lineage

START, END = "<|im_start|>", "<|im_end|>"
BREAK = "[BR]"
#: Strings that chat templates in common use give a meaning to.
CONTROLS = (
    START, END, BREAK, "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_FIRST = "([<\\[])"
_REST = "(" + "|".join(re.escape(control[1:]) for control in CONTROLS) + ")"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_FIRST}(\\*){_REST}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_FIRST}\\(\\*){_REST}", "$1$2$3")


def reply_branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, message, above): every message on the way from each leaf up to its root.

    ``messages`` has the columns tree, which is never null, message and parent,
    each message once.
    A message whose parent is null or missing is a root.  Messages that answer
    each other in a circle have no root; they and their answers are left out.
    """
    known = messages.select("tree", F.col("message").alias("parent"), F.lit(True).alias("found"))
    jump = cut_lineage(
        messages.join(known, ["tree", "parent"], "left").select("tree", "message", F.expr("IF(found, parent, NULL) up"))
    )
    largest = jump.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jumps = []
    while (longer := jump.where("up IS NOT NULL")).count() and 1 << len(jumps) <= largest:
        jumps.append(longer)
        above = longer.select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        jump = cut_lineage(longer.join(above, ["tree", "up"], "left").select("tree", "message", F.col("next").alias("up")))
    answered = messages.select("tree", F.col("parent").alias("message"))
    leaves = messages.select("tree", "message").join(answered, ["tree", "message"], "left_anti")
    leaves = leaves.join(jump.where("up IS NOT NULL"), ["tree", "message"], "left_anti")
    branches = cut_lineage(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above")))
    for power in reversed(range(len(jumps))):
        more = branches.join(jumps[power], ["tree", "message"]).select(
            "tree", "leaf", F.col("up").alias("message"), (F.col("above") + (1 << power)).alias("above")
        )
        branches = cut_lineage(branches.union(more))
    return branches


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation for each branch of each reply tree.

    ``messages``: tree, message, parent, role, text and score.  A branch's score
    is the sum over its messages; branches of a tree are ranked by it, ties by
    leaf, and ``best`` keeps so many per tree (all by default).

    Returns tree, leaf, rank, score, n_turns, formatted and loss_spans: the
    places in ``formatted``, as [start, end) in characters, of the texts a model
    is to learn, which are the assistant's.  Null roles, texts and scores count
    as empty or 0.  A message id that repeats within a tree counts once.
    Messages whose tree is null form a tree of their own.
    """
    # Joins never match a null, but they do match structs that hold one.
    messages = messages.withColumn("tree", F.struct(F.col("tree").alias("id"))).dropDuplicates(["tree", "message"])
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    turns = messages.select(
        "tree",
        "message",
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learnt"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    branches = reply_branches(messages.select("tree", "message", "parent"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END) + 1
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    placed = branches.join(turns, ["tree", "message"]).select(
        "tree", "leaf", "above", "score", "learnt", start.alias("start"), (start + F.length("body")).alias("end"),
        F.concat("head", "body", F.lit(END + "\n")).alias("turn"),
    )
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("place"), "turn", "learnt", "start", "end")))
    formatted = (
        placed.groupBy("tree", "leaf")
        .agg(F.sum("score").alias("score"), ordered.alias("turns"))
        .select(
            "tree",
            "leaf",
            "score",
            F.size("turns").alias("n_turns"),
            F.array_join("turns.turn", "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: F.struct(t["start"], t["end"])).alias(
                "loss_spans"
            ),
        )
    )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    ranked = formatted.withColumn("rank", rank).withColumn("tree", F.col("tree.id"))
    return ranked if best is None else ranked.where(F.col("rank") <= best)


def turns_in(formatted: Column) -> Column:
    """The (role, text) pairs read back from a formatted conversation."""
    turns = F.filter(F.split(formatted, re.escape(END + "\n")), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        role = F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1)
        text = F.substr(turn, F.lit(len(START) + 2) + F.length(role))
        return F.struct(
            unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text")
        )

    return F.transform(turns, read)


def text_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """The texts a model learns from a formatted conversation, joined with nothing between."""
    texts = F.transform(
        loss_spans,
        lambda span: unescaped(F.substr(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))),
    )
    return F.array_join(texts, "")


def replies_in_order(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees: every row answers the one before.

    Rows without a conv_id form one conversation.  Rows without a turn number
    come last; rows that share one keep any order among themselves but always
    the same: by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("message"), "role", "text"
    ).select("*", F.expr("IF(message > 1, message - 1, NULL) parent"), F.lit(0.0).alias("score"))
