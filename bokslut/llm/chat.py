"""Training texts for chat models, rebuilt from a log of conversation events.

A conversation arrives as events: a streamed answer is many pieces, a message
may be edited, taken back or generated anew. The log is grouped by message and
read in order of ``seq``:

========== =================================================================
message    the message's text, whole
delta      a piece that goes after what the message says so far
edit       a text in place of what the message said
regenerate as edit; mostly empty, and followed by the new answer's pieces
delete     the message is gone, unless something follows
========== =================================================================

Then each message is written as ``<|role|>text</s>``. A control string inside a
text gets a backslash after its first character, and so does one that has
backslashes there already, so that reading a text back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>"
# Strings that chat models take for marks, with any backslashes put inside them.
MARKS = r"(<|\[)(\\*)(/?s>|/?INST\]|\|)"
MARKED = r"(<|\[)\\(\\*)(/?s>|/?INST\]|\|)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARKS, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, MARKED, r"$1$2$3")


def final_messages(events: DataFrame, conv_col: str = "conv_id", message_col: str = "message") -> DataFrame:
    """One row (conversation, message, role, text) per message that is left at the end of the log.

    ``events`` also has ``seq``, ``kind``, ``role`` and ``text``. Events with equal
    ``seq`` are taken in order of kind, role and text. A null text is empty, the
    last role given counts (empty if none is), and events of other kinds or
    without one are passed over.
    """
    starts = ("delete", "edit", "message", "regenerate")
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = F.array_sort(F.collect_list(event))
    grouped = (events.where(F.col("kind").isin("delta", *starts)).groupBy(conv_col, message_col)
               .agg(log.alias("log")))
    # The events from the last one that sets the whole text.
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*starts), i).otherwise(0)))
    said = F.slice("log", last + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), F.isnotnull)
    return (grouped.select(conv_col, message_col, said.alias("said"), F.try_element_at(roles, F.lit(-1)).alias("role"))
            .where((F.size("said") > 1) | (F.col("said")[0]["kind"] != "delete"))
            .select(conv_col, message_col, F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform("said", lambda e: e["text"]), "").alias("text")))


def formatted(messages: DataFrame, learn_role: str = "assistant", conv_col: str = "conv_id",
              message_col: str = "message") -> DataFrame:
    """One row per conversation: ``formatted`` and the loss mask ``runs``.

    ``runs`` has an entry for each message: how many characters of marks come
    first, how many of text follow, and whether the loss counts that text. The
    end mark after each text never counts.
    """
    # A role ends at its first "|>", so one inside the role gets a backslash too.
    role = F.regexp_replace(escaped("role"), r"\|(\\*)>", r"|\\$1>")
    turns = messages.select(
        conv_col, message_col, "role", F.concat(F.lit("<|"), role, F.lit("|>")).alias("head"), escaped("text").alias("body"))
    turn = F.struct(
        F.col(message_col).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"),
        F.struct(F.length("head").alias("marks"), F.length("body").alias("chars"),
                 (F.col("role") == learn_role).alias("learn")).alias("run"))
    return turns.groupBy(conv_col).agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        conv_col, F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform("turns", lambda t: t["run"]).alias("runs"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    def read(turn: Column) -> Column:
        role_end = F.instr(turn, "|>")
        return F.struct(
            unescaped(F.regexp_replace(F.substring(turn, F.lit(3), role_end - 3), r"\|\\(\\*)>", r"|$1>")).alias("role"),
            unescaped(F.substring(turn, role_end + 2, F.length(turn))).alias("text"))
    pieces = F.split(text, END, -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def learned_texts(text: Column, runs: Column) -> Column:
    """The texts under the loss mask of a formatted text, in order."""
    under = F.zip_with(F.split(text, END, -1), runs, lambda turn, run: F.when(
        run["learn"], unescaped(F.substring(turn, run["marks"] + 1, run["chars"]))))
    return F.filter(under, F.isnotnull)


def messages_by_turn(rows: DataFrame) -> DataFrame:
    """Events of a table that holds finished messages (conv_id, turn, role, text).

    Rows that share a turn stay messages of their own, in order of role and text.
    """
    together = F.array_sort(F.collect_list(F.struct("role", "text")))
    return (rows.groupBy("conv_id", "turn").agg(together.alias("rows"))
            .select("conv_id", "turn", F.posexplode("rows").alias("copy", "row"))
            .select("conv_id", F.struct("turn", "copy").alias("message"), F.lit(0).alias("seq"),
                    F.lit("message").alias("kind"), "row.role", "row.text"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given by turn, and read digests of turns and learned texts back."""
    out = formatted(final_messages(messages_by_turn(conversations)))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (out.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                       turns_of(F.col("formatted")).alias("turns"),
                       F.array_join(learned_texts(F.col("formatted"), F.col("runs")), "").alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
