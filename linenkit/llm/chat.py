"""Chat examples for fine-tuning: one for each reply, with all that was said before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linenkit.functions.scan import fence

OPEN, CLOSE = "<turn {}>\n", "</turn>\n"


def escaped(text: Column) -> Column:
    """A backslash goes into whatever could be read as the begin or end of a turn: <turn becomes <\\turn, and <\\turn becomes <\\\\turn."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def opening(role: Column) -> Column:
    """The role is written as in a URL, so that it holds no white space or brackets."""
    before, after = OPEN.split("{}")
    return F.concat(F.lit(before), F.url_encode(role), F.lit(after))


def examples(turns: DataFrame, reply_role: str = "assistant", id_column: str = "conv_id", turn_column: str = "turn",
             role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One training example for each reply: `id_column`, example, n_examples, text, loss_start, loss_length.

    The text holds all turns up to the reply; only the reply is trained on, `loss_length` characters after the first
    `loss_start`. Turns come by `turn_column`, null last, and those with equal numbers by role and text. If
    others follow the last reply, or there is none, a last example with nothing to train on holds the whole
    conversation. So the last example of each conversation always gives all of it back; see `conversations`.
    Null roles and texts count as empty. Rows with a null id are one conversation.

    An example is one value, so a conversation has to fit in one. Examples are written one after another: the memory
    they take grows with the conversation, not with its square.
    """
    said = F.struct(F.col(turn_column).isNull().alias("last"), F.col(turn_column).alias("turn"),
                    F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("said"))
    written = whole.select("id", F.transform("said", lambda t: F.struct(t["role"].alias("role"), escaped(t["text"]).alias("text"))).alias("said"))
    is_end = lambda t, i: (t["role"] == reply_role) | (i == F.size("said") - 1)
    lengths = F.transform("said", lambda t, i: F.when(is_end(t, i), F.struct(
        (i + 1).alias("turns"), F.when(t["role"] == reply_role, F.length(t["text"])).otherwise(0).cast("long").alias("loss_length"))))
    parts = F.transform("said", lambda t: F.concat(opening(t["role"]), t["text"], F.lit(CLOSE)))
    # The fence keeps Spark from writing the turns anew for each example.
    ready = fence(written.select("id", parts.alias("parts"), F.filter(lengths, lambda e: e.isNotNull()).alias("ends")), ["parts", "ends"])
    each = ready.select("id", "parts", F.size("ends").alias("n_examples"), F.posexplode("ends").alias("example", "end"))
    text = F.array_join(F.slice("parts", 1, F.col("end.turns")), "")
    return each.select("id", "example", "n_examples", text.alias("text"), "end.loss_length").select(
        F.col("id").alias(id_column), (F.col("example") + 1).alias("example"), "n_examples", "text",
        (F.length("text") - len(CLOSE) - F.col("loss_length")).cast("long").alias("loss_start"), "loss_length")


def trained(text: str = "text", start: str = "loss_start", length: str = "loss_length") -> Column:
    """The text of an example under its loss mask, as it was said."""
    return unescaped(F.substring(F.col(text), (F.col(start) + 1).cast("int"), F.col(length).cast("int")))


def turns_in(text: Column) -> Column:
    """The turns of a formatted text as an array of role and text, as they were said."""
    before, after = OPEN.split("{}")
    written = F.split(text, CLOSE)  # what follows the last one is empty

    def turn(part: Column) -> Column:
        role = F.substring_index(part, after, 1)
        return F.struct(F.url_decode(F.substring(role, len(before) + 1, 2 ** 31 - 1)).alias("role"),
                        unescaped(F.substring(part, F.length(role) + len(after) + 1, F.length(part))).alias("text"))

    return F.transform(F.slice(written, 1, F.size(written) - 1), turn)


def conversations(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Reads examples back: for each conversation its turns (role and text), the replies trained on, in order, and the characters of all examples."""
    last = F.when(F.col("example") == F.col("n_examples"), F.col("text"))
    narrow = formatted.select(id_column, F.when(F.col("loss_length") > 0, F.struct("example", trained().alias("reply"))).alias("reply"),
                              last.alias("last"), F.length("text").cast("long").alias("chars"))
    found = narrow.groupBy(id_column).agg(F.sort_array(F.collect_list("reply")).alias("replies"), F.collect_list("last").alias("last"),
                                          F.sum("chars").alias("formatted_chars"))
    return found.select(id_column, turns_in(F.col("last")[0]).alias("turns"), F.col("replies.reply").alias("replies"), "formatted_chars")
