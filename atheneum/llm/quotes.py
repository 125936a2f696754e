"""Turn conversations that quote earlier messages into chats without quotes.

Lines that start with ``>`` are quoted, once for each ``>``.  A run of lines of one quote
level is a passage.  The hashes of its pieces (lines, neighbouring lines, paragraphs and
the whole) find the messages of the same conversation that first said them, so a quoted
part is found as well as a whole message.  Messages linked this way form threads.  Only passages
that were said before, or that a line such as "On Friday Kim wrote:" announces, are
quotes; other text behind ``>``, such as code, stays.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.llm.graph import saved

QUOTE_MARKS = r"^[ \t]*>[> \t]*"
# The line that mail programs put before a quote.
QUOTE_INTRO = r"(?i)^\s*on .+ wrote:\s*$"


def _level(line: Column) -> Column:
    """How many marks a line starts with."""
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _plain(text: Column) -> Column:
    """A piece in lower case with single spaces; NULL without a letter or digit."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain.rlike(r"[\p{L}\p{N}]"), plain)


def _pieces(passages: DataFrame) -> DataFrame:
    """Replace ``passage`` by one row for each distinct piece of it: ``key``, its hash, and ``size``, its length.

    ``whole`` tells the passage itself from its parts, ``line`` its single lines, of which
    there are ``lines`` different ones.
    """
    lines = passages.withColumn("__lines", F.array_compact(F.transform(F.split("passage", "\n"), _plain)))
    pairs = F.zip_with("__lines", F.slice("__lines", 2, F.greatest(F.size("__lines"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    paragraphs = F.transform(F.split("passage", r"\n\s*\n"), _plain)
    every = F.array_distinct(F.array_compact(F.concat("__lines", pairs, paragraphs, F.array(_plain(F.col("passage"))))))
    # what holds for the passage is worked out once, not for every piece
    known = lines.withColumns({"__whole": _plain(F.col("passage")), "lines": F.size(F.array_distinct("__lines"))})
    found = known.withColumn("__piece", F.explode(every))
    return found.withColumns({
        "key": F.unhex(F.md5("__piece")), "size": F.length("__piece"),
        "whole": F.col("__piece") == F.col("__whole"), "line": F.array_contains("__lines", F.col("__piece")),
    }).drop("passage", "__lines", "__piece", "__whole")


def split_quotes(messages: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, a message's runs of lines of one quote level, in order.

    Each has its ``level`` (0: not quoted), its ``passage`` with the marks left in, and
    ``announced``: whether the line before says that someone wrote it.  Such lines belong
    to no run.
    """
    rows = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda x: F.struct(_level(x).alias("level"), x.alias("line")))
    lines = messages.withColumn("__lines", rows)
    level = lambda i: F.coalesce(F.get("__lines", i)["level"], F.lit(-1))
    intro = lambda i: (level(i) == 0) & F.get("__lines", i)["line"].rlike(QUOTE_INTRO) & (level(i + 1) > 0)
    starts = F.filter(F.sequence(F.lit(0), F.size("__lines") - 1), lambda i: level(i) != level(i - 1))
    marked = lines.withColumn("__starts", F.when(F.size("__lines") > 0, starts))
    end = lambda k: F.coalesce(F.get("__starts", k + 1), F.size("__lines"))
    # an announcement is the last line of its run
    said = lambda at, k: F.slice("__lines", at + 1, end(k) - at - F.when(F.coalesce(intro(end(k) - 1), F.lit(False)), 1).otherwise(0))
    run = lambda at, k: F.struct(
        level(at).alias("level"),
        F.array_join(F.transform(said(at, k), lambda x: x["line"]), "\n").alias("passage"),
        ((level(at) > 0) & F.coalesce(intro(at - 1), F.lit(False))).alias("announced"),
        (F.size(said(at, k)) > 0).alias("worded"),
    )
    return marked.withColumn("runs", F.filter(F.transform("__starts", run), lambda r: r["worded"])).drop("__lines", "__starts")


def reply_threads(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """Conversations without quotes, in reply order.

    Every row stays, with ``text`` free of quotes and two new columns: ``reply_to``, the
    latest turn among the speakers of its least nested quotes (NULL if it quotes
    no earlier message of its conversation), and ``thread``, the turn that started
    its line of replies.  Rows are sorted by conversation, thread and turn, so a
    message follows the one it answers.  The speaker of a passage is the message that
    first said its longest piece found; among equals, the one that first said more of it,
    then the earlier one.  A passage is taken out if all of it was said earlier, as a whole
    or line by line, or if it is announced; any other stays with its marks.  Rows that
    share a conversation and turn count as one message in links, and each keeps its own
    text.  Rows with a NULL conversation or turn link to nothing; a NULL text becomes an
    empty one.
    """
    split = saved(split_quotes(messages.drop("reply_to", "thread", "runs"), text).drop(text))
    at = [F.col(conversation).alias("conv"), F.col(turn).alias("at")]
    heard = split.where(F.col(conversation).isNotNull() & F.col(turn).isNotNull())
    own = F.array_join(F.transform(F.filter("runs", lambda r: r["level"] == 0), lambda r: r["passage"]), "\n")
    unmarked = F.regexp_replace("run.passage", "(?m)" + QUOTE_MARKS, "").alias("passage")
    runs = heard.select(*at, F.size("runs").alias("runs"), F.posexplode("runs").alias("place", "run")).select("conv", "at", "runs", "run.level", unmarked)
    # one row for each piece of a conversation: whoever said it first; a message of one run has no other pieces than its own words
    spoken = heard.select(*at, own.alias("passage")).union(runs.where("level = 0 and runs > 1").select("conv", "at", "passage"))
    said = _pieces(spoken).groupBy("conv", "key").agg(F.min("at").alias("source"))
    # equal passages of a message are one
    named = runs.where("level > 0").select("conv", "at", "level", F.md5("passage").alias("place"), "passage").distinct()
    quoted = saved(_pieces(named).join(said, ["conv", "key"]).where("source < at"))
    agreeing = quoted.groupBy("conv", "at", "place", "level", "source").agg(F.max("size").alias("longest"), F.sum("size").alias("all"))
    speakers = agreeing.groupBy("conv", "at", "place", "level").agg(F.max_by("source", F.struct("longest", "all", -F.col("source"))).alias("source"))
    complete = quoted.groupBy("conv", "at", "place").agg((F.max("whole") | (F.count_if("line") == F.max("lines"))).alias("complete"))
    taken = complete.where("complete").groupBy("conv", "at").agg(F.collect_set("place").alias("taken"))
    answers = speakers.groupBy("conv", "at").agg(F.max(F.struct(-F.col("level"), "source"))["source"].alias("reply_to"))
    answers = saved(answers.withColumn("thread", F.col("reply_to")))
    # follow the answers upwards, twice as far in every round
    while True:
        up = answers.select("conv", F.col("at").alias("thread"), F.col("thread").alias("above"))
        further = answers.join(up, ["conv", "thread"], "left")
        if not further.where("above is not null").take(1):
            break
        answers = saved(further.select("conv", "at", "reply_to", F.coalesce("above", "thread").alias("thread")))
    linked = split.join(
        answers.join(taken, ["conv", "at"], "left").withColumnsRenamed({"conv": "__conv", "at": "__at", "taken": "__taken"}),
        (F.col(conversation) == F.col("__conv")) & (F.col(turn) == F.col("__at")),
        "left",
    )
    known = lambda r: F.array_contains("__taken", F.md5(F.regexp_replace(r["passage"], "(?m)" + QUOTE_MARKS, "")))
    stays = F.filter("runs", lambda r: (r["level"] == 0) | ~(r["announced"] | F.coalesce(known(r), F.lit(False))))
    left = F.btrim(F.array_join(F.transform(stays, lambda r: r["passage"]), "\n"), F.lit(" \t\r\n"))
    columns = [left.alias(c) if c == text else F.col(c) for c in messages.drop("reply_to", "thread", "runs").columns]
    thread = F.coalesce("thread", F.col(turn)).alias("thread")
    return linked.select(*columns, "reply_to", thread).orderBy(conversation, "thread", turn)
