"""Build conversations from messages that quote one another.

Mail and forum replies repeat what they answer in lines that start with ">", one mark per
level.  A passage is a paragraph within one level.  Its text, without marks and with white
space evened out, is hashed and looked up among the passages of earlier messages.

Short passages ("Yes") are written in many threads.  A quote, however, shows the quoted
message as it was, with the quotes in it one level deeper.  So a reply is looked up by all
it quotes, then by two passages in a row, and last by single ones.  Whatever is written
often is found by its latest writer before the reply, which takes one sorted pass and no
pairs.  Following the replies up to a message that answers none gives the conversation and
the turn.  The text is left without its quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blobcatalog.operators.counters import counts, observed
from blobcatalog.sources.storage import work_root

MARKS = r"^(?:[ \t]*>)+[ \t]?"
#: Stands between passages, and between a passage's level and its text; texts lose it.
PART, LEVEL = "\x1e", "\x1f"
#: Messages are cut by time into so many slices, so that one task needn't sort all writers of a frequent passage.
SLICES = 64


def _lines(text: Column) -> Column:
    """The text's lines as `level` (number of quote marks) and `text` (without them)."""
    def line(x: Column) -> Column:
        marks = F.regexp_extract(x, MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace(x, MARKS, "").alias("text"))

    return F.transform(F.split(F.translate(F.coalesce(text, F.lit("")), "\r" + PART + LEVEL, ""), "\n"), line)


def _passages(lines: str) -> Column:
    """The passages in order, as `level` and `hash` of the evened-out text."""
    # A line starts with its level wherever that changes or a blank line comes before; splitting there gives the passages.
    def marked(x: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        goes_on = (i > 0) & (before["level"] == x["level"]) & before["text"].rlike(r"\S")
        return F.when(F.coalesce(goes_on, F.lit(False)), F.concat(F.lit(" "), x["text"])) \
            .otherwise(F.concat(F.lit(PART), x["level"].cast("string"), F.lit(LEVEL), x["text"]))

    def passage(x: Column) -> Column:
        text = F.trim(F.regexp_replace(F.substring_index(x, LEVEL, -1), r"\s+", " "))
        return F.struct(F.substring_index(x, LEVEL, 1).try_cast("int").alias("level"),
                        F.when(text != "", F.sha2(text, 256)).alias("hash"))

    parts = F.split(F.array_join(F.transform(lines, marked), ""), PART)
    return F.filter(F.transform(parts, passage), lambda p: p["hash"].isNotNull() & p["level"].isNotNull())


def _tags(passages: str, up: int) -> Column:
    """Level and hash of the passages from level `up` on, as text, that many levels up."""
    return F.transform(F.filter(passages, lambda p: p["level"] >= up), lambda p: F.concat_ws(":", p["level"] - up, p["hash"]))


def _lookups(passages: str, shown: str, quoted: str) -> Column:
    """All that a message is found by (`writes`) or looks for, as `writes, tier, level, key`.

    Tier 0 is everything it shows, 1 are two passages in a row, 2 single ones.  Quotes are
    looked for one level up, where the quoted message had them.  `shown` and `quoted` are the
    message's `_tags` as they stand and one level up.
    """
    def entry(writes: bool, tier: int, level: Column, key: Column) -> Column:
        return F.struct(F.lit(writes).alias("writes"), F.lit(tier).alias("tier"), level.alias("level"), key.alias("key"))

    def own(tag: Column) -> Column:
        return tag.startswith("0:")

    entries = []
    for writes, tags in ((True, shown), (False, quoted)):
        everything = F.when(F.exists(tags, own), entry(writes, 0, F.lit(0), F.sha2(F.array_join(tags, " "), 256)))
        in_a_row = F.zip_with(tags, F.slice(tags, 2, F.greatest(F.size(tags) - 1, F.lit(0))), lambda a, b: F.when(
            own(a) | own(b), entry(writes, 1, F.lit(0), F.sha2(F.concat(F.lit("two "), a, F.lit(" "), b), 256))))
        entries += [F.array(everything), in_a_row]
    entries.append(F.transform(passages, lambda p: entry(True, 2, F.lit(0), F.when(p["level"] == 0, p["hash"]))))
    entries.append(F.transform(passages, lambda p: entry(False, 2, p["level"], F.when(p["level"] > 0, p["hash"]))))
    return F.filter(F.concat(*entries), lambda e: e["key"].isNotNull())


def _latest_writers(said: DataFrame) -> DataFrame:
    """`said` without its writers, and with `found`: the latest earlier writer (`sent, id`) of each row's key."""
    cuts = said.agg(F.percentile_approx("sent", [i / SLICES for i in range(1, SLICES)], 1000).alias("_cuts"))
    sliced = said.join(F.broadcast(cuts)).withColumn("_slice", F.size(F.filter("_cuts", lambda cut: cut < F.col("sent")))).drop("_cuts")
    last = F.max(F.when(F.col("writes"), F.struct("sent", "id")))
    # At equal times those who look come first, so they find only messages sent before.
    within = Window.partitionBy("key", "_slice").orderBy("sent", "writes").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sliced.groupBy("key", "_slice").agg(last.alias("_last")).select("key", "_slice", F.max("_last").over(before).alias("_earlier"))
    return sliced.withColumn("_near", last.over(within)).where(~F.col("writes")).join(earlier, ["key", "_slice"]) \
        .withColumn("found", F.coalesce("_near", "_earlier")).where("found IS NOT NULL").drop("writes", "_slice", "_near", "_earlier")


def reply_links(messages: DataFrame, key: str, sent: str, text: str) -> DataFrame:
    """`key, parent` of every message that quotes an earlier one.

    Of several, the one found by the most telling lookup counts (see `_lookups`), then by the
    lowest quote level, then by most lookups, then the latest.
    """
    timed = messages.where(F.col(key).isNotNull() & F.col(sent).isNotNull()).select(F.col(key).alias("id"), F.col(sent).alias("sent"), F.col(text).alias("_text"))
    work_root(messages.sparkSession)
    said = timed.select("id", "sent", _lines(F.col("_text")).alias("_lines")).select("id", "sent", _passages("_lines").alias("_passages")) \
        .select("id", "sent", "_passages", _tags("_passages", 0).alias("_shown"), _tags("_passages", 1).alias("_quoted")) \
        .select("id", "sent", F.inline(_lookups("_passages", "_shown", "_quoted"))).checkpoint()
    votes = _latest_writers(said).groupBy("id", "tier", "level", "found").agg(F.count("*").alias("votes"), F.min("sent").alias("sent"))
    best = F.max(F.struct(-F.col("tier"), -F.col("level"), "votes", "found", "sent"))
    links = votes.groupBy("id").agg(best.alias("best")).select("id", "best.sent", F.col("best.found.id").alias("parent"), F.col("best.found.sent").alias("_sent"))
    # A key with several times counts from its first one; otherwise replies could run in a circle.
    first = timed.groupBy("id").agg(F.min("sent").alias("_first"), F.max("sent").alias("_last")).where("_first < _last").drop("_last").checkpoint()
    return links.join(first, "id", "left").join(first.select(F.col("id").alias("parent"), F.col("_first").alias("_parent_first")), "parent", "left") \
        .where(F.coalesce("_parent_first", "_sent") < F.coalesce("_first", "sent")).select(F.col("id").alias(key), "parent")


def thread_starts(links: DataFrame, key: str) -> DataFrame:
    """`key, conversation, turn`: the message at the top of each reply's thread, and the replies in between.

    Each round doubles how far every message has looked up, so long threads take few rounds.
    """
    state = links.select(key, F.col("parent").alias("conversation"), F.lit(1).cast("bigint").alias("turn")).checkpoint()
    while True:
        above = state.select(F.col(key).alias("conversation"), F.col("conversation").alias("_up"), F.col("turn").alias("_more"))
        state, seen = observed(state.join(above, "conversation", "left").select(
            key, F.coalesce("_up", "conversation").alias("conversation"),
            (F.col("turn") + F.coalesce("_more", F.lit(0))).alias("turn"), F.col("_up").isNotNull().alias("_moved")),
            "threads", moved=F.col("_moved"))
        state = state.drop("_moved").checkpoint()
        if not counts(seen)["moved"]:
            return state


def build_conversations(messages: DataFrame, key: str = "message_id", sent: str = "sent", text: str = "text") -> DataFrame:
    """Replace `text` by what each message wrote itself, and add `conversation, turn, parent`.

    A message that quotes no earlier one starts a conversation of its own, as turn 0.  Ordered by
    turn and `sent`, the rows of a conversation follow its replies.  Rows with equal keys are
    linked alike; a NULL key or time is linked with nothing, and a NULL text becomes an empty one.
    """
    plain = messages.drop("conversation", "turn", "parent")
    links = reply_links(plain, key, sent, text).checkpoint()
    starts = thread_starts(links, key)
    own = F.array_join(F.transform(F.filter(_lines(F.col(text)), lambda x: x["level"] == 0), lambda x: x["text"]), "\n")
    return plain.withColumn(text, F.regexp_replace(own, r"^\s+|\s+$", "")) \
        .join(links.join(starts, key), key, "left") \
        .withColumns({"conversation": F.coalesce("conversation", key), "turn": F.coalesce("turn", F.lit(0))})
