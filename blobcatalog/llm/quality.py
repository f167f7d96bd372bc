"""Quality rules: how far a document's make-up lies from that of its language.

For each language the corpus itself gives two references: the shares of character classes,
and the shares of the language's most common words and of all others.  A document is rejected when one
of its two Jensen-Shannon distances from the reference of its language is too large.
Distances say little about short texts, so documents under a minimum length are not
measured; they, and documents that mostly repeat themselves, fail the base rules anyway.

Everything is a column expression over one document at a time, plus one count of words and
characters per language for the references.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blobcatalog.llm.words import GAPS, words
from blobcatalog.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COMMON_WORDS = 16
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.45
SYMBOLS = "#*$%&|<>"
#: Character classes besides a-z with space; accented letters and other scripts are in none and form the last one.
CLASSES = [string.ascii_uppercase, string.digits, GAPS, ".,;:!?'\"()-", SYMBOLS + "+/=@[\\]^_`{}~"]
BASE_SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, x: a + x)


def with_class_counts(docs: DataFrame, text: str, counts: str = "_classes") -> DataFrame:
    """Add how many characters of each class a text has; what remains after a-z and space is in `_rest`."""
    rest = docs.withColumn("_rest", F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[a-z ]+", ""))
    known = [F.length("_rest") - F.length(_without(F.col("_rest"), chars)) for chars in CLASSES]
    length = F.length(F.coalesce(F.col(text), F.lit("")))
    return rest.withColumn("_known", F.array(length - F.length("_rest"), *known).cast("array<bigint>")) \
        .withColumn(counts, F.concat("_known", F.array(length - _total(F.col("_known"))))).drop("_known")


def _repeated_words(w: str, bits: str, windows: str) -> Column:
    """Number of words in three-word windows that a text holds twice or more.

    `windows` holds one number per window, sorted: its hash above its position (the lowest
    `bits` bits).  Equal windows are neighbours; they are then compared word by word.
    """
    def position(window: Column) -> Column:
        return window.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(bits)) - 1).cast("int")

    following = F.transform(windows, lambda x, i: F.when(
        F.call_function("shiftrightunsigned", x.bitwiseXOR(F.get(windows, i + 1)), F.col(bits)) == 0, i))
    pairs = F.transform(F.array_compact(following), lambda i: F.struct(
        position(F.get(windows, i)).alias("a"), position(F.get(windows, i + 1)).alias("b")))

    def equal(pair: Column) -> Column:
        same = [F.get(w, pair["a"] + k) == F.get(w, pair["b"] + k) for k in range(3)]
        return same[0] & same[1] & same[2]

    covered = F.transform(F.filter(pairs, equal), lambda p: F.array(*[p[x] + k for x in "ab" for k in range(3)]))
    return F.size(F.array_distinct(F.flatten(covered)))


def with_base_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `BASE_SIGNALS`, the text's `_words` and its `_classes`; columns of these names are replaced.

    NULL and blank texts have no words and fail.  `n_dup_lines` counts the lines with a word
    that equal an earlier line; `n_repeat_words` the words in three-word windows that occur twice.
    """
    def packed(_: Column, i: Column) -> Column:
        window = F.xxhash64(*[F.get("_words", i + k) for k in range(3)])
        return F.call_function("shiftleft", window, F.col("_bits")).bitwiseOR(i.cast("bigint"))

    plain = docs.drop(*BASE_SIGNALS)
    measured = with_class_counts(plain, text) \
        .withColumn("_words", words(F.col(text))) \
        .withColumn("_bits", F.length(F.bin(F.size("_words")))) \
        .withColumn("_windows", F.sort_array(F.transform(F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))), packed))) \
        .withColumn("_lines", F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.length(_without(x, " " + GAPS)) > 0)) \
        .select(
            *plain.columns, "_words", "_classes",
            F.size("_words").cast("bigint").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
            (F.length("_rest") - F.length(_without(F.col("_rest"), SYMBOLS))).cast("bigint").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            _repeated_words("_words", "_bits", "_windows").cast("bigint").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def language_code(lang: Column) -> Column:
    """The code itself if it is two or three lower-case letters, else an empty string.

    This bounds the number of languages, and so of references, whatever the column holds.
    """
    return F.when(lang.rlike("^[a-z]{2,3}$"), lang).otherwise("")


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Per language code `_lang`: its `common` words, their `word_shares` and the `class_shares`.

    Counted over all words of all documents.  `common` are the most frequent ones;
    `word_shares` has one share more, that of all other words.
    """
    coded = docs.select(language_code(F.col(lang)).alias("_lang"), F.col(text).alias("_text"))
    classes = with_class_counts(coded, "_text").withColumn("_n", F.size(words(F.col("_text")))).groupBy("_lang").agg(
        F.array(*[F.sum(F.get("_classes", F.lit(i))) for i in range(len(CLASSES) + 2)]).alias("classes"), F.sum("_n").alias("total"))
    used = coded.select("_lang", F.explode(words(F.col("_text"))).alias("word"))
    order = Window.partitionBy("_lang").orderBy(F.desc("n"), F.asc("word"))
    common = used.groupBy("_lang", "word").agg(F.count("*").alias("n")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_WORDS) \
        .groupBy("_lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    return classes.join(common, "_lang").select(
        "_lang",
        F.col("top.word").alias("common"),
        F.concat(F.transform("top.n", lambda n: n / F.col("total")), F.array(1 - _total(F.col("top.n")) / F.col("total"))).alias("word_shares"),
        F.transform("classes", lambda n: n / _total(F.col("classes"))).alias("class_shares"))


def distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between two equally long arrays of shares."""
    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def bar(p: Column, q: Column) -> Column:
        return (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2

    return F.sqrt(F.greatest(F.aggregate(F.zip_with(shares, reference, bar), F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the base signals, `class_distance`, `word_distance` and `kept` to every document.

    Documents that fail the base rules are not kept and have no distances.  Ones whose
    language has no reference (none of its documents has a word) are judged by the base
    rules alone.  Columns of `docs` that bear the name of an added one are replaced.
    """
    added = ["class_distance", "word_distance", "kept"]
    plain = docs.drop(*added)
    measured = with_base_signals(plain, text).withColumn("_lang", language_code(F.col(lang))) \
        .join(F.broadcast(language_references(docs, text, lang)), "_lang", "left") \
        .withColumn("_found", F.when(~F.col("base_failed"), F.array_remove(
            F.transform("_words", lambda w: F.array_position("common", w)), F.lit(0).cast("bigint"))))
    n_words = F.greatest("n_words", F.lit(1))
    counts = [F.size("_found") - F.size(F.array_remove("_found", F.lit(i + 1).cast("bigint"))) for i in range(COMMON_WORDS)]
    shares = F.slice(F.array(*[n / n_words for n in counts]), F.lit(1), F.size("common"))
    measured = measured.withColumn("_shares", F.concat(shares, F.array(1 - F.size("_found") / n_words))) \
        .withColumn("_length", F.greatest(F.length(text), F.lit(1))).select(
            *[c for c in plain.columns if c not in BASE_SIGNALS], *BASE_SIGNALS,
            distance(F.transform("_classes", lambda n: n / F.col("_length")), F.col("class_shares")).alias("class_distance"),
            distance(F.col("_shares"), F.col("word_shares")).alias("word_distance"))
    near = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return measured.select(
        *[c for c in measured.columns if c not in added],
        *[F.when(~F.col("base_failed"), F.col(c)).alias(c) for c in added[:2]],
        (~F.col("base_failed") & F.coalesce(near, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base signals, distances from the document's language, and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    return judge(docs).select("doc_id", *BASE_SIGNALS, "kept", "class_distance", "word_distance")
