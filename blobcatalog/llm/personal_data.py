"""Personal data in texts: e-mail and network addresses, payment card and phone numbers.

Plain patterns find what is written in the usual form.  More generous ones propose further
spans, which may overlap: spelled-out addresses, numbers without a country code or with odd
separators.  Boosted trees judge each proposal by its format and the text around it, and it
is kept if the trees' score reaches its kind's threshold, the lowest at which 95 % of held-back
examples are right.  Spans of the plain patterns always stay.

Everything runs as column expressions.  Each distinct text is searched for its spans once,
and only the spans, with a few characters around them, are moved between machines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blobcatalog.operators.skew import salted_join
from blobcatalog.sources.storage import work_root
from blobcatalog.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# A run of characters is tried from its first one only, and never given back, so that long
# runs without a match take linear time.  \G lets a match start right behind the last one.
_LOCAL, _LABEL, _DIGITS = "[A-Za-z0-9._%+-]++", "[A-Za-z0-9-]++", "[0-9]++"
PLAIN = {
    "email": rf"(?:\G|(?<![A-Za-z0-9._%+-])){_LOCAL}@{_LABEL}(?:\.{_LABEL})++",
    "ip": rf"(?<![0-9]){_DIGITS}\.{_DIGITS}\.{_DIGITS}\.{_DIGITS}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OPEN, _CLOSE = r"\x20?[\[({<]", r"[\])}>]\x20?"
GENEROUS = {
    ("email",): rf"(?<![A-Za-z0-9._%+-]){_LOCAL}(?:(?:{_OPEN}(?:at|AT|@){_CLOSE}|\x20@\x20){_LABEL}"
                rf"(?:(?:\.|{_OPEN}(?:dot|DOT|\.){_CLOSE}|\x20dot\x20){_LABEL})++|\x20at\x20{_LABEL}(?:\x20dot\x20{_LABEL})++)",
    ("ip",): rf"(?<![0-9A-Za-z:.])(?:[0-9]{{1,3}}(?:(?:{_OPEN}(?:\.|dot){_CLOSE}|\x20dot\x20)[0-9]{{1,3}}){{3}}"
             r"|(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4})(?![0-9A-Za-z:])",
    ("card", "phone"): r"(?<![0-9A-Za-z+])\+?\(?[0-9](?:[\x20()./-]{0,3}[0-9]){6,18}(?![0-9A-Za-z])",
    ("card",): r"(?<![0-9A-Za-z])(?:[0-9]{12,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9A-Za-z])",
}
_LENGTHS = {"card": (12, 19), "phone": (7, 15)}  # digits that a proposal may have
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Words that speak for a kind when they stand before a span, and words that speak against all.
CUES = {
    "email": "mail|contact|write|correo|courriel|kontakt|adresse",
    "ip": "ip|ipv4|ipv6|host|server|login|client|address",
    "card": "card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte",
    "phone": "tel|phone|call|mobile|cell|fax|sms|whatsapp|telefon|handy|rufnummer|teléfono|móvil|téléphone|portable",
}
OTHER_CUES = "order|invoice|version|isbn|issn|pages?|no|nr|id|ref|total|sum|price|serial|tracking|population|on|from|mac|time|look"

# Made-up examples: whether they are personal data, the kind, and texts where each # stands for a digit
# and * for the one that makes a card number pass its check.
EXAMPLES = (
    (True, "phone", ("call me at (###) ###-####", "tel. 0## ### ## ##", "phone: ###-###-####", "mobile 0#### ######", "Telefon 0##/#######",
                     "fax (0##) #### ####", "whatsapp ### ### ####", "teléfono ### ## ## ##", "and (###) ###-#### or", "then ###-###-#### or",
                     "then +1 (###) ###-#### or", "and +## ## #### #### or")),
    (False, "phone", ("order no. ###-###-####", "isbn 978-#-###-#####-#", "invoice 20##-###-####", "total ### ### ###", "on 20##-0#-1# we",
                      "on 1#.0#.20## we", "id ########", "then ########## or", "version #.##.####.##", "price # ### ###", "ref ####-####-##",
                      "population ## ### ###", "then # ### ### of", "pages ####-####", "then 20##-1#-0# or")),
    (True, "card", ("card ####.####.####.####", "visa ####/####/####/####", "credit card: #### #### #### ####", "Karte ####-####-####-####",
                    "then ###############* or", "and ###############* or", "then #### #### #### ###* or", "and ####-####-####-###* or", "id ###############*")),
    (False, "card", ("tracking #### #### #### ####", "serial ################", "order ################", "then ############### or", "id ####-####-####-####")),
    (True, "email", ("mail k.lo## [at] site# [dot] com", "contact mia## (at) host#.org", "then jo## at site# dot net or", "write to ana_# @ host#.es",
                     "in 20## eva.k [at] haus [dot] de or", "my ### mail mia (at) haus.org", "#### write to jo at site dot net or")),
    (False, "email", ("look at page# dot dot", "total ## @ #.##", "price ### @ ##.##")),
    (True, "ip", ("server 1##[.]##[.]#[.]1##", "ip 2##(dot)##(dot)#(dot)##", "then 1## dot ## dot # dot ## or", "host 20#1:db8:85a#:##:8a2e:#370:7##4:1", "then fe80::#ab#:#:#c:###d or")),
    (False, "ip", ("mac 0#:1a:2b:#c:4d:#e", "time 1#:##:##:##", "then 0#:##:##:## or")),
)


def luhn(digits: Column) -> Column:
    """Whether a text of digits passes the check that payment card numbers end in."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def _proposals(texts: DataFrame) -> DataFrame:
    """`key, rule, kinds, start, end, hit, before, after` for every match in the distinct texts; key is the text's digest."""
    rules = [*(((kind,), p) for kind, p in PLAIN.items()), *GENEROUS.items()]

    def matches(rule: int, pattern: str) -> Column:
        # What stands between matches gives their places: there is one piece more than there are matches.
        pieces, hits = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        found = F.zip_with(pieces, hits, lambda piece, hit: F.struct(
            F.lit(rule).alias("rule"), F.length(piece).alias("gap"), F.right(piece, F.lit(24)).alias("before"),
            F.left(piece, F.lit(12)).alias("after"), hit.alias("hit")))
        return F.when(F.col("text").rlike(pattern), found).otherwise(F.array().cast("array<struct<rule:int,gap:int,before:string,after:string,hit:string>>"))

    found = texts.select(F.md5("text").alias("key"), F.posexplode(F.concat(*[matches(i, p) for i, (_, p) in enumerate(rules)])).alias("n", "m"))
    own = Window.partitionBy("key", "rule").orderBy("n")
    end = F.sum(F.col("gap") + F.coalesce(F.length("hit"), F.lit(0))).over(own)
    kinds = F.element_at(F.array(*[F.array(*map(F.lit, kinds)) for kinds, _ in rules]), F.col("rule") + 1)
    return found.dropDuplicates(["key", "n"]).select("key", "n", "m.*").select(
        "key", "rule", kinds.alias("kinds"), (end - F.length("hit")).alias("start"), end.alias("end"), "hit", "before",
        F.lead("after").over(own).alias("after")).where(F.col("hit").isNotNull())


def _plain_spans(proposals: DataFrame) -> DataFrame:
    """Matches of the plain patterns that also pass their kind's check."""
    kind, digits = F.col("kinds")[0], F.regexp_replace("hit", "[^0-9]", "")
    n = F.length(digits)
    right = F.when(kind == "email", True).when(kind == "ip", F.col("hit").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")) \
        .when(kind == "card", F.when(n.between(12, 19), luhn(digits)).otherwise(False)).otherwise(n.between(9, 15))
    return proposals.where(F.col("rule") < len(PLAIN)).where(right).select(
        "key", "start", "end", kind.alias("kind"), F.lit(True).alias("plain"), F.lit(1.0).alias("score"))


_FEATURES = ("email", "ip", "card", "phone", "length", "digits", "marks", "groups", "longest", "luhn", "zero", "bracket", "dots", "date", "cue", "other_cue", "unit")


def _with_features(proposals: DataFrame) -> DataFrame:
    """The generous patterns' matches, once for each kind they may be, with numbers on format and context."""
    hit, before, digits = F.col("hit"), F.lower("before"), F.regexp_replace("hit", "[^0-9]", "")
    groups = F.array_remove(F.split(hit, "[^0-9]+"), "")

    def cue(words: str) -> Column:
        return before.rlike(rf"(?U)\b(?:{words})\b")

    own_cue = F.lit(False)
    for kind, words in CUES.items():
        own_cue = F.when(F.col("kind") == kind, cue(words)).otherwise(own_cue)
    date = hit.rlike(r"^(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]|[0-3]?[0-9][./-][01]?[0-9][./-](?:19|20)[0-9]{2})(?![0-9])")
    values = {
        **{kind: F.col("kind") == kind for kind in KINDS},
        "length": F.length(hit), "digits": F.length(digits), "marks": F.length(F.regexp_replace(hit, "[0-9A-Za-z]", "")), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), "luhn": (F.length(digits) >= 12) & luhn(digits),
        "zero": digits.startswith("0"), "bracket": hit.contains("("), "dots": hit.contains("."), "date": date, "cue": own_cue,
        "other_cue": cue(OTHER_CUES), "unit": F.col("after").rlike(r"^\x20?(?:[%€$£]|(?:kg|km|eur|usd|px|pages)\b)"),
    }
    fits = F.lit(True)
    for kind, (least, most) in _LENGTHS.items():
        fits = fits & ((F.col("kind") != kind) | F.length(digits).between(least, most))
    return proposals.where(F.col("rule") >= len(PLAIN)).withColumn("kind", F.explode("kinds")).where(fits).withColumns(
        {c: F.coalesce(values[c].cast("double"), F.lit(0.0)) for c in _FEATURES})


@dataclass
class Detector:
    """Boosted trees that judge proposed spans, and the least score that each kind needs."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]

    def scored(self, proposals: DataFrame) -> DataFrame:
        rows = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(_with_features(proposals))
        return self.trees.transform(rows).withColumn("score", vector_to_array("probability")[1])

    def selected(self, proposals: DataFrame) -> DataFrame:
        least = F.element_at(F.create_map(*[F.lit(x) for pair in self.thresholds.items() for x in pair]), F.col("kind"))
        return self.scored(proposals).where(F.col("score") >= least).select("key", "start", "end", "kind", F.lit(False).alias("plain"), "score")


def made_examples(spark: SparkSession, copies: int = 120) -> DataFrame:
    """`text, kind, personal`: `copies` of each made-up example text, each with digits of its own."""
    forms = [(form, kind, personal) for personal, kind, texts in EXAMPLES for form in texts]
    rows = spark.createDataFrame(forms, "form string, kind string, personal boolean").crossJoin(spark.range(copies))
    digit = lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("form", "id", i), F.lit(10)).cast("string")).otherwise(c)
    text = F.array_join(F.transform(F.split("form", ""), digit), "")
    known = F.regexp_replace("text", "[^0-9]", "")
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: luhn(F.concat(known, d.cast("string"))))[0]
    return rows.select(text.alias("text"), "kind", "personal").withColumn(
        "text", F.when(F.col("text").contains("*"), F.replace("text", F.lit("*"), check.cast("string"))).otherwise(F.col("text")))


def train(examples: DataFrame, precision: float = 0.95) -> Detector:
    """A detector learnt from `text, kind, personal`: texts with one span each, and whether it is personal data of that kind.

    A fifth of the texts is held back to set the thresholds.  A kind without any threshold
    that reaches the precision gets none of its proposals accepted.
    """
    work_root(examples.sparkSession)
    labels = examples.groupBy(F.md5("text").alias("key"), F.col("kind").alias("own_kind")).agg(F.max("personal").alias("personal"))
    proposals = _with_features(_proposals(examples)).join(labels, "key")
    rows = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(proposals).select(
        "key", "kind", "features", ((F.col("kind") == F.col("own_kind")) & F.col("personal")).cast("double").alias("label")).coalesce(1).checkpoint()
    held_back = F.pmod(F.xxhash64("key"), F.lit(5)) == 0
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(rows.where(~held_back))
    scores = trees.transform(rows.where(held_back)).withColumn("score", F.floor(vector_to_array("probability")[1] * 100) / 100)
    down = Window.partitionBy("kind").orderBy(F.desc("score"))
    found = scores.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("label").alias("n")).select(
        "kind", "score", (F.sum("right").over(down) / F.sum("n").over(down)).alias("precision"))
    least = dict(found.where(F.col("precision") >= precision).groupBy("kind").agg(F.min("score")).collect())  # a row for each kind
    return Detector(trees, {kind: float(least.get(kind, 2.0)) for kind in KINDS})


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Every row's `doc_id` with `spans`, an array of `start, rank, end, kind, plain, score` in order of place.

    Places count characters from 0, and `end` is the first one behind the span.  `rank` is the
    kind's place in KINDS.  Of accepted proposals that overlap in a chain, the one with the best
    score stays, and none that overlaps a span of the plain patterns.  NULL and empty texts have
    no spans; NULL and repeated ids stay as they are.
    """
    work_root(docs.sparkSession)
    proposals = _proposals(docs.select("text")).checkpoint()  # small, and read by both ways of choosing
    spans = _plain_spans(proposals).unionByName(detector.selected(proposals))
    own = Window.partitionBy("key").orderBy("start", "end", "kind", "plain")
    apart = F.coalesce(F.col("start") >= F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    spans = spans.withColumn("apart", apart.cast("int")).withColumn("chain", F.sum("apart").over(own))
    best = Window.partitionBy("key", "chain").orderBy(F.desc("plain"), F.desc("score"), F.desc(F.col("end") - F.col("start")), "start", "kind")
    spans = spans.withColumn("place", F.row_number().over(best)).where(F.col("plain") | (F.col("place") == 1))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    by_text = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind", "plain", "score"))).alias("spans"))
    rows = docs.select("doc_id", F.md5("text").alias("key"))
    return salted_join(rows, by_text, "key", salt_by="doc_id").select(
        "doc_id", F.coalesce("spans", F.array().cast(by_text.schema["spans"].dataType)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: plain spans counted by kind and as a digest, and all spans."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = find_personal_data(docs, train(made_examples(spark)))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
