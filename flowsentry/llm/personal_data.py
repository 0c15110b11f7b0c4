"""Personal data in texts: known formats, and further spans chosen by boosted trees.

Patterns with checks find e-mail and IP addresses, card and phone numbers.
Loose generators propose more spans, which may overlap: anything around an at
sign and any long run of digits.  Gradient-boosted trees judge each by its
format and the words before it.  They learn from labelled spans: addresses and
phone numbers in loose formats on one side, and dates, amounts, versions and
the like on the other.  The score from which a span counts is set on spans that
the trees weren't fitted on, so that few ordinary ones pass.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.spans import SPAN, let, match_spans, ordered, outside, span_text
from flowsentry.llm.store import read, stored

_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "address", "number"]
#: Generators of further candidates.
ADDRESS = r"(?<!\S)[^\s@]{1,64}?(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@]{1,255}+"
NUMBER = r"(?<![0-9])[0-9(][\x20().0-9/-]{6,40}[0-9](?![0-9])"
CUES = {"call": "tel|phone|fon|call|mobile|fax|llam", "mail": "mail|correo|courriel|contact|write", "card": "card|visa|karte|carte|tarjeta|iban|account", "host": "ip|host|server|address"}
#: Candidates that the trees are fitted and calibrated on, at most.
SAMPLE_ROWS = 20_000
#: Share of ordinary candidates that may pass in calibration.
FALSE_SHARE = 0.001
#: In the samples a # stands for any digit, N for one from 1 to 9, w for a word and h for a host name.
LOOSE_ADDRESSES = ["w.w [at] h", "w(at)h", "w[at]h", "w.w(at)h", "w## (at) h", "w_w [at] h", "ü.w@h", "w.é@h,"]
LOOSE_NUMBERS = ["0N# #######", "0N##/######", "0N##-#######", "(0N#) ####-###", "(N##) N##-####", "N##-N##-####", "N##.N##.####", "N## N## ####", "1 (N##) N##-####", "1-N##-N##-####", "00N# N## #######", "0N ## ## ## ##", "0N## ### ## ##", "0N#########"]
ORDINARY_ADDRESSES = ["w@w", "w@N.#.#", "w@N#.#.#", "w@N.##.##", "w@N#.#", "w@Nx.w", "w@#", "N#@N.##", "w (at) w", "w [at] w", "w(at)w", "w/w@vN", "w@w:", "N@w", "w@{w}"]
ORDINARY_NUMBERS = ["20##-0N-1#", "19##-1#-0N", "0N/1#/20##", "1#.0N.20##", "19##-20##", "19## - 19##", "19##/20##", "20##-0N-1# 1#", "N#######", "N#########", "N###############", "N ### ###", "N## ### ###", "N.#########", "N##.######",
                    "0.#########", "N#.#.#####", "N.#.#.####", "978-N-##-######-#", "978N#########", "N-# N-# N-#", "N## - N##", "20##0N1#", "20##0N1#1#0###", "N## (20##) N##", "N##.N##.N##.N##"]
SAMPLE_WORDS = "anna miller info the peter garcia office lee from mario schmidt team image rate sales petit robin version support jean user lopez data kim".split()
SAMPLE_HOSTS = ["example.com", "mail.example.org", "firma-example.de", "example.co.uk", "correo.example.es", "uni.example.edu", "example.fr", "mail3.example.net"]
SAMPLE_CUES = ["call ", "phone: ", "Tel. ", "mobile ", "fax ", "contact ", "write to ", "mail: "]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of card numbers."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d)
    parts = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(parts, doubled), F.lit(0), lambda total, x: total + x) % 10 == 0


def labelled_samples(n: int = 18_000, seed: int = 7) -> list[tuple[tuple, float]]:
    """Pairs (span, label), a third of them personal, in loose formats and with words before them."""
    draw = random.Random(seed)
    fill: dict[str, Callable[[], str]] = {"#": lambda: draw.choice("0123456789"), "N": lambda: draw.choice("123456789"), "w": lambda: draw.choice(SAMPLE_WORDS), "h": lambda: draw.choice(SAMPLE_HOSTS)}
    out = []
    for k in range(n):
        personal, address = k % 3 == 0, k % 2 == 0
        forms = (LOOSE_ADDRESSES if address else LOOSE_NUMBERS) if personal else (ORDINARY_ADDRESSES if address else ORDINARY_NUMBERS)
        value = "".join(fill[c]() if c in fill else c for c in draw.choice(forms))
        words = " ".join(draw.choices(SAMPLE_WORDS, k=3)) + draw.choice([" ", " ", ". ", ", ", ": ", "\n"])
        before = (words + draw.choice(SAMPLE_CUES) if draw.random() < (0.3 if personal else 0.03) else words)[-24:]
        out.append((("address" if address else "number", 0, len(value), value, before), float(personal)))
    return out


def find_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, base, candidates): checked spans of the known formats, and proposals outside them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    part_fits = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
    small = lambda part: part_fits(part) & (F.right(F.concat(F.lit("000"), part), F.lit(3)).cast("int") <= 255)
    base = F.concat(
        match_spans(text, EMAIL, "email", "@"),
        F.filter(match_spans(text, IP, "ip"), lambda s: F.forall(F.split(s["value"], r"\."), small)),
        F.filter(match_spans(text, CARD, "card"), lambda s: let(_digits(s["value"]), lambda d: F.length(d).between(16, 19) & luhn_valid(d))),
        F.filter(match_spans(text, PHONE, "phone", "+"), lambda s: F.length(_digits(s["value"])).between(8, 15)))
    proposed = F.concat(match_spans(text, ADDRESS, "address"), match_spans(text, NUMBER, "number"))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), let(F.struct(base.alias("base"), proposed.alias("proposed")), lambda x: F.struct(
        x["base"].alias("base"), outside(x["proposed"], x["base"]).alias("candidates"))).alias("found"))
    return stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.base", "found.candidates"), "personal-spans")


def candidate_features(spans: DataFrame) -> DataFrame:
    """``spans`` (span) with a vector of format and context features."""
    value, before = F.col("span.value"), F.lower("span.before")
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / F.length(value)
    columns = {
        "length": F.length(value), "digits": F.length(_digits(value)), "digit_share": share("[^0-9]"), "letter_share": share("[^A-Za-z]"), "blank_share": share("[^ ]"), "dot_share": share("[^.]"), "dash_share": share("[^-]"),
        "at": F.contains(value, F.lit("@")).cast("int"), "plus": F.startswith(value, F.lit("+")).cast("int"), "groups": F.size(F.split(value, "[^A-Za-z0-9]+")),
        "host": value.rlike(r"[A-Za-z0-9-]\.[A-Za-z]{2,}\W*$").cast("int"), "leads": value.rlike(r"^(?:\(|0[0-9])").cast("int"), "date": value.rlike(r"\b(?:19|20)[0-9]{2}\b").cast("int"),
        "last_group": F.length(F.regexp_extract(value, "[0-9]*$", 0)), "word_before": before.rlike(r"[a-z0-9]$").cast("int")} | {f"cue_{k}": before.rlike(rf"\b(?:{words})").cast("int") for k, words in CUES.items()}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(spans.withColumns({k: v.cast("double") for k, v in columns.items()})).drop(*columns)


def _scores(spans: DataFrame, model) -> DataFrame:
    return model.transform(candidate_features(spans)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))


def find_personal_data(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, base, spans) for every row: the known formats, and these with the chosen candidates.

    ``labelled`` (span, label) trains the trees; without it, the built-in
    samples do.  If spans of either label are missing there is nothing to
    learn, and only known formats are returned.
    Null and empty texts have no spans.
    """
    found = find_spans(docs)
    if labelled is None:
        labelled = docs.sparkSession.createDataFrame(labelled_samples(), f"span {SPAN}, label double")
    order = F.xxhash64("span.value", "span.before")
    sample = stored(labelled.orderBy(order, "span.start", "label").limit(SAMPLE_ROWS).withColumn("fold", F.pmod(order, F.lit(3))), "labelled-spans")
    chosen = None
    if sample.where("fold > 0").select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(candidate_features(sample.where("fold > 0")))
        bar = _scores(sample.where("fold = 0 and label = 0"), model).agg(F.percentile("score", F.lit(1 - FALSE_SHARE))).first()[0]
        chosen = (_scores(found.select("row", F.explode("candidates").alias("span")), model).where(F.col("score") > max(bar or 0.0, 0.5))
                  .groupBy("row").agg(F.collect_list("span").alias("chosen")))
    rows = found.join(chosen, "row", "left") if chosen is not None else found.withColumn("chosen", F.lit(None).cast(found.schema["base"].dataType))
    more = F.coalesce("chosen", F.slice("base", 1, 0))
    return rows.select("doc_id", ordered(F.col("base"), KINDS, by_kind=True).alias("base"), ordered(F.concat("base", more), KINDS, by_kind=True).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by format, a checksum of the known formats' spans, and all spans."""
    found = find_personal_data(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
