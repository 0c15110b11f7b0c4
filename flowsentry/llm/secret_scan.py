"""Secrets in texts: known formats, and random strings told apart by Markov models.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Further long unbroken strings are scored by two character models,
one of random strings and one of ordinary identifiers: the log-likelihood
ratio of their letter-to-letter transitions says which fits better.  Both
models are counts of labelled samples, smoothed by one: strings drawn from the
alphabets that keys are written in, and names, paths and numbers put together
from common words, with the long words of the texts themselves.
"""

from __future__ import annotations

import math
import random
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.spans import let, match_spans, ordered, outside, span_text
from flowsentry.llm.store import read, stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ["assign", "access", "hex", "random"]
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
#: A string is random if that model is a million times as likely.
LEAST_RATIO = math.log(1e6)
#: Keys are written in hexadecimal digits, base32, base62 and the two forms of base64.
KEY_ALPHABETS = ["0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_letters + string.digits,
                 string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_"]
#: Common parts of names and paths in several languages.
NAME_WORDS = """
    abstract access account action active address after all application archive area argument array article assets attribute author available average background balance base before begin block board body
    book border bottom branch browser buffer build business button cache calendar call camera campaign cancel card category center change channel character check child city class clean client close cloud
    code collection color column command comment common community company complete component config connection contact container content context control convert copy count country create current customer
    daily dashboard data database date debug default delete delivery description design desktop detail development device dialog different digital directory display document domain download driver dynamic
    edit education element email empty enable encoding energy engine english entry environment error event example exception execute expected export extension external factory failed family feature field
    file filter final find first flag folder font footer force format forward found frame friend from function future gallery game general generate global google graph green group guide handler hardware
    header health height hello hidden history home hotel house http https icon identifier image import index information initial input install instance integer interface internal international invalid item
    java javascript join journal json keyboard keyword label language large last latest layout learning left length level library license light limit line linux list listener live load local location lock
    logger login long machine main make manager manual map market match maximum media member memory menu message method middle minimum mobile mode model module money month mouse multiple music name native
    network never news next node normal note notification number object office online open operation option order original other output overview owner package page panel parameter parent parse party password
    path pattern payment people performance permission person phone photo picture platform player plugin point policy popular position post power prefix present press previous price primary print private
    process product profile program project property protocol provider public python quality query question queue quick random range rating reader ready record reference region register release remote remove
    render report request require research reset resource response result return review right root route sample save scale schedule school science screen script scroll search second section secure select
    server service session setting shared shipping shop short simple single site size small social software solution sort source space special sport standard start state static status storage store story
    stream street string structure student style submit success summary support switch symbol sync system table target task team technology template test text theme thread thumbnail ticket time title today
    token toolbar topic total track training transaction transfer travel tree type uint undefined unique unit university unknown update upload user usr valid value variable vector vehicle version video view
    virtual visible visit volume wait warning watch water weather web week weight welcome white widget width window with without woman word work world wrapper write year young zone
    arbeit aufgabe beispiel bereich bundes deutsch einstellung entwicklung ergebnis gesellschaft gesundheit geschichte haus jahr kinder leistung menschen nachricht schule sicherheit stadt straße verein
    versicherung verwaltung wirtschaft zeitung zukunft actualidad ayuda calidad ciudad ejemplo empresa gobierno historia mundo noticias nuevo persona producto servicio trabajo usuario accueil actualite
    avantage boutique chambre conseil developpement entreprise francais gestion jeunesse journee maison monde nouvelle politique recherche reseau utilisateur ville voyage""".split()
SAMPLES = 3000


def key_samples(seed: int = 1) -> list[str]:
    """``SAMPLES`` random strings, as many of each key alphabet."""
    draw = random.Random(seed)
    return ["".join(draw.choices(KEY_ALPHABETS[k % len(KEY_ALPHABETS)], k=draw.randint(20, 64))) for k in range(SAMPLES)]


def name_samples(seed: int = 1) -> list[str]:
    """Ordinary long strings: names in all usual spellings, paths, dates, numbers and rulers."""
    draw = random.Random(seed)
    number = lambda: draw.choice([str(draw.randint(0, 99)), str(draw.randint(1950, 2049)), f"{draw.randint(1950, 2049)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}", str(draw.randint(0, 10 ** 10))])
    spellings = [lambda w: "_".join(w), lambda w: "-".join(w), lambda w: "/".join(w), lambda w: "".join(w), lambda w: "_".join(w).upper(), lambda w: "".join(w).upper(), lambda w: "-".join(w).title(),
                 lambda w: "".join(x.title() for x in w), lambda w: w[0] + "".join(x.title() for x in w[1:]), lambda w: "/" + "/".join(w[:-1]) + "/" + "_".join(w[-2:]), lambda w: "=".join(w), lambda w: "+".join(w)]
    out = []
    for k in range(4 * SAMPLES):
        words = draw.choices(NAME_WORDS, k=draw.randint(3, 6))
        if k % 3 == 0:
            words.insert(draw.randint(1, len(words)), number())
        out.append(spellings[k % len(spellings)](words))
    return out + ["".join(draw.choices(string.digits, k=30)) for _ in range(SAMPLES // 4)] + [c * 40 for c in "+/_=-.xX0" for _ in range(20)]


def find_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, base, strings): spans of the known formats, and other long strings outside them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assigned = F.filter(match_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8)
    base = F.concat(assigned, match_spans(text, ACCESS, "access", "AKIA"), match_spans(text, HEX, "hex"))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), let(F.struct(base.alias("base"), match_spans(text, LONG_STRING, "random").alias("strings")), lambda x: F.struct(
        x["base"].alias("base"), outside(x["strings"], x["base"]).alias("strings"))).alias("found"))
    return stored(found.select("doc_id", "found.base", "found.strings"), "secret-spans")


def ordinary_strings(found: DataFrame) -> DataFrame:
    """(value, secret): the texts' own long strings that are made of letters alone."""
    return (found.select(F.explode("strings").alias("s")).where(r"s.value rlike '^[A-Za-z]?[a-z]+([_-][A-Za-z]?[a-z]+)*$'")
            .select(F.col("s.value").alias("value"), F.lit(False).alias("secret")).distinct())


def _pairs(values: Iterable[str], secret: bool) -> Counter:
    return Counter((secret, a + b) for value in values for a, b in zip(value, value[1:]))


def fit_ratios(samples: DataFrame, known: Counter | None = None) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of neighbouring characters.

    ``known`` has counts by (secret, pair) of further samples.
    """
    pairs = (samples.select("secret", F.split("value", "").alias("c")).select("secret", F.explode(F.expr("zip_with(slice(c, 1, size(c) - 1), slice(c, 2, size(c)), (a, b) -> concat(a, b))")).alias("pair"))
             .groupBy("secret", "pair").count().where(F.length("pair") == 2).collect())
    counts = Counter({(r["secret"], r["pair"]): r["count"] for r in pairs}) + (known or Counter())
    ratios = []
    for a in ALPHABET:
        totals = [sum(counts.get((secret, a + b), 0) for b in ALPHABET) + len(ALPHABET) for secret in (True, False)]
        ratios += [math.log((counts.get((True, a + b), 0) + 1) / totals[0]) - math.log((counts.get((False, a + b), 0) + 1) / totals[1]) for b in ALPHABET]
    return ratios


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the string's transition ratios."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    places = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    return let(places, lambda p: F.aggregate(F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p)), lambda a, b: F.when((a >= 0) & (b >= 0), F.get(table, a * len(ALPHABET) + b)).otherwise(0.0)),
                                             F.lit(0.0), lambda total, x: total + x))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """(doc_id, base, secrets) for every row: the known formats, and these with the random strings.

    ``samples`` (value, secret) trains the models; without it, drawn keys and
    ordinary strings do.  Null and empty texts have no spans.
    """
    found = find_spans(docs)
    ratios = fit_ratios(ordinary_strings(found), _pairs(key_samples(), True) + _pairs(name_samples(), False)) if samples is None else fit_ratios(samples)
    random = F.filter("strings", lambda s: log_ratio(s["value"], ratios) >= LEAST_RATIO)
    return found.select("doc_id", ordered(F.col("base"), KINDS, by_kind=False).alias("base"), ordered(F.concat("base", random), KINDS, by_kind=False).alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by format, a checksum of the known formats' spans, and all spans."""
    found = find_secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
