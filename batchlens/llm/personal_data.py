"""Personal data in texts: fixed forms, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers are matched by
their form. Together with long random strings they seed a bootstrap: words
that stand before known identifiers become patterns, a pattern is scored by
the share of its finds that are known, and what trusted patterns find becomes
known in turn. After a few rounds the trusted patterns mark identifiers that
no fixed form describes, such as keys, tokens and account numbers.

Texts are read once. The rounds work on a table of the few strings that look
like identifiers, counted per pattern and value before they are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.session import shared_dir

_LOCAL = "A-Za-z0-9._%+-"
#: The fixed forms, in the order in which results list them. Each finds the leftmost matches that
#: don't overlap; a match can't start inside a run of characters that has failed already.
FORMS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match of a form holds: texts without it aren't searched.
_NEEDS = {"email": "@", "phone": "+"}
#: Strings that may be identifiers: at least six characters with a digit among them.
CANDIDATE = r"(?<![\p{L}\p{N}_@.+-])(?=[\p{L}_@.+-]*+[0-9])[\p{L}\p{N}_@.+-]{6,}+"
#: Strings too long and mixed to be words: seeds besides the fixed forms.
RANDOM_STRING = r"^(?=.*[0-9])(?=.*[A-Za-z])[0-9A-Za-z]{32,}$"
ROUNDS = 3
#: A trusted pattern has so many different finds, and this share of them known.
MIN_VALUES, MIN_KNOWN = 3, 0.6


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check-sum of payment cards."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(F.filter(each, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _located(text: str, pattern: str, found: str) -> Column:
    """The matches in ``found`` as structs (start, end, value, before), from the lengths of the text between them;
    ``before`` is the text that ends where the match starts."""
    gaps = F.split(text, pattern, -1)
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"),
                     F.array().cast("array<struct<start:int,end:int,value:string,before:string>>").alias("spans"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        before = F.right(F.concat(a["tail"], F.right(x["gap"], F.lit(60))), F.lit(60))
        span = F.struct(start.alias("start"), (start + F.length(x["value"])).alias("end"), x["value"].alias("value"), before.alias("before"))
        return F.struct((start + F.length(x["value"])).alias("at"), F.right(F.concat(before, x["value"]), F.lit(60)).alias("tail"),
                        F.concat(a["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, begin, step, lambda a: a["spans"])).otherwise(begin["spans"])


def fixed_forms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, text_hash, email, ip, card, phone, candidates): arrays of (start, end, value, before) per text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = {k: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in (FORMS | {"candidates": CANDIDATE}).items()}
    found = {k: F.when(F.contains("text", F.lit(_NEEDS[k])), v).otherwise(F.array().cast("array<string>")) if k in _NEEDS else v for k, v in found.items()}
    rows = rows.select("doc_id", "text", *[v.alias(f"{k}_found") for k, v in found.items()])
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), *[_located("text", p, f"{k}_found").alias(k) for k, p in (FORMS | {"candidates": CANDIDATE}).items()])
    return rows.withColumns({k: F.filter(k, lambda s: _valid(k, s["value"])) for k in FORMS})


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The contexts that identify: rows (context,) from mentions (context, value, seed).

    Each round scores patterns by their known values and values by their
    trusted patterns; both are counted over the whole corpus.
    """
    edges = mentions.groupBy("context", "value").agg(F.max("seed").alias("known")).checkpoint()
    for k in range(rounds):
        scored = edges.groupBy("context").agg(F.count("*").alias("n"), F.sum(F.col("known").cast("int")).alias("n_known"))
        trusted = scored.where((F.col("n") >= MIN_VALUES) & (F.col("n_known") >= MIN_KNOWN * F.col("n"))).select("context")
        if k + 1 < rounds:
            discovered = edges.join(trusted, "context", "left_semi").select("value").distinct().withColumn("new", F.lit(True))
            edges = edges.join(discovered, "value", "left").select("context", "value", (F.col("known") | F.coalesce("new", F.lit(False))).alias("known")).checkpoint()
    return trusted


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and arrays email, ip, card, phone and id of (start, end) spans.

    Offsets count characters, end exclusive. ``id`` holds what contexts
    discovered outside the fixed forms. Null and empty texts have no spans.
    Rows that repeat an id and its text have the same spans.
    """
    shared_dir(docs.sparkSession)
    rows = fixed_forms(docs, id_col, text_col).checkpoint()
    inside = reduce(lambda a, b: a | b, (F.exists(k, lambda s: (s["start"] < F.col("c.end")) & (F.col("c.start") < s["end"])) for k in FORMS))
    # Contexts are the last word and the last two words before the string, in lower case and without quotes.
    before = F.regexp_replace(F.lower("c.before"), r"[\"'`(\[{<]+$", "")
    contexts = F.array(*[F.regexp_replace(F.regexp_extract(before, p, 1), r"\s+", " ") for p in (r"(\S+)\s*$", r"(\S+\s+\S+)\s*$")])
    mentions = (rows.select("doc_id", "text_hash", *FORMS, F.explode("candidates").alias("c"))
                .select("doc_id", "text_hash", "c.start", "c.end", F.xxhash64("c.value").alias("value"), contexts.alias("contexts"),
                        inside.alias("fixed"), F.col("c.value").rlike(RANDOM_STRING).alias("random"))
                .withColumn("seed", F.col("fixed") | F.col("random")))
    in_context = mentions.select("value", "fixed", "seed", F.explode(F.array_distinct("contexts")).alias("context")).where("context <> ''")
    # A value that is known from one place is marked at all others too.
    known = (in_context.where("not fixed").join(trusted_patterns(in_context), "context", "left_semi").select("value")
             .union(mentions.where("random and not fixed").select("value")).distinct())
    discovered = (mentions.where("not fixed").join(known, "value", "left_semi").select("doc_id", "text_hash", "start", "end").distinct()
                  .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("id"))
                  .withColumnsRenamed({"doc_id": "found_in", "text_hash": "found_hash"}))
    joined = rows.join(discovered, rows["doc_id"].eqNullSafe(discovered["found_in"]) & (rows["text_hash"] == discovered["found_hash"]), "left")
    spans = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in FORMS]
    return joined.select("doc_id", *spans, F.coalesce("id", F.array().cast("array<struct<start:int,end:int>>")).alias("id"))


def _listed(kinds: list[str]) -> Column:
    parts = [F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"].cast("string"), s["end"].cast("string"))) for k in kinds]
    return F.array_join(F.concat(*parts), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts by form, a digest of those spans, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in FORMS],
                        F.sha2(_listed(list(FORMS)), 256).alias("base_sha256"), _listed([*FORMS, "id"]).alias("spans"))
