"""Personal data in texts and the terms that give it away, in DataFrame operations only.

Patterns find e-mail addresses, IP addresses, card numbers, phone numbers and credentials.
Each distinct value is a protected entity.  A term that keeps standing in the
same documents as one entity may reveal it even where the entity itself is
masked.  How strongly is estimated from the corpus: the pointwise mutual
information of term and entity, as a share of the information that the entity
itself carries, is 1 for a term that occurs only with it and 0 for an unrelated
one.  Few observations discount it: any rare word of the only document with an
entity would else seem to reveal it.  Terms at or over the threshold are masked
too, in the documents that mention the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kavel.llm.frames import documents, keyed, plain_id, stored
from kavel.llm.line_dedup import computed

# Possessive forms of plain patterns: the same matches without backtracking, so long runs cost linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Access key ids, tokens with a known prefix, headers of private keys, and values given to a name like "password".
SECRET = (r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36,}+"
          r"|-----BEGIN (?:[A-Z]++ ){0,3}PRIVATE KEY-----"
          r"|(?i:password|passwd|pwd|secret|api[_-]?key|access[_-]?key|token)[\x20]?[=:][\x20]?"
          r"(?=[^\s0-9]{0,64}[0-9])[^\s,;]{8,}+)")
#: Each kind with its pattern and a quick test that every text with a match passes.
KINDS = (("email", EMAIL, lambda t: F.contains(t, F.lit("@"))),
         ("ip", IP, lambda t: t.rlike(r"[0-9]\.[0-9]")),
         ("card", CARD, lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")),
         ("phone", PHONE, lambda t: F.contains(t, F.lit("+"))),
         ("secret", SECRET, lambda t: t.rlike(SECRET)))
TERM = "term"
ORDER = [name for name, _, _ in KINDS] + [TERM]
#: The kinds that are personal data by their form alone.
PERSONAL = ORDER[:4]
#: Words in a run by which copies of a text are known.
RUN = 3


def located(texts: DataFrame, kinds: list[tuple[str, Column, Column]]) -> DataFrame:
    """``(id, kind, start, end, hit)`` of all matches; positions count characters from 0.

    ``kinds`` gives names, patterns and tests.  The text between matches gives
    the positions: a running sum over them and the matches before.
    """
    found = F.array(*(F.struct(
        F.lit(name).alias("kind"), F.when(test, F.split("text", pattern, -1)).alias("gaps"),
        F.when(test, F.regexp_extract_all("text", pattern, F.lit(0))).alias("hits")) for name, pattern, test in kinds))
    hits = texts.select("id", F.inline(found)).where(F.size("hits") > 0)
    each = F.transform("hits", lambda hit, i: F.struct(
        i.alias("i"), F.length(F.get("gaps", i)).alias("gap"), hit.alias("hit")))
    rows = hits.select("id", "kind", F.inline(each)).dropDuplicates(["id", "kind", "i"])
    so_far = Window.partitionBy("id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("hit")).over(so_far)
    return rows.select("id", "kind", (end - F.length("hit")).alias("start"), end.alias("end"), "hit")


def entities(texts: DataFrame) -> DataFrame:
    """The matches of all kinds that are valid: IP parts up to 255, card check digits, lengths of numbers."""
    rows = located(texts, [(name, F.lit(pattern), test(F.col("text"))) for name, pattern, test in KINDS])
    digits = F.regexp_replace("hit", "[^0-9]", "")
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    valid = {"email": F.lit(True), "ip": F.col("hit").rlike(rf"^{part}(?:\.{part}){{3}}$"),
             "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits), "phone": F.length(digits).between(8, 15),
             "secret": F.lit(True)}
    kind = F.col("kind")
    return rows.where(F.coalesce(*(F.when(kind == name, test) for name, test in valid.items())))


def words(text: Column) -> Column:
    """The words in lower case, without those of e-mail addresses."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.regexp_extract_all(F.lower(plain), F.lit(r"\p{L}++"), F.lit(0))


def least_run(seed: int) -> Column:
    """The least hash among the runs of ``words``; texts that are copies but for some words mostly share it."""
    last = F.greatest(F.lit(0), F.size("words") - RUN)
    return F.array_min(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        F.lit(seed), *(F.get("words", i + j) for j in range(RUN)))))


def revealing_terms(texts: DataFrame, mentions: DataFrame, threshold: float) -> DataFrame:
    """``(kind, hit, term, disclosure)`` of the terms that reveal an entity.

    Copies of one text are one observation.  A single one halves the score, and
    each further one leaves a quarter of the doubt.
    """
    sure = lambda observed: 1 - 2 * F.pow(F.lit(0.25), observed)
    own = mentions.select("id", "kind", "hit").distinct()
    # An entity has as many observations as documents at most; where these can't reach the threshold, no term can.
    known = own.groupBy("kind", "hit").agg(F.count("*").alias("with_entity")).where(
        sure(F.col("with_entity")) >= threshold)
    known = stored(known, "known_entities")
    own = own.join(known.select("kind", "hit"), ["kind", "hit"])
    spoken = texts.join(own.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).select(
        "id", computed(words=words(F.col("text"))))
    spoken = stored(spoken.select("id", F.array_distinct("words").alias("terms"), least_run(1).alias("a"),
                                  least_run(2).alias("b")), "texts_with_entities")
    pairs = own.join(spoken, "id").select("kind", "hit", "a", "b", F.explode("terms").alias("term")).groupBy(
        "kind", "hit", "term").agg(F.count("*").alias("both"), F.least(
            F.countDistinct("a"), F.countDistinct("b")).alias("observed"))
    terms = texts.select(F.explode(F.array_distinct(words(F.col("text")))).alias("term")).groupBy("term").agg(
        F.count("*").alias("with_term"))
    total = texts.agg(F.count("*").alias("total"))
    counted = pairs.join(known, ["kind", "hit"]).withColumn("sure", sure(F.col("observed")))
    # The share is 1 at most, so most chance neighbours go before the larger join.
    counted = counted.where(F.col("sure") >= threshold).join(terms, "term")
    counted = counted.withColumn("total", F.lit(total.first()["total"]))
    shared = F.log(F.col("total") * F.col("both") / F.col("with_term") / F.col("with_entity"))
    own_information = F.log(F.col("total") / F.col("with_entity"))
    return counted.select("kind", "hit", "term", F.when(
        own_information > 0, F.col("sure") * shared / own_information).alias("disclosure")).where(
        F.col("disclosure") >= threshold)


def personal_spans(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The spans of personal data in each whole text and of the terms that reveal it.

    Returns ``doc_id, spans``, an array of ``kind, start, end`` by kind (email,
    ip, card, phone, secret, term) and start; positions count characters from 0 and
    ``end`` is exclusive.  A null or empty text has no spans.  A null id counts
    as the smallest id, rows repeated with their id are one document, other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = keyed(docs, id_column, text_column)
    mentions = stored(entities(texts), "personal_data")
    revealing = revealing_terms(texts, mentions, threshold)
    named = stored(mentions.join(revealing, ["kind", "hit"]).groupBy("id").agg(
        F.array_join(F.array_sort(F.collect_set("term")), "|").alias("terms")), "revealing_terms")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), "terms", F.lit(r")(?![\p{L}\p{N}])"))
    terms = located(texts.join(named, "id"), [(TERM, pattern, F.lit(True))])
    columns = ("id", "kind", "start", "end")
    place = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    spans = mentions.select(*columns).union(terms.select(*columns)).groupBy("id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind"))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
    return texts.select("id").join(spans, "id", "left").select(
        plain_id(), F.coalesce("spans", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """A text with every span replaced by its kind in angle brackets; overlapping spans give one mask."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].cast("int").alias("start"), (-s["end"]).cast("int").alias("back"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        apart = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                         F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.when(s["start"] >= done["at"], apart).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], -s["back"]).alias("at"))

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(by_place, begin, add, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of the personal data of each kind and the places of all spans."""
    found = personal_spans(documents(spark, folder))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *map(of, PERSONAL),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(PERSONAL))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), of("secret"), of(TERM),
                        F.size("spans").cast("long").alias("n_spans"))
