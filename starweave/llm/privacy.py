"""Finding personal data, and the words that give it away.

Addresses and numbers are found by their shape.  A word beside one can reveal it
too: if most uses of the word in the whole corpus lie next to one protected
entity, a reader who sees the word can guess the entity.  Entities are the values
themselves and, of mail addresses, the person and the domain, which recur in
different addresses.  Corpus counts give the probability of the entity given the
word; words that leave a reader no more than a stated number of bits to guess are
treated like the value itself, wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.statistics import bind

_LOCAL, _OCTET = "A-Za-z0-9._%+-", "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Possessive repeats and a start at the first character of a run keep matching linear on long runs.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
REACH = 60
#: Uses away from the entity that are added to those seen, so that few uses tell less than many.
UNSEEN = 1
#: Words that are sought in all texts at once.
BLOCK_WORDS = 50_000
_PLACES = "array<struct<start:long,end:long>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def term(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    figures = F.array_remove(F.split(F.reverse(_digits(value)), ""), "")
    return F.aggregate(F.transform(figures, term), F.lit(0), lambda a, b: a + b) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": lambda value: F.when(F.length(_digits(value)) <= 19, _luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern in order, as structs of start, end (code points) and value."""
    def placed(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
        empty = F.array().cast("array<struct<start:long,end:long,value:string>>")

        def add(done: Column, item: Column) -> Column:
            start = F.coalesce(F.try_element_at(done, F.lit(-1)).end, F.lit(0)) + item.gap
            return F.concat(done, F.array(F.struct(
                start.cast("long").alias("start"), (start + F.length(item.value)).cast("long").alias("end"),
                item.value.alias("value"))))
        pairs = F.zip_with(found, F.slice(between, 1, F.size(found)),
                           lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        return F.when(F.size(found) == 0, empty).otherwise(F.aggregate(pairs, empty, add))

    return bind(F.regexp_extract_all(text, pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0)), placed)


def personal_data(text: Column) -> Column:
    """Spans (kind, start, end, value) of addresses and numbers, by kind and start."""
    def of(kind: str) -> Column:
        return F.transform(F.filter(matches(text, PATTERNS[kind]), lambda m: VALID[kind](m.value)), lambda m: F.struct(
            F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end"), m.value.alias("value")))
    return F.concat(*[of(kind) for kind in PATTERNS])


def _entities(span: Column) -> Column:
    """What words can reveal: the value and, of a mail address, the person and the domain."""
    value = F.lower(span.value)
    return F.when(span.kind == "email", F.array(
        value, F.concat(F.substring_index(value, "@", 1), F.lit("@")), F.concat(F.lit("@"), F.substring_index(value, "@", -1))
    )).otherwise(F.array(value))


def _beside(text: Column, span: Column) -> Column:
    """Whole words within ``REACH`` characters of a span: lower-case value, start and end."""
    def within(part: Column, start: Column) -> Column:
        return F.transform(matches(part, r"\p{L}+"), lambda m: F.struct(
            F.lower(m.value).alias("term"), (start + m.start).alias("start"), (start + m.end).alias("end")))

    def cut(start: Column, length: int | Column, broken: str, partly: Column) -> Column:
        part = F.substring(text, (start + 1).cast("int"), F.lit(length).cast("int"))
        return F.when(partly, F.regexp_replace(part, broken, "")).otherwise(part)  # without a word that the edge breaks
    first = F.greatest(span.start - REACH, F.lit(0))
    before = cut(first, span.start - first, r"^\p{L}++", first > 0)
    after = cut(span.end, REACH, r"(?<!\p{L})\p{L}++$", span.end + REACH < F.length(text))
    return F.concat(within(before, span.start - F.length(before)), within(after, span.end))


def revealing_words(near: DataFrame, texts: DataFrame, most_bits: float) -> DataFrame:
    """Words (term) that leave at most ``most_bits`` to guess one entity, and whether they are also used elsewhere.

    ``near`` holds the entities and words beside each value, ``texts`` all texts.
    """
    together = near.select(F.explode("entities").alias("entity"), "beside.term").select(
        "entity", F.explode("term").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("together"))
    # The entity that a word lies beside most often is the one it reveals.
    most = together.groupBy("term").agg(F.max("together").alias("together"))
    words = F.split(F.lower("_text"), r"[^\p{L}]+")
    times = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("times"))
    bits = -F.log2(F.least("together", "times") / (F.col("times") + UNSEEN))
    return most.join(times, "term").where((bits <= most_bits) & (F.col("term") != "")).select(
        "term", (F.col("times") > F.col("together")).alias("elsewhere"))


def _uses(texts: DataFrame, words: list[str]) -> DataFrame:
    """Places of words in all texts that have any: (_row, places)."""
    own = F.array_distinct(F.filter(F.split(F.lower("_text"), r"[^\p{L}]+"), lambda word: word.isin(words)))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_own", "|"), F.lit(r")(?!\p{L})"))
    return texts.withColumn("_own", own).where(F.size("_own") > 0).select("_row", F.transform(
        matches(F.col("_text"), pattern), lambda m: F.struct(m.start.alias("start"), m.end.alias("end"))).alias("places"))


def find_personal_data(docs: DataFrame, most_bits: float = 1.0, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Spans of personal data and of words that reveal it: (id, ``personal`` array of kind, start, end).

    A word that reveals an entity is of kind ``term`` wherever it occurs outside
    other spans: to a reader who knows the word, guessing the entity takes
    ``most_bits`` more bits at most (1: at least half of the word's uses lie beside
    it).  Words are counted in the whole corpus, and the rule does not depend on
    its size.  Null and empty texts have no spans.

    Texts are never shuffled.  Places beside a value are known from the first
    pass; only words that are also used elsewhere are sought in all texts, in
    blocks of ``BLOCK_WORDS``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = F.struct(F.xxhash64(id_col, text_col).alias("a"), F.xxhash64(text_col, id_col, F.lit(1)).alias("b"))
    keyed = docs.select(F.col(id_col), row.alias("_row"), text.alias("_text"))
    found = keyed.withColumn("_spans", personal_data(F.col("_text"))).withColumn("_near", F.transform(
        "_spans", lambda s: F.struct(_entities(s).alias("entities"), _beside(F.col("_text"), s).alias("beside"))))
    found = found.select(id_col, "_row", "_spans", "_near").checkpoint()

    near = found.select("_row", F.explode("_near").alias("near")).select("_row", "near.*")
    reveals = revealing_words(near, keyed, most_bits).checkpoint()
    places = near.select("_row", F.inline("beside")).join(reveals, "term").select(
        "_row", F.array(F.struct("start", "end")).cast(_PLACES).alias("places"))
    wide = reveals.where("elsewhere")
    blocks = -(-wide.count() // BLOCK_WORDS)
    for block in range(blocks):
        words = wide.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block).toArrow()["term"].to_pylist()
        places = places.unionByName(_uses(keyed.select("_row", "_text"), words))
    terms = places.groupBy("_row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("places")))).alias("_terms"))

    known = F.transform("_spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    outside = F.transform(F.filter("_terms", lambda t: ~F.exists("_spans", lambda s: (s.start < t.end) & (t.start < s.end))),
                          lambda t: F.struct(F.lit("term").alias("kind"), t.start.alias("start"), t.end.alias("end")))
    return found.join(terms, "_row", "left").select(
        id_col, F.concat(known, F.coalesce(outside, F.array().cast("array<struct<kind:string,start:long,end:long>>")))
        .alias("personal"))


def generalised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, (done.at + 1).cast("int"), (span.start - done.at).cast("int"))
        return F.when(span.start < done.at, done).otherwise(F.struct(
            F.concat(done.out, before, F.lit("["), F.upper(span.kind), F.lit("]")).alias("out"), span.end.alias("at")))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    first = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(ordered, first, step, lambda done: F.concat(
        done.out, F.substring(text, (done.at + 1).cast("int"), F.length(text))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in ``documents``: counts of each shape, their digest, and all spans with revealing words."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("personal", lambda s: s.kind != "term")
    return found.select("doc_id", *[count(kind) for kind in PATTERNS], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("personal")).alias("spans"), count("term"))
