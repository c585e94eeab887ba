"""Find and mask personal data, including words that give a person away.

E-mail addresses, IP addresses, payment cards and phone numbers have a form that patterns
and checks recognise. Beyond these protected entities, the corpus itself tells which terms
disclose one: a term that hardly occurs except next to the same address or number reveals
it even where that is masked. Such terms are found from co-occurrence counts and replaced
by the kind of what they reveal. Everything here is Spark expressions; no Python runs on
the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import saved

WORD = r"\p{L}[\p{L}\p{N}]{2,}"
SPAN = "struct<start:int,place:int,kind:string,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip(value: Column) -> Column:
    return ~F.exists(F.split(value, r"\."), lambda part: part.rlike("^0*[1-9][0-9]{3}") | (part.cast("decimal(38,0)") > 255))


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = F.transform(
        F.split(digits, ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


# Kind, a character that every match holds, pattern and check. A pattern starts only where
# no earlier start can succeed, so that long runs of its characters are read once. Cards are
# whole runs of 14 to 19 digits.
KINDS: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    (
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    ("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip),
    ("card", "", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", _luhn),
    ("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _phone),
)


def located(text: Column, pattern: Column, kind: str, place: int, check: Callable[[Column], Column]) -> Column:
    """Spans of a pattern's matches that pass a check, in code points, end exclusive.

    The text between the matches and the matches themselves add up to the positions.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.call_function("split", text, pattern, F.lit(-1)), F.lit(1), F.size(found))

    def walk(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gaps"])
        end = start + F.length(pair["found"])
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end"), pair["found"].alias("value")
        )
        return F.struct(
            end.alias("at"), F.when(check(pair["found"]), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    start = F.expr(f"struct(0 as at, cast(array() as array<{SPAN}>) as spans)")
    pairs = F.arrays_zip(gaps.alias("gaps"), found.alias("found"))
    return F.aggregate(pairs, start, walk, lambda state: state["spans"])


def entity_spans(text: Column) -> Column:
    """All protected entities of a text, ordered by start and kind; null text has none."""
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    parts = []
    for place, (kind, sign, pattern, check) in enumerate(KINDS):
        possible = text.contains(sign) if sign else text.rlike("[0-9]")
        spans = located(text, F.lit(pattern), kind, place, check)
        parts.append(F.when(possible & text.rlike(pattern), spans).otherwise(none))
    return F.array_sort(F.concat(*parts))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text, row_key, row); equal rows have equal keys, which is all that joins need."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    doc_id = F.col(id_col).cast("long")
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(doc_id, text).alias("row_key"), F.struct("*").alias("row"))


def revealing_terms(texts: DataFrame, reach: int = 80, support: int = 3, disclosure: float = 0.5) -> DataFrame:
    """(term, kind): words that give away a protected entity.

    A word is near an entity within ``reach`` characters. It reveals the entity if they meet
    in at least ``support`` different contexts and the entity is near in at least the share
    ``disclosure`` of all documents with the word. Copies of a context count once, so that
    repeated documents do not turn their own words into evidence.
    """
    found = texts.select("row_key", "text", F.explode(entity_spans(F.col("text"))).alias("s"))
    before = F.regexp_replace(F.expr(f"substring(text, greatest(1, s.start - {reach} + 1), least({reach}, s.start))"), r"^\S*", "")
    after = F.regexp_replace(F.expr(f"substring(text, s.end + 1, {reach})"), r"\S*$", "")
    contexts = saved(
        found.select("row_key", "s.kind", F.lower("s.value").alias("entity"), F.lower(F.concat(before, F.lit(" "), after)).alias("near")),
        "personal-data",
    )
    often = contexts.groupBy("entity").agg(F.count_distinct("near").alias("n")).where(F.col("n") >= support)
    words = F.explode(F.array_distinct(F.regexp_extract_all("near", F.lit(WORD), F.lit(0)))).alias("term")
    met = contexts.join(often.select("entity"), "entity").select("row_key", "kind", "entity", "near", words)
    met = met.groupBy("kind", "entity", "term").agg(
        F.count_distinct("near").alias("contexts"), F.count_distinct("row_key").alias("together")
    )
    met = saved(met.where(F.col("contexts") >= support), "personal-data")

    def still_strong(met: DataFrame, part: DataFrame) -> DataFrame:
        holders = _words(part).join(met.select("term").distinct(), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        enough = F.col("together") >= disclosure * F.coalesce("n", F.lit(0))
        return met.join(holders, "term", "left").where(enough).select(*met.columns)

    # Common words already fail on a part of the corpus, so that few are counted in all of it.
    met = saved(still_strong(met, texts.where(F.pmod("row_key", F.lit(64)) == 0)), "personal-data")
    strong = still_strong(met, texts)
    return saved(strong.groupBy("term").agg(F.min("kind").alias("kind")), "personal-data")


def _words(texts: DataFrame) -> DataFrame:
    """(row_key, term) for each different word of each different row."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    return texts.select("row_key", F.explode(words).alias("term"))


def with_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``base``, the spans of protected entities, and ``spans``, those of revealing terms too."""
    holders = _words(texts).join(terms, "term").groupBy("row_key").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    told = texts.join(saved(holders, "personal-data"), "row_key", "left").withColumn("base", entity_spans(F.col("text")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    of_terms = located(F.col("text"), pattern, "term", len(KINDS), lambda value: F.lit(True))
    both = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", of_terms)))
    return told.withColumn("spans", both).drop("terms")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text, as counts and positions.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_term). ``spans``
    lists kind:start:end by start; the digest is over those of the four base kinds. Null and
    empty texts have none. Repeated rows are all reported.
    """
    texts = _keyed(docs, id_col, text_col)
    told = with_spans(texts, revealing_terms(texts))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return told.select(
        "doc_id",
        *(count(kind) for kind, *_ in KINDS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        count("term"),
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def walk(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(gap, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"),
        )

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    start = F.expr("struct(0 as at, cast(array() as array<string>) as parts)")
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, walk, finish)).otherwise(text)


def personal_data_masked(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with personal data and revealing terms masked; other columns and rows stay as they are."""
    texts = _keyed(docs, id_col, text_col)
    told = with_spans(texts, revealing_terms(texts))
    old = F.col("row")[text_col]
    clean = F.when(old.isNotNull(), masked(F.col("text"), F.col("spans"))).alias(text_col)
    return told.select(*(clean if name == text_col else F.col("row")[name].alias(name) for name in docs.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole table of documents."""
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
