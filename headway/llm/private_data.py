"""Personal data in texts, with DataFrame functions only.

Patterns find e-mail and IP addresses, card and phone numbers. Corpus statistics then find terms that give such
an entity away: a name that stands next to one address again and again, and hardly anywhere else, reveals it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import stored

#: Patterns by kind, in output order. A run of characters can only match from its start on, or from the end of the
#: last match; saying so, and giving nothing back, keeps the search linear on texts of any length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]{2,}+"
#: Characters on either side of an entity in which terms count as its company.
CONTEXT = 80
SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"
#: Matches per group in the two-level running sum of positions.
GROUP = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def spans_of(text: Column, pattern: str, kind_no: int, kind: str) -> Column:
    """All matches with their positions in code points; the end is exclusive."""

    def place(parts: Column) -> Column:
        steps, gaps, found = parts["steps"], parts["gaps"], parts["found"]
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / GROUP).cast("int")),
                             lambda g: total(F.slice(steps, g * GROUP + 1, F.lit(GROUP))))

        def span(match: Column, i: Column, sums: Column) -> Column:
            group = F.floor(i / GROUP).cast("int")
            start = total(F.slice(sums, F.lit(1), group)) + total(F.slice(steps, group * GROUP + 1, i % GROUP)) + F.get(gaps, i)
            return F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), (start + F.length(match)).alias("end"),
                            F.lit(kind).alias("kind"), match.alias("value"))

        return let(groups, lambda sums: F.transform(found, lambda match, i: span(match, i, sums)))

    def measure(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
        return let(gaps, lambda g: let(F.struct(found.alias("found"), g.alias("gaps"), F.transform(
            found, lambda match, i: F.length(match) + F.get(g, i)).alias("steps")), place))

    none = F.array().cast(SPAN)
    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                          lambda found: F.when(F.size(found) > 0, measure(found)).otherwise(none)), none)


def base_spans(text: Column) -> Column:
    """Addresses and numbers that pass their checks, by start and kind."""

    def valid(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        return (F.when(span["kind"] == "ip", span["value"].rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"))
                .when(span["kind"] == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
                .when(span["kind"] == "phone", F.length(digits).between(10, 15)).otherwise(True))

    kinds = [spans_of(text, pattern, i, kind) for i, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.array_sort(F.filter(F.concat(*kinds), valid))


def revealing_terms(entities: DataFrame, docs: DataFrame, min_contexts: int, min_share: float) -> DataFrame:
    """(`doc_id`, `span`) of every occurrence of a term that gives an entity away.

    Of a term and an entity, `together` counts the different contexts they share and `apart` the documents that
    hold the term and not near the entity. together / (together + apart) estimates how likely the term's reader
    learns the entity. Repeated copies of one context count once.
    """
    near = (entities.select("doc_id", F.explode("spans").alias("span"), "text")
            .select("doc_id", F.col("span.value").alias("entity"), F.concat(
                F.substr("text", F.greatest(F.lit(1), F.col("span.start") - CONTEXT + 1), F.least(F.lit(CONTEXT), F.col("span.start"))), F.lit("\n"),
                F.regexp_replace(F.substr("text", F.col("span.end") + 1, F.lit(CONTEXT)), r"[\p{L}\p{M}]+$", "")).alias("context"))
            .select("doc_id", "entity", F.xxhash64("context").alias("context"),
                    F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(TERM), F.lit(0)))).alias("term")))
    # Counted in two steps, so that a context found in very many documents stays one row per context.
    pairs = (near.groupBy("term", "entity", "context").agg(F.count_distinct("doc_id").alias("docs"))
             .groupBy("term", "entity").agg(F.count("*").alias("together"), F.sum("docs").alias("near_docs"))
             .where(F.col("together") >= min_contexts))
    pairs = stored(pairs, "term-entities")
    places = (docs.select("doc_id", F.explode(spans_of(F.col("text"), TERM, len(PATTERNS), "term")).alias("span"))
              .join(pairs.select(F.col("term").alias("_term")).distinct(), F.col("span.value") == F.col("_term")).drop("_term"))
    places = stored(places, "term-places")
    spread = places.select("doc_id", F.col("span.value").alias("term")).distinct().groupBy("term").agg(F.count("*").alias("in_docs"))
    apart = F.greatest(F.lit(0), F.col("in_docs") - F.col("near_docs"))
    revealing = pairs.join(spread, "term").where(F.col("together") >= min_share * (F.col("together") + apart)).select("term").distinct()
    return places.join(revealing, F.col("span.value") == F.col("term")).drop("term")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind; of overlapping spans, the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        piece = F.concat(F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(piece)).alias("parts")))

    return F.aggregate(spans, start, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text))))


def find_private_data(docs: DataFrame, min_contexts: int = 5, min_share: float = 0.5) -> DataFrame:
    """One row per document: `doc_id`, `base` and `spans` (arrays of spans by start and kind) and the masked `text`.

    `base` holds addresses and numbers, `spans` also the terms that reveal them: those that stand near one entity in
    at least `min_contexts` different contexts, which make up `min_share` of the places where the term is found.
    Null texts are empty. Rows without a `doc_id` get no terms.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.withColumn("spans", base_spans(F.col("text")))
    entities = stored(found.where(F.size("spans") > 0), "private-entities")
    terms = revealing_terms(entities, docs, min_contexts, min_share).groupBy("doc_id").agg(F.collect_set("span").alias("terms"))
    spans = F.array_sort(F.concat("base", F.coalesce("terms", F.array().cast(SPAN))))
    return (found.withColumnRenamed("spans", "base").join(terms, "doc_id", "left").withColumn("spans", spans)
            .select("doc_id", "base", "spans", masked(F.col("text"), F.col("spans")).alias("text")))
