"""Personal data: direct identifiers, and terms that give them away.

Identifiers (mail addresses, network addresses, card and phone numbers) are found
by pattern. Around them the corpus is counted: how many separate passages name a
term beside an identifier, against how many separate passages use the term at all.
A term that points to one identifier in most of its uses discloses it as the
identifier itself would, and is generalised wherever it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import SPAN, Rule, bound, count_kind, cut, located, pages, running, spans_of, written
from strata.session import materialize
from strata.sources.tables import read_table


def _address_parts(hit: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _card_number(hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _phone_number(hit: Column) -> Column:
    return F.length(F.regexp_replace(hit, "[^0-9]", "")).between(10, 15)


# A match starts where a run of its first characters starts, or right after the match
# before it; saying so keeps the search linear on very long runs.
RULES = [
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", marker="@"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", valid=_address_parts, marker="."),
    Rule("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])", valid=_card_number),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", valid=_phone_number, marker="+"),
]
KINDS = [r.kind for r in RULES]
TERM = "term"
WORD = r"[\p{L}\p{N}]{3,}"
CONTEXT_CHARS = 60
MIN_PASSAGES = 3
MIN_DISCLOSURE = 0.5
BROADCAST_TERMS = 100_000


def _words(text: Column) -> Column:
    """Distinct runs of three or more letters and digits, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))


def _rows(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """(row, body): null texts are empty; ``row`` is the id with a hash of the text, as ids may repeat."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(body).alias("version")).alias("row"), body.alias("body"))


def _mentions(body: Column, spans: Column) -> Column:
    """(entity, context) of each span: what was found, and the text around it."""
    def mention(pieces: Column, span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        context = F.concat(cut(pieces, before, span["start"] - before), F.lit(" "), cut(pieces, span["end"], F.lit(CONTEXT_CHARS)))
        return F.struct(F.lower(span["hit"]).alias("entity"), context.alias("context"))

    found = bound(pages(body), lambda pieces: F.transform(spans, lambda span: mention(pieces, span)))
    return F.when(F.size(spans) > 0, found).otherwise(F.array().cast("array<struct<entity:string,context:string>>"))


def _near_identifiers(passages: DataFrame, min_passages: int) -> DataFrame:
    """(term, entity, together, named): passages that hold both, and all passages of the identifier."""
    together = (passages.select("entity", F.explode(_words(F.col("context"))).alias("term"))
                .groupBy("term", "entity").agg(F.count(F.lit(1)).alias("together"))
                .where(F.col("together") >= min_passages))
    return together.join(passages.groupBy("entity").agg(F.count(F.lit(1)).alias("named")), "entity")


def _rarely_elsewhere(rows: DataFrame, near: DataFrame, min_disclosure: float) -> DataFrame:
    """(term) of ``near`` that may disclose an identifier, judged by the words that follow a term.

    Uses with different next words are different passages, so a common word, which
    many words follow, is out before any of its passages is looked at. The words are
    counted by a sketch that is off by some 5 %; half the required disclosure is
    enough here, which leaves that error no say.
    """
    words = F.regexp_extract_all(F.lower("body"), F.lit(WORD), 0)
    pairs = bound(words, lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda term, after: F.struct(
        term.alias("term"), F.coalesce(after, F.lit("")).alias("after"))))
    most = near.groupBy("term").agg(F.max("together").alias("together"))
    followed = (rows.select(F.inline(pairs)).join(_small(most.select("term")), "term")
                .groupBy("term").agg(F.approx_count_distinct("after").alias("followers")))
    return most.join(followed, "term").where(F.col("together") >= min_disclosure / 2 * F.col("followers")).select("term")


def _small(terms: DataFrame) -> DataFrame:
    """``terms``, broadcast if they are few; else the words they are joined to are shuffled."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _uses(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """(row, spans, mentions): where each text uses ``terms``, and what stands around every use."""
    used = (rows.select("row", F.explode(_words(F.col("body"))).alias("term")).join(_small(terms), "term")
            .groupBy("row").agg(F.array_sort(F.collect_set("term")).alias("terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = rows.join(used, "row").select("row", "body", located(F.col("body"), pattern, TERM, len(RULES)).alias("spans"))
    return found.select("row", "spans", _mentions(F.col("body"), F.col("spans")).alias("mentions")).dropDuplicates(["row"])


def disclosing_terms(near: DataFrame, uses: DataFrame, texts: int, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """(term, disclosure, bits) of the terms that reveal an identifier.

    For a term t and an identifier e, disclosure is P(e | t): the separate passages
    that hold both over the separate passages around all uses of t. ``bits`` is its
    logarithm against P(e) among ``texts`` different texts. Passages are equally wide
    on both sides of the ratio and equal ones count once, so copies of a document
    neither make its words disclosing nor hide those that are.
    """
    around = uses.select(F.inline("mentions")).distinct().groupBy(F.col("entity").alias("term")).agg(F.count(F.lit(1)).alias("uses"))
    disclosure = F.least(F.lit(1.0), F.col("together") / F.col("uses"))
    return (near.join(around, "term")
            .select("term", disclosure.alias("disclosure"), F.log2(disclosure * texts / F.col("named")).alias("bits"))
            .where((F.col("disclosure") >= min_disclosure) & (F.col("bits") > 0))
            .groupBy("term").agg(F.max("disclosure").alias("disclosure"), F.max("bits").alias("bits")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_passages: int = MIN_PASSAGES,
                       min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """(row, spans), one row per input row: identifiers and disclosing terms by position.

    ``row`` holds the id and a hash of the text, so rows that repeat an id are
    searched each on its own. Null and empty texts have no spans. Further columns
    are ignored. A term needs ``min_passages`` passages beside an identifier, which
    one that stands there by chance does not have.
    """
    rows = _rows(docs, id_col, text)
    searched = rows.select("row", "body", spans_of(F.col("body"), RULES).alias("spans"))
    found = materialize(searched.select("row", "spans", _mentions(F.col("body"), F.col("spans")).alias("mentions")))
    near = materialize(_near_identifiers(found.select(F.inline("mentions")).distinct(), min_passages))
    candidates = materialize(_rarely_elsewhere(rows, near, min_disclosure))
    if candidates.isEmpty():
        return found.select("row", "spans")

    uses = materialize(_uses(rows, candidates))
    texts = found.select("row.version").distinct().count()
    terms = materialize(disclosing_terms(near, uses, texts, min_disclosure).select("term"))
    marked = (uses.select("row", F.explode("spans").alias("span")).join(_small(terms), F.lower("span.hit") == F.col("term"))
              .groupBy("row").agg(F.collect_list("span").alias("more")))
    more = F.coalesce("more", F.expr(f"cast(array() as array<{SPAN}>)"))
    return found.join(marked, "row", "left").select("row", F.array_sort(F.concat("spans", more)).alias("spans"))


def _labelled(body: Column, spans: Column) -> Column:
    """``body`` with a label for each stretch that ``spans`` cover; ``spans`` are ordered and not empty."""
    def clean(pieces: Column) -> Column:
        return bound(F.transform(spans, lambda s: s["end"]), lambda ends: F.concat(
            F.array_join(F.zip_with(spans, running(ends, lambda a, b: F.greatest(a, b)), lambda s, at: label(pieces, s, at)), ""),
            cut(pieces, F.array_max(ends), F.length(body) - F.array_max(ends))))

    def label(pieces: Column, span: Column, at: Column) -> Column:
        named = F.concat(cut(pieces, at, span["start"] - at), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] < at, "").otherwise(named)

    return bound(pages(body), clean)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``[EMAIL]``.

    All columns and rows stay; overlapping spans become one label. Null texts stay null.
    """
    found = find_personal_data(docs, id_col, text).where(F.size("spans") > 0).dropDuplicates(["row"])
    body = F.col(f"own.`{text}`")
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"))
    joined = docs.select(row.alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own")).join(found, "row", "left")
    clean = joined.select("own", F.when(F.col("spans").isNull(), body).otherwise(_labelled(body, F.col("spans"))).alias("clean"))
    return clean.select(*(F.col("clean").alias(c) if c == text else F.col(f"own.`{c}`") for c in docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind of identifier, a digest of their spans and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("row.id").alias("doc_id"), *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("spans"), KINDS), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
