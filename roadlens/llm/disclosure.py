"""Personal data, and the terms that give it away, found and removed with column expressions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

#: Kinds of personal data in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Patterns in Java's dialect.  Possessive quantifiers and look-behinds find the same matches as the
#: plain forms, but never go back over long runs of digits or letters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold to have any data of a kind; quicker to look for than the kind's pattern.
SIGNS = {"email": "@", "phone": "+"}
CARD_DIGITS = r"[0-9](?:[\x20-]?+[0-9]){11}"
TERM = r"\p{L}{2,}+"
SPANS = "array<struct<start:int,order:int,end:int,kind:string,match:string>>"
MENTIONS = "array<struct<start:int,order:int,end:int,kind:string,match:string,before:string,after:string>>"
#: Matches whose spans are gathered together.  Arrays are copied whenever they grow, so they are grown in blocks.
BLOCK = 256
#: Terms for all texts that are searched without a join.
LISTED_TERMS = 1000


@dataclass
class Disclosure:
    """When a term gives an entity away.

    A term near an entity tells log2(p(entity | term) / p(entity)) of the -log2 p(entity) bits
    that single it out.  Terms that tell the share ``generalise`` or more are replaced by a general
    word, those from ``remove`` on are removed.  p(entity | term) is estimated from the different
    surroundings that they share, since copies of one passage prove nothing, and from ``prior_weight``
    more in which the entity is as likely as anywhere.  So a term seen once with a rare entity counts, but less.

    No entity counts for more than ``most_bits``, so that a term must be as rare in a large corpus as in a small
    one.  A term is replaced beside the entities that it reveals, and in all texts once it shares
    ``least_everywhere`` different surroundings with one of them.
    """

    window_words: int = 6
    prior_weight: float = 1.0
    generalise: float = 0.8
    remove: float = 0.95
    most_bits: float = 10.0
    least_everywhere: int = 4


def is_personal(kind: str, match: Column) -> Column:
    """Whether text that fits a kind's pattern is really of that kind."""
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    digits = _digits(match)
    if kind == "card":
        return F.length(digits).between(12, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """From the right every second digit counts double, less nine when above nine; the sum ends in zero."""
    backwards = F.reverse(digits)

    def value(place: Column) -> Column:
        digit = (F.ascii(F.substring(backwards, place, F.lit(1))) - 48) * (2 - place % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, pattern: Column, kind: str, order: int, reach: int = 0) -> Column:
    """Matches as spans in code points, end exclusive; the text between the matches gives their offsets.

    With ``reach`` the spans also hold so many characters of the text before and after them, up to the next match.
    """
    kept = MENTIONS if reach else SPANS
    # Most numbers are too short for a card; they are passed over before they fill the array.
    least = 12 if kind == "card" else 1

    def parts(between: Column) -> Column:
        found = F.regexp_extract_all(text, pattern, F.lit(0))
        if not reach:
            return F.zip_with(between, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        gaps = F.zip_with(between, F.slice(between, 2, F.size(between)), lambda gap, after: F.struct(gap.alias("gap"), after.alias("after")))
        return F.zip_with(gaps, found, lambda g, match: F.struct(g["gap"].alias("gap"), match.alias("match"), g["after"].alias("after")))

    def width(part: Column) -> Column:
        return F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def step(state: Column, part: Column) -> Column:
        begin, end = state["at"] + F.length(part["gap"]), state["at"] + width(part)
        fields = [begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("match")]
        if reach:
            fields += [F.right(part["gap"], F.lit(reach)).alias("before"), F.left(F.coalesce(part["after"], F.lit("")), F.lit(reach)).alias("after")]
        spans = F.when(F.length(part["match"]) >= least, F.array_append(state["spans"], F.struct(*fields))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(kept).alias("spans"))

    def starts(blocks: Column) -> Column:
        """Where each block begins."""
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("list"))
        widths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, part: total + width(part)))
        following = F.aggregate(
            widths, first, lambda s, w: F.struct((s["at"] + w).alias("at"), F.array_append(s["list"], s["at"]).alias("list")), lambda s: s["list"]
        )
        return following

    def gathered(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(kept).alias("spans")), step, lambda state: state["spans"])

    def in_blocks(all_parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(all_parts, i * BLOCK + 1, BLOCK))

    found = _let(_let(_let(F.split(text, pattern, -1), parts), in_blocks), lambda blocks: F.flatten(F.zip_with(blocks, starts(blocks), gathered)))
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(kept))


def personal_spans(text: Column) -> Column:
    """All personal data in a text as structs of start, order, end, kind and match, by start and then kind."""
    return F.array_sort(F.concat(*[_personal_spans(text, kind, order) for order, kind in enumerate(KINDS)]))


def _personal_spans(text: Column, kind: str, order: int, reach: int = 0) -> Column:
    found = F.filter(_spans(text, F.lit(PATTERNS[kind]), kind, order, reach), lambda span: is_personal(kind, span["match"]))
    if kind == "ip":
        return found
    possible = F.regexp_like(text, F.lit(CARD_DIGITS)) if kind == "card" else F.contains(text, F.lit(SIGNS[kind]))
    return F.when(possible, found).otherwise(F.array().cast(MENTIONS if reach else SPANS))


def _reach(limits: Disclosure) -> int:
    """The characters in which the words around a mention are looked for."""
    return limits.window_words * 40


def _entities(rows: DataFrame, limits: Disclosure) -> DataFrame:
    """The personal data in every row of ``id`` and ``text``, with the text around it.

    Returns ``id``, ``digest`` (of the text, since ids may repeat) and ``personal``, one row per input row.  No
    whole text leaves the scan.
    """
    text = F.coalesce("text", F.lit(""))
    personal = F.concat(*[_personal_spans(text, kind, order, _reach(limits)) for order, kind in enumerate(KINDS)])
    return stored(rows.select("id", F.xxhash64("text").alias("digest"), personal.alias("personal")), "personal-data")


def _mentions(entities: DataFrame, limits: Disclosure) -> DataFrame:
    """Every mention of an entity: ``id``, ``digest``, ``entity`` and ``near``, the terms near it with ``start``, ``end`` and ``term``."""
    reach = _reach(limits)
    found = entities.select("id", "digest", F.explode("personal").alias("span"))

    def terms(side: str, offset: Column) -> Column:
        # A word that the reach cuts off is none.
        whole = F.length(F.col(f"span.{side}")) < reach
        inner = F.filter(_words(F.col(f"span.{side}")), lambda w: whole | ((w["start"] > 0) & (w["end"] < reach)))
        return F.transform(inner, lambda w: F.struct((w["start"] + offset).alias("start"), (w["end"] + offset).alias("end"), F.lower(w["match"]).alias("term")))

    before = F.reverse(terms("before", F.col("span.start") - F.length("span.before")))
    near = F.concat(F.slice(before, 1, limits.window_words), F.slice(terms("after", F.col("span.end")), 1, limits.window_words))
    entity = F.when(F.col("span.kind").isin("card", "phone"), _digits(F.col("span.match"))).otherwise(F.lower("span.match"))
    return found.select("id", "digest", F.xxhash64(entity).alias("entity"), near.alias("near"))


def _words(text: Column) -> Column:
    return _spans(text, F.lit(TERM), "term", 0)


def _revealing(rows: DataFrame, mentions: DataFrame, limits: Disclosure) -> DataFrame:
    """Pairs of an ``entity`` and a ``term`` that reveals it, with ``told`` and ``contexts``, the different surroundings they share.

    Surroundings are the ``window_words`` words on either side of a mention, up to the next entity of its kind.  How
    often a term stands in texts without the entity is counted over the whole corpus.
    """
    terms = F.array_sort(F.array_distinct(F.transform("near", lambda w: w["term"]))).alias("terms")
    near = stored(mentions.select("entity", terms).groupBy("entity", "terms").agg(F.count("*").alias("mentions")), "entity-contexts")
    seen = near.select("entity", "mentions", F.explode("terms").alias("term"))
    together = seen.groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("mentions").alias("together"))
    beside_any = seen.groupBy("term").agg(F.sum("mentions").alias("beside_any"))
    known = near.groupBy("entity").agg(F.sum("mentions").alias("mentioned"))
    anywhere = F.least(F.lit(1.0), F.greatest(F.col("mentioned") / F.lit(rows.count() + 1), F.lit(2.0**-limits.most_bits)))

    def told(occurrences: Column) -> Column:
        different = F.col("contexts") * occurrences / F.col("together")
        beside = (F.col("contexts") + limits.prior_weight * anywhere) / (different + limits.prior_weight)
        return 1 - F.try_divide(F.log2(beside), F.log2(anywhere))

    # Words that stand beside many entities cannot reveal one, however often they occur elsewhere.
    likely = together.join(beside_any, "term").join(known, "entity").where(told(F.col("beside_any")) >= limits.generalise)
    likely = stored(likely, "likely-terms")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    spread = rows.select(F.explode_outer(words).alias("term")).groupBy("term").agg(F.count("*").alias("docs"))
    judged = likely.join(spread, "term").withColumn("told", told(F.greatest("docs", "beside_any")))
    return judged.select("entity", "term", "told", "contexts").where(F.col("told") >= limits.generalise)


def revealing_terms(docs: DataFrame, text_col: str = "text", limits: Disclosure = Disclosure()) -> DataFrame:
    """Terms that reveal a protected entity: ``term`` and ``told``, the share of the entity's bits it tells.

    An entity is one e-mail address, IP address, card or phone number.
    """
    rows = docs.select(F.lit(0).alias("id"), F.col(f"`{text_col}`").alias("text"))
    mentions = stored(_mentions(_entities(rows, limits), limits), "mentions")
    return _revealing(rows, mentions, limits).groupBy("term").agg(F.max("told").alias("told"))


def _term_spans(rows: DataFrame, entities: DataFrame, limits: Disclosure) -> DataFrame:
    """The revealing terms of each text: ``id``, ``digest`` and ``terms``, spans by start.

    Only places and terms are joined and shuffled, never a text.
    """
    mentions = stored(_mentions(entities, limits), "mentions")
    revealing = stored(_revealing(rows, mentions, limits), "revealing-terms")
    beside = mentions.select("id", "digest", "entity", F.inline("near")).join(revealing.select("entity", "term", "told"), ["entity", "term"])
    places = beside.select("id", "digest", "start", "end", "term", "told")
    everywhere = revealing.where(F.col("contexts") >= limits.least_everywhere).groupBy("term").agg(F.max("told").alias("told"))
    everywhere = stored(everywhere, "terms-for-all-texts")
    terms = [r["term"] for r in everywhere.limit(LISTED_TERMS + 1).collect()]
    if terms:
        places = places.unionByName(_places(rows, everywhere, terms).join(everywhere, "term").select(*places.columns))
    removed = F.col("told") >= limits.remove
    different = places.groupBy("id", "digest", "start", "end", "term").agg(F.max("told").alias("told"))
    span = F.struct(
        "start",
        F.when(removed, len(KINDS)).otherwise(len(KINDS) + 1).alias("order"),
        "end",
        F.when(removed, "removed").otherwise("generalised").alias("kind"),
        F.col("term").alias("match"),
    )
    return stored(different.groupBy("id", "digest").agg(F.array_sort(F.collect_list(span)).cast(SPANS).alias("terms")), "term-spans")


def _places(rows: DataFrame, everywhere: DataFrame, terms: list[str]) -> DataFrame:
    """Where the terms for all texts stand: ``id``, ``digest``, ``start``, ``end`` and ``term``.

    Few terms are sent along with the plan.  Of more than ``LISTED_TERMS``, a join tells which texts hold which.
    """
    texts = rows.select("id", F.xxhash64("text").alias("digest"), "text")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    if len(terms) <= LISTED_TERMS:
        texts = texts.withColumn("held", F.array_intersect(words, F.array(*map(F.lit, terms))))
    else:
        found = texts.select("id", "digest", F.explode_outer(words).alias("term")).join(everywhere, "term")
        found = stored(found.groupBy("id", "digest").agg(F.collect_set("term").alias("held")), "texts-with-terms").withColumnsRenamed({"id": "_id", "digest": "_digest"})
        texts = texts.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")))
    # These hold letters only, so they need no quoting.
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("held", "|"), F.lit(r")(?!\p{L})"))
    spans = F.when(F.size("held") > 0, _spans(F.col("text"), pattern, "term", 0))
    found = texts.select("id", "digest", F.explode_outer(spans).alias("word")).where("word is not null")
    return found.select("id", "digest", "word.start", "word.end", F.lower("word.match").alias("term"))


def _join_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Adds ``terms`` to rows with ``id`` and ``digest``; rows without any get an empty array."""
    found = terms.withColumnsRenamed({"id": "_id", "digest": "_digest"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return rows.join(found, same, "left").withColumn("terms", F.coalesce("terms", F.array().cast(SPANS)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Disclosure = Disclosure()) -> DataFrame:
    """Personal data and revealing terms of every text.

    Returns ``id_col``, ``personal`` (spans of e-mail addresses, IP addresses, card and phone
    numbers) and ``terms`` (spans of terms to remove or generalise), one row per input row; other
    columns are not read.  Spans hold start, order, end, kind and match.  Null and empty texts have none.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    entities = _entities(rows, limits)
    spans = F.transform("personal", lambda s: F.struct(*[s[n].alias(n) for n in ("start", "order", "end", "kind", "match")]))
    found = entities.select("id", "digest", F.array_sort(spans).alias("personal"))
    return _join_terms(found, _term_spans(rows, entities, limits)).select(F.col("id").alias(id_col), "personal", "terms")


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Disclosure = Disclosure()) -> DataFrame:
    """Replace personal data by its kind in brackets, drop revealing terms, and generalise weaker ones to ``[TERM]``.

    Returns the columns of ``docs`` with ``text_col`` changed, whatever their names are.  Null texts stay null.  Everything is
    found in the original text.  Spans that overlap are replaced as one, by the kind of the first personal data in them.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    texts = rows.select("id", "text")
    terms = _term_spans(texts, _entities(texts, limits), limits)
    joined = _join_terms(rows.withColumn("digest", F.xxhash64("text")), terms)
    text = F.col("text")
    spans = F.array_sort(F.concat(personal_spans(F.coalesce(text, F.lit(""))), F.col("terms")))
    changed = _let(spans, lambda found: F.when(F.size(found) > 0, _replaced(text, found)).otherwise(text))
    return joined.select(*[(changed if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _replaced(text: Column, spans: Column) -> Column:
    """The text with every span replaced; the last one is held back until the next begins behind it."""

    def state(done: Column, end: Column, order: Column) -> Column:
        return F.struct(done.alias("done"), end.alias("end"), order.alias("order"))

    def shown(held: Column) -> Column:
        names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS], F.lit(""), F.lit("[TERM]"), F.lit(""))
        return F.concat(held["done"], F.get(names, held["order"]))

    def step(held: Column, span: Column) -> Column:
        between = F.substring(text, held["end"] + 1, span["start"] - held["end"])
        apart = state(F.concat(shown(held), between), span["end"], span["order"])
        personal = F.when(held["order"] < len(KINDS), held["order"]).otherwise(F.least(held["order"], span["order"]))
        return F.when(span["start"] >= held["end"], apart).otherwise(state(held["done"], F.greatest(held["end"], span["end"]), personal))

    start = state(F.lit(""), F.lit(0), F.lit(len(KINDS) + 2))
    return F.aggregate(spans, start, step, lambda held: F.concat(shown(held), F.substring(text, held["end"] + 1, F.length(text))))
