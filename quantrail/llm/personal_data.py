"""Personal data in texts: candidates, a boosted-tree judge, and redaction.

Two kinds of patterns propose spans.  Strict ones define what always counts:
email addresses, IPv4 addresses, payment card numbers and phone numbers with a
country code, each checked by its own arithmetic.  Wide ones also propose looser
forms, such as ``name at host dot com`` or a phone number without a plus sign,
and their spans may overlap each other and the strict ones.

Gradient-boosted trees learn from the corpus itself which shapes and contexts
go with strict spans that pass their checks.  All their features are discrete,
so the whole corpus is first counted by feature combination; the trees are
fitted to those counts, and a threshold per kind is calibrated on documents
that the fit has not seen.  Looser candidates above it join the strict spans.

Everything runs as DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantrail.llm.columns import let, text_or_empty
from quantrail.session import materialize

KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and look-behinds change no match; they keep the
# search linear in texts with very long runs of letters or digits.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]++"
    r"(?:\.[A-Za-z0-9-]++)*+"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: For a text in which only separators between two digits are left.
CARD = r"[0-9][\x20\-0-9]*+"
LONE_SEPARATOR = r"(?<![0-9])[\x20\-]|[\x20\-](?![0-9])"
TWELVE_DIGITS = r"[0-9](?:[\x20-]?[0-9]){11}"

#: Wide patterns.  Each must allow the looser forms of its kind.
WIDE = {
    "email": r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]{1,64}+(?: ?[\[(] ?at ?[\])] ?| at )[A-Z0-9-]{1,63}+(?:(?: ?[\[(] ?dot ?[\])] ?| dot |\.)[A-Z0-9-]{1,63}+){1,8}+",
    "card": r"(?<![0-9.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9+(])(?:00[0-9]{1,3}[\x20.-])?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
}

#: What every looser email has; most texts are ruled out by it.
AT_DOMAIN = r"[\[( ][aA][tT](?: ?[\])] ?| )[A-Za-z0-9-]{1,63}+(?: ?[\[(] ?[dD][oO][tT] ?[\])] ?| [dD][oO][tT] |\.)[A-Za-z0-9-]"

#: Words that often stand just before personal data, by kind.
HINTS = {
    "email": r"(?i)(?:e-?mail|mail|contact|write|reach)\W*$",
    "ip": r"(?i)(?:\bip|address|host|server)\W*$",
    "card": r"(?i)(?:card|visa|mastercard|credit|payment)\W*(?:no|number)?\W*$",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax|whatsapp)\W*$",
}

#: A looser email is told from plain words around "at" by a bracket, or by a domain ending
#: that is no common word after a name that is none either.
BRACKET = r"[\[(\])]"
ENDING = r"(?i)[^A-Z0-9-](?:com|org|net|edu|gov|mil|info|biz|io|ai|app|dev|eu|uk|de|fr|es|pt|nl|ch|pl|cz|se|dk|fi|ie|ca|au|nz|jp|cn|kr|br|mx|ar)$"
PLAIN_WORD = r"(?i)^(?:us|it|them|me|is|are|was|here|there|out|online|found|available|hosted|published|posted|look|looking|looked|read|visit|more|site|page|website|information|details|documentation) "

#: Words before a number that is no phone number.
OTHER_NUMBER = r"(?i)\b(?:order|invoice|reference|ref|tracking|parcel|account|ticket|case|item|part|serial|isbn|id)\W*(?:no|number|nr)?\W*$"

#: How many characters before and after a span count as its context.
CONTEXT = 24


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits has a valid check digit."""
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, 1).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(doubled[digit])

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """The arithmetic check of a kind on a matched string."""
    digits = digits_of(match)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def no_domain(c: Column) -> Column:
    """Whether a looser email ends in a number, as in ``meet at 10.30``; no domain does."""
    return (c["kind"] == "email") & ~c["strict"] & c["match"].rlike(r"[^A-Za-z0-9-][0-9]+$")


def contradicted(c: Column, before: Column) -> Column:
    """Whether the wording speaks against a candidate, as in ``look at the dot on`` or ``order 1234 567 8901``."""
    match = c["match"]
    words = ~match.rlike(BRACKET) & (~match.rlike(ENDING) | match.rlike(PLAIN_WORD))
    return F.when(c["kind"] == "email", ~c["strict"] & words).when(c["kind"] == "phone", before.rlike(OTHER_NUMBER)).otherwise(F.lit(False))


def matches(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """All matches of a pattern as structs of kind, place, strings and form.

    Places count code points, the end exclusive.  They are running sums over
    the matches and the gaps between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,match:string,strict:boolean>>")

    def placed(both: Column) -> Column:
        step = lambda acc, pair: F.struct(
            (acc["at"] + F.length(pair["gap"]) + F.length(pair["match"])).alias("at"),
            F.array_append(
                acc["spans"],
                F.struct(
                    F.lit(kind).alias("kind"),
                    (acc["at"] + F.length(pair["gap"])).alias("start"),
                    (acc["at"] + F.length(pair["gap"]) + F.length(pair["match"])).alias("end"),
                    pair["match"].alias("match"),
                    F.lit(strict).alias("strict"),
                ),
            ).alias("spans"),
        )
        pairs = F.zip_with(
            both["found"], F.slice(both["gaps"], 1, F.size(both["found"])), lambda m, g: F.struct(m.alias("match"), g.alias("gap"))
        )
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda acc: acc["spans"])

    def with_gaps(f: Column) -> Column:
        return F.when(F.size(f) == 0, empty).otherwise(
            let(F.struct(f.alias("found"), F.split(text, pattern, -1).alias("gaps")), placed)
        )

    return let(found, with_gaps)


def candidates(text: str | Column) -> Column:
    """All proposed spans of a text, strict ones first, with their features.

    Structs of ``kind, start, end, strict`` (fits the strict pattern),
    ``valid`` (passes the kind's check) and ``shape``, the feature values.  A
    null text has none.
    """
    text = text_or_empty(text)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string,strict:boolean>>")
    when = lambda test, value: F.when(test, value).otherwise(none)
    spaced = F.regexp_replace(text, LONE_SEPARATOR, "\n")
    has_digits = text.rlike("[0-9]")
    found = F.concat(
        when(F.contains(text, F.lit("@")), matches(text, EMAIL, "email", True)),
        when(has_digits & F.contains(text, F.lit(".")), matches(text, IP, "ip", True)),
        when(has_digits & text.rlike(TWELVE_DIGITS), let(spaced, lambda t: matches(t, CARD, "card", True))),
        when(F.contains(text, F.lit("+")), matches(text, PHONE, "phone", True)),
        when(text.rlike(AT_DOMAIN), matches(text, WIDE["email"], "email", False)),
        when(has_digits, matches(text, WIDE["card"], "card", False)),
        when(has_digits, matches(text, WIDE["phone"], "phone", False)),
    )

    def described(c: Column) -> Column:
        before = F.substring(text, F.greatest(c["start"] - CONTEXT + 1, F.lit(1)), F.least(c["start"], F.lit(CONTEXT)))
        after = F.substring(text, c["end"] + 1, F.lit(1))
        pick = lambda values: F.coalesce(*[F.when(c["kind"] == k, v) for k, v in values.items()])
        # Digits and signs tell numbers apart, but not emails.
        numeric = lambda value: F.when(c["kind"] == "email", F.lit(0)).otherwise(value)
        shape = F.struct(
            F.array_position(F.array(*map(F.lit, KINDS)), c["kind"]).cast("int").alias("kind"),
            numeric(F.least(F.length(digits_of(c["match"])), F.lit(20))).alias("digits"),
            numeric(F.least(F.length(F.regexp_replace(c["match"], r"[^\x20().@/_\-]", "")), F.lit(6))).alias("marks"),
            F.when(contradicted(c, before), F.lit(2)).otherwise(pick({k: before.rlike(h) for k, h in HINTS.items()}).cast("int")).alias("hint"),
            before.rlike(r"[\p{L}\p{N}_]$").cast("int").alias("joined_before"),
            after.rlike(r"^[\p{L}\p{N}_]").cast("int").alias("joined_after"),
        )
        return F.struct(
            c["kind"].alias("kind"),
            c["start"].alias("start"),
            c["end"].alias("end"),
            c["strict"].alias("strict"),
            (pick({k: is_valid(k, c["match"]) for k in KINDS}) & ~no_domain(c)).alias("valid"),
            shape.alias("shape"),
        )

    return F.transform(found, described)


#: The features of a candidate and how many values each can take.  A hint of 1 is a word
#: that announces the kind, 2 is wording that speaks against it.
FEATURES = {"kind": 5, "digits": 21, "marks": 7, "hint": 3, "joined_before": 2, "joined_after": 2}


def code_of(shape: Column) -> Column:
    """One number for each combination of feature values."""
    code = F.lit(0)
    for name, values in FEATURES.items():
        code = code * values + shape[name]
    return code


def accepted_shapes(
    spans: DataFrame, spans_col: str = "candidates", key: str = "doc_id", precision: float = 0.95, trees: int = 12
) -> list[int]:
    """Codes of the feature combinations whose looser candidates count.

    Strict candidates that pass their check are the positive examples.  Negative
    ones are candidates that fail it and looser ones that their wording speaks
    against; combinations with mostly negative examples never count.  Half of the documents, by a hash of the
    key, fit the trees; the other half give, per kind, the lowest score from
    which on at least ``precision`` of the examples are positive.  The counts
    hold at most one row per combination of feature values (under 8,000),
    whatever the size of the corpus.  Without examples of both sorts no looser
    candidate is accepted.
    """
    each = spans.select(F.explode(spans_col).alias("c"), (F.pmod(F.xxhash64(key), F.lit(2)) == 0).alias("fit"))
    # Looser emails that are times or prices say nothing about the shape of others.
    failed = ~F.col("c.valid") & (F.col("c.kind") != "email")
    good, bad = F.col("c.strict") & F.col("c.valid"), failed | ~F.col("c.strict") & (F.col("c.shape.hint") == 2)
    counts = materialize(
        each.groupBy("c.shape").agg(
            F.count_if(F.col("fit") & good).alias("fit_good"),
            F.count_if(F.col("fit") & bad).alias("fit_bad"),
            F.count_if(~F.col("fit") & good).alias("held_good"),
            F.count_if(~F.col("fit") & bad).alias("held_bad"),
        ),
        "shapes",
    )
    of_label = lambda label, weight: counts.select("shape.*", F.lit(label).alias("label"), F.col(weight).cast("double").alias("weight"))
    examples = of_label(1.0, "fit_good").unionByName(of_label(0.0, "fit_bad")).where("weight > 0")
    if examples.agg(F.count_distinct("label")).first()[0] < 2:
        return []
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learner = GBTClassifier(maxIter=trees, maxDepth=3, weightCol="weight", seed=7, checkpointInterval=-1)
    model = learner.fit(assembler.transform(examples))
    scored = model.transform(assembler.transform(counts.select("*", "shape.*"))).withColumn(
        "score", vector_to_array("probability")[1]
    )
    # Combinations that never count have no part in the precision of those that do.
    scored = scored.where("fit_good + held_good >= fit_bad + held_bad")
    # All examples that score at least as high as the row's own combination.
    from_here = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    held_good, held_bad = F.sum("held_good").over(from_here), F.sum("held_bad").over(from_here)
    precise = scored.withColumn("precise", (held_good > 0) & (held_good >= precision * (held_good + held_bad)))
    threshold = F.min(F.when(F.col("precise"), F.col("score"))).over(Window.partitionBy("kind"))
    accepted = precise.withColumn("threshold", threshold).where("score >= threshold")
    return [row[0] for row in accepted.select(code_of(F.col("shape"))).collect()]


def strict_spans(found: str | Column) -> Column:
    """The candidates that fit a strict pattern and pass its check."""
    return F.filter(found, lambda c: c["strict"] & c["valid"])


def count_kind(spans: str | Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda c: c["kind"] == kind)).cast("long")


def all_spans(found: str | Column, accepted: list[int]) -> Column:
    """The strict spans and the accepted looser ones that overlap none of them."""
    codes = F.lit(accepted) if accepted else F.array().cast("array<int>")

    def chosen(strict: Column) -> Column:
        free = lambda c: ~F.exists(strict, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
        wide = lambda c: ~c["strict"] & c["valid"] & F.array_contains(codes, code_of(c["shape"])) & free(c)
        return F.concat(strict, F.filter(found, wide))

    return let(strict_spans(found), chosen)


def in_order(spans: Column) -> Column:
    """Structs of ``start, kind_no, end, kind`` by start, then kind."""
    numbers = F.array(*map(F.lit, KINDS))
    return F.array_sort(
        F.transform(
            spans,
            lambda c: F.struct(
                c["start"].alias("start"), F.array_position(numbers, c["kind"]).alias("kind_no"), c["end"].alias("end"), c["kind"].alias("kind")
            ),
        )
    )


def as_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas, by start and kind."""
    return F.array_join(F.transform(in_order(spans), lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")


def redact(text: str | Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Overlapping spans become one, named after the first.  A text without spans
    stays as it is, null included.
    """
    whole = F.col(text) if isinstance(text, str) else text

    def replaced(ordered: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

        def step(acc: Column, c: Column) -> Column:
            between = F.substring(whole, acc["at"] + 1, c["start"] - acc["at"])
            tag = F.concat(F.lit("["), F.upper(c["kind"]), F.lit("]"))
            return F.struct(
                F.greatest(acc["at"], c["end"]).alias("at"),
                F.when(c["start"] < acc["at"], acc["parts"]).otherwise(F.concat(acc["parts"], F.array(between, tag))).alias("parts"),
            )

        rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(whole, acc["at"] + 1, F.length(whole)))
        return F.aggregate(ordered, start, step, rest)

    return F.when(F.size(spans) > 0, let(in_order(spans), replaced)).otherwise(whole)
