"""Document quality rules whose cutoffs carry a guarantee.

Some rules are fixed: a document with fewer than 50 words, or with more than
half of its words in repeated three-word windows, fails.  The others compare a
share (symbols, capitals, repeated lines, repeated words) with a cutoff that is
chosen from labelled documents, separately for each stratum such as a language.

A cutoff may be used only if an exact binomial test shows that it rejects at
most a given share of good documents.  The allowed share is divided among the
rules of a stratum, and the error probability among all tests (Bonferroni), so
the guarantee holds for all chosen cutoffs together.  A stratum with too few
labelled documents gets no cutoff and keeps what the fixed rules keep.

All of it is DataFrame expressions; documents are never shuffled with their
texts except to find the labelled ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantrail.llm.columns import let, text_or_empty, words_of
from quantrail.session import materialize

#: Cutoffs are tried at whole hundredths up to this one.
HIGHEST_CUTOFF = 60

#: The shares that cutoffs apply to.
SHARES = ("symbol_share", "capital_share", "repeat_line_share", "repeat_word_share")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Each window becomes one number: a hash in the high bits, its place in the
    low ones.  Sorting brings equal windows together; neighbours with equal
    hashes are compared word by word.
    """

    def count(w: Column) -> Column:
        windows = F.arrays_zip(w.alias("a"), F.slice(w, 2, F.size(w)).alias("b"), F.slice(w, 3, F.size(w)).alias("c"))
        places = F.ceil(F.log2(F.size(w).cast("double"))).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), places) - 1

        def sorted_keys(high: Column) -> Column:
            keys = F.transform(windows, lambda x, i: F.xxhash64(x).bitwiseAND(high).bitwiseOR(i))
            # The last two entries are not whole windows.
            return F.sort_array(F.slice(keys, 1, F.size(w) - 2))

        def in_pairs(keys: Column, same) -> Column:
            """The keys that are the same as the one before or after."""
            return let(keys, lambda s: F.filter(s, lambda k, j: same(k, F.get(s, j + 1)) | same(k, F.get(s, j - 1))))

        def covered(high: Column) -> Column:
            def same_words(k: Column, other: Column) -> Column:
                p, q = (x.bitwiseAND(F.bitwise_not(high)).cast("int") for x in (k, other))
                return (w[p] == w[q]) & (w[p + 1] == w[q + 1]) & (w[p + 2] == w[q + 2])

            alike = in_pairs(sorted_keys(high), lambda k, other: k.bitwiseXOR(other).bitwiseAND(high) == 0)
            starts = F.sort_array(F.transform(in_pairs(alike, same_words), lambda k: k.bitwiseAND(F.bitwise_not(high))))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                lambda acc, p: F.struct(
                    (acc["n"] + p + 3 - F.greatest(acc["end"], p)).alias("n"), (p + 3).alias("end")
                ),
                lambda acc: acc["n"],
            )

        return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(F.bitwise_not(mask), covered))

    return let(words, count)


def measure(text: str | Column) -> Column:
    """A struct of a text's counts and shares; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words``, and the four shares, which are 0 without words.
    """
    text = text_or_empty(text)

    def counts(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"),
            repeated_words(w).alias("n_repeat_words"),
        )

    def shares(c: Column) -> Column:
        over = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
        return F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["again"].cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            over(c["n_symbols"], c["word_chars"]).alias("symbol_share"),
            over(c["capitals"], c["word_chars"]).alias("capital_share"),
            over(c["lines"]["again"], c["lines"]["all"]).alias("repeat_line_share"),
            over(c["n_repeat_words"], c["n_words"]).alias("repeat_word_share"),
        )

    return let(let(words_of(text), counts), shares)


def base_failed(m: Column) -> Column:
    """Whether a measured text fails a fixed rule."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def log_factorial(n: Column) -> Column:
    """The logarithm of n!, by Stirling's series from n + 8 downwards."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    product = (n + 1.0) * (n + 2) * (n + 3) * (n + 4) * (n + 5) * (n + 6) * (n + 7) * (n + 8)
    return series - F.log(product)


def at_most_probability(k: Column, n: Column, p: Column) -> Column:
    """The chance of at most ``k`` hits in ``n`` trials of chance ``p``.

    The terms from ``k`` down to 0 are summed relative to the largest, so large
    ``n`` do not underflow.  It is 1 where ``k`` is not below ``n * p``; there
    no test can pass.
    """
    k, n = k.cast("double"), n.cast("double")
    first = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(p) + (n - k) * F.log(1 - p)
    ratios = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k.cast("long")),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda acc, i: F.struct(
            (acc["sum"] + acc["term"]).alias("sum"),
            (acc["term"] * (k - i) / (n - k + i + 1) * (1 - p) / p).alias("term"),
        ),
        lambda acc: acc["sum"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(first) * ratios)


def choose_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    measures: str = "measures",
    key: str = "doc_id",
    false_rejection: float = 0.05,
    error: float = 0.05,
    good_weight: float = 20.0,
) -> DataFrame:
    """The certified cutoff of each stratum and rule.

    ``measured`` has the key, the stratum and what ``measure`` returns.
    ``labels`` has the key and ``quality`` (1 is good); repeated labels count
    once, the highest winning, and rows with a null key count as unlabelled.  A
    null stratum is one of its own.  Returns ``stratum, rule, cutoff, n_good,
    n_good_rejected, n_bad_rejected``.

    With probability ``1 - error``, the cutoffs of every stratum together
    reject at most ``false_rejection`` of its good documents.  Among the
    certified cutoffs of a rule the one with the most bad documents rejected
    wins, each good one rejected weighing ``good_weight`` bad ones; ties go to
    the loosest, and a rule that gains nothing gets no cutoff.
    """
    quality = labels.where(F.col("quality").isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max("quality").alias("_good"))
    rows = measured.select(F.col(key).alias("_key"), F.col(stratum).alias("stratum"), F.col(measures).alias("m"))
    measured = rows.where(~base_failed(F.col("m"))).join(quality, "_key")
    bins = (
        measured.select(
            "stratum",
            "_good",
            F.explode(
                F.array(*[F.struct(F.lit(s).alias("rule"), F.col("m")[s].alias("share")) for s in SHARES])
            ).alias("r"),
        )
        # A share above cutoff c / 100 lies in bin c + 1 or higher.
        .groupBy("stratum", F.col("r.rule").alias("rule"), F.least(F.ceil(F.col("r.share") * 100), F.lit(HIGHEST_CUTOFF + 1)).alias("bin"))
        .agg(F.sum(F.col("_good")).alias("good"), F.sum(1 - F.col("_good")).alias("bad"))
    )
    rules = bins.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"), F.map_from_entries(F.collect_list(F.struct("bin", F.struct("good", "bad")))).alias("by_bin"))
    tests = rules.withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))) * (HIGHEST_CUTOFF + 1)).select(
        "stratum", "rule", "n_good", "tests", "by_bin", F.explode(F.sequence(F.lit(0), F.lit(HIGHEST_CUTOFF))).alias("cutoff")
    )

    def above(which: str) -> Column:
        chosen = F.filter(F.map_entries("by_bin"), lambda e: e["key"] > F.col("cutoff"))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda n, e: n + e["value"][which])

    tried = tests.select("stratum", "rule", "n_good", "tests", (F.col("cutoff") / 100).alias("cutoff"), above("good").alias("n_good_rejected"), above("bad").alias("n_bad_rejected"))
    chance = at_most_probability(F.col("n_good_rejected"), F.col("n_good"), F.lit(false_rejection / len(SHARES)))
    gain = F.col("n_bad_rejected") - good_weight * F.col("n_good_rejected")
    best = (
        tried.where((chance <= error / F.col("tests")) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by(F.struct("cutoff", "n_good", "n_good_rejected", "n_bad_rejected"), F.struct(gain, "cutoff")).alias("best"))
    )
    return best.select("stratum", "rule", "best.*")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", measures: str = "measures") -> DataFrame:
    """``measured`` with the columns ``base_failed``, ``broken`` and ``kept``.

    ``broken`` names the cutoff rules that a row breaks; a row is kept if it
    breaks no rule of either kind.  Columns of these names are replaced.
    ``cutoffs`` has a few rows per stratum; it is written once, so that Spark
    knows its size and joins it without moving the documents.
    """
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(F.collect_list(F.struct("rule", "cutoff")).alias("_cutoffs"))
    m = F.col(measures)
    share = F.create_map(*[x for s in SHARES for x in (F.lit(s), m[s])])
    broken = F.filter(F.coalesce("_cutoffs", F.array()), lambda c: share[c["rule"]] > c["cutoff"])
    return (
        measured.join(materialize(by_stratum, "cutoffs"), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("broken", F.transform(broken, lambda c: c["rule"]))
        .withColumn("base_failed", base_failed(m))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .drop("_stratum", "_cutoffs")
    )
