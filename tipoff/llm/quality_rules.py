"""Quality rules whose thresholds follow the data, from mergeable quantile sketches.

Each text is measured with SQL functions. Per language and source, a KLL sketch summarises each measure; sketches of
sources merge into their language's. A text is rejected when a measure lies far above what is usual in its source,
where "far" is set by the spread of the middle half. So a source of tables may hold more symbols than one of novels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.words import WORD
from tipoff.session import checkpointed

#: Base rules: fewer words than this, or a larger share (in %) of words in repeated 3-word windows, is never kept.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Lines added to a text's own when its share of duplicate lines is taken, so that one pair in a short text is none.
ADDED_LINES = 5
#: Measures and the least distance above the usual range at which a text stands out.
SLACK = {"symbols": 0.2, "duplicate_lines": 0.3, "repeated_words": 0.3}
#: How many times the middle half's width a text may lie above it.
SPREADS = 4.0
#: Sources with fewer documents are judged by their language.
LEAST_DOCUMENTS = 100


def _measures(docs: DataFrame, carried: Column) -> DataFrame:
    """`carried` beside each text's counts. Every step reads columns of the one before, so none is computed twice."""
    words = docs.select(carried.alias("doc"), "lang", "source", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    word = lambda i: F.get("words", i)
    windows = F.transform(
        F.expr("IF(size(words) >= 3, sequence(0, size(words) - 3), CAST(array() AS ARRAY<INT>))"),
        lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("hash"), i.alias("at")),
    )
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))
    counted = words.select(
        "doc",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.sort_array(windows).alias("windows"),
    )
    same = lambda x, i: F.get("windows", i)["hash"].eqNullSafe(x["hash"])
    repeated = F.filter("windows", lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
    counted = counted.select(
        "*",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.transform(repeated, lambda x: x["at"])).alias("starts"),
    )
    # A repeated window covers three words, less what the next one covers as well.
    covered = F.transform("starts", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - x, F.lit(3))))
    n_repeat = F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    return counted.select("doc", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.size("lines").alias("n_lines"), n_repeat.alias("n_repeat_words"))


def _limits(rates: DataFrame) -> DataFrame:
    """(lang, source, limit of each measure) for every language and source."""
    sketches = rates.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(x).alias(x) for x in SLACK))
    sketches = checkpointed(sketches, "sketches")
    languages = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(x).alias(f"lang_{x}") for x in SLACK))
    both = sketches.alias("s").join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(name)).otherwise(F.col(f"lang_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(F.lit(SLACK[name]), SPREADS * (high - low))).alias(f"most_{name}")

    return both.select(F.col("s.lang").alias("of_lang"), F.col("s.source").alias("of_source"), *map(limit, SLACK))


def judged_documents(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """(doc, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) for each input row.

    `doc` holds the columns of `docs` named in `carried`, or all. `word_chars` counts the characters of words, `n_symbols`
    those of `#*$%&|<>`, `n_dup_lines` the lines with a word that equal an earlier line, and `n_repeat_words` the words
    in 3-word windows that the text has twice or more. Texts that fail a base rule are not kept, nor are those that
    exceed a limit of their language and source. Null and blank texts have no words, so they fail. Null languages and sources are
    groups of their own. Rows with a repeated or null doc_id are judged one by one.
    """
    carry = F.struct(*(F.col(f"`{x}`") for x in (carried or docs.columns)))
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    counted = _measures(whole, carry)
    rows = F.greatest("n_words", F.lit(1))
    rates = counted.withColumns(
        {
            "symbols": F.col("n_symbols") / rows,
            "duplicate_lines": F.col("n_dup_lines") / (F.col("n_lines") + ADDED_LINES),
            "repeated_words": F.col("n_repeat_words") / rows,
            "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
        }
    )
    rates = checkpointed(rates, "measures")
    own = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = ~F.col("base_failed")
    for name in SLACK:
        within = within & (F.col(name) <= F.col(f"most_{name}"))
    # Limits come from texts that pass the base rules; a source without any has none, and keeps none. They are stored, so
    # that the planner knows their size: a small table is broadcast and no text is shuffled, a large one is merged.
    limits = checkpointed(_limits(rates.where("not base_failed")), "limits")
    judged = rates.join(limits, own, "left").withColumn("kept", F.coalesce(within, F.lit(False)))
    return judged.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
