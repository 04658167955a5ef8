"""Quality rules with thresholds that adapt to each language and source.

Text statistics are computed by Spark's own functions. Quantile sketches of
them, which merge in any order, are kept per language and source. A document is
dropped when a statistic lies far outside the middle half of its group. The fewer
documents a group has, the more the limits of its whole language count. They are
joined back to the documents, so one group's habits (long words, tables) do not
decide over another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import cut_lineage

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents with which a group's own limits count as much as its language's.
EVEN_ROWS = 20
#: A limit lies this many times the middle half's width beyond the middle half,
#: plus a margin by statistic, without which a statistic that hardly ever
#: differs from 0 would have no room at all. The margins for repeats leave room for
#: a short text, of three lines for instance, whose heading comes again at its end.
WIDTHS = 3.0
MARGINS = {"symbol_share": 0.02, "dup_line_share": 0.35, "repeat_share": 0.3, "word_length": 1.0}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def add_statistics(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by its statistics, all bigint, and ``_n_lines``, its lines
    that hold a word; a null text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text. Windows are compared by 64-bit hash, and only where
    some hash repeats are they sorted to find which.
    """
    return (
        documents.drop(*STATISTICS)
        .withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("_words", F.filter(F.split("text", SPACES), lambda word: word != ""))
        .withColumn("_lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("n_symbols", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint"))
        .drop("text")
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
        .withColumn("_n_lines", F.size("_lines"))
        .drop("_lines")
        .withColumn(
            "_windows",
            F.transform(
                F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
                lambda word, at: F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2)),
            ),
        )
        .drop("_words")
        .withColumn(
            "_windows",
            F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(
                    F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))
                ),
            ).otherwise(F.array()),
        )
        .withColumn(
            "_repeated",
            F.filter(
                "_windows",
                lambda one, at: F.coalesce(F.get("_windows", at - 1)["window"] == one["window"], F.lit(False))
                | F.coalesce(F.get("_windows", at + 1)["window"] == one["window"], F.lit(False)),
            ),
        )
        .withColumn("_repeated", F.sort_array(F.transform("_repeated", lambda one: one["at"])))
        .withColumn(
            "n_repeat_words",
            F.aggregate(
                F.transform(
                    "_repeated",
                    lambda start, at: F.least(F.lit(3), F.coalesce(F.get("_repeated", at + 1) - start, F.lit(3))),
                ),
                F.lit(0).cast("bigint"),
                lambda total, words: total + words,
            ),
        )
        .drop("_windows", "_repeated")
    )


def limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each statistic per ``lang`` and
    ``source``; null is a group like any other."""
    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("_rows"), *(F.kll_sketch_agg_double(name).alias(name) for name in MARGINS)
    )
    own = cut_lineage(own)
    merged = own.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(f"_all_{name}") for name in MARGINS))
    merged = merged.withColumnRenamed("lang", "_lang")
    bounds = []
    own_part = F.col("_rows") / (F.col("_rows") + EVEN_ROWS)
    for name, margin in MARGINS.items():
        ends = []
        for sketch in (name, f"_all_{name}"):
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75))
            room = WIDTHS * (high - low) + margin
            ends.append((low - room, high + room))
        for end, own_end, shared_end in zip(("min", "max"), *ends):
            bounds.append((own_part * own_end + (1 - own_part) * shared_end).alias(f"_{end}_{name}"))
    return own.join(merged, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *bounds
    )


def judge(documents: DataFrame) -> DataFrame:
    """Rows with ``text``, ``lang`` and ``source`` in; the same rows without the
    text, with its statistics, ``base_failed`` and ``kept`` out.

    ``base_failed`` marks texts of under 50 words and those of which more than
    half repeats. The adaptive limits are learnt from, and hold for, the rest.
    """
    measured = add_statistics(documents.drop("base_failed", "kept")).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    measured = cut_lineage(measured)
    words = F.greatest("n_words", F.lit(1))
    shares = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }
    rest = measured.where(~F.col("base_failed"))
    bounds = limits(rest.select("lang", "source", *(share.alias(name) for name, share in shares.items())))
    fits = F.lit(True)
    for name, share in shares.items():
        fits &= share.between(F.col(f"_min_{name}"), F.col(f"_max_{name}"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return measured.join(bounds, same_group, "left").select(
        *measured.drop("_n_lines").columns, (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept")
    )
