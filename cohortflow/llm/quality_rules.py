"""Quality rules with robust multivariate outlier rejection, in built-in Spark functions only.

Every text is reduced to a few counts. Fixed rules reject texts that are too short
or mostly repetition. The others are compared with their peers, the texts of the
same language and source: a minimum-covariance-determinant estimate gives the
centre and spread of the transformed counts among the most central share of each
group, and texts whose Mahalanobis distance from it is too large are rejected.

The estimate is the set of the closest share of a group whose covariance has the
smallest determinant. It is looked for from several starts: medians and quartiles, and
some small random sets. Each concentration step keeps the texts closest to the present
estimate and takes mean and covariance from them; after a few steps the best start goes on
until its determinant no longer falls. All of it is aggregation that Spark combines
map-side, and texts meet their group's estimate in shares, so a source that holds a third
of all rows burdens no single task. The covariance is factorised in column expressions,
one row per group and start.

Groups with too few texts for an estimate of their own share one, first by
language, then over all. Missing texts and texts without words fail the base rules.
Missing languages and sources are values like any other. Repeated rows are judged
alike; other columns are not read.
"""

from __future__ import annotations

from math import erf, exp, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.row_filter import without_rows
from cohortflow.sources.storage import new_run_dir

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of a group that the estimate is taken from.
CORE_SHARE = 0.6
#: Random sets that the search starts from, besides the medians, and their expected size.
RANDOM_STARTS = 3
START_SIZE = 12
#: Concentration steps of every start before the best one is chosen.
FIRST_STEPS = 2
#: The search ends once no group's logarithm of the determinant falls by more than this.
SETTLED = 0.001
#: Smallest group with an estimate of its own.
LEAST_GROUP = 100
#: Shares that each group's texts are split into where they meet its estimate.
SHARES = 64
#: Squared distance beyond which a text is rejected. Among five normally distributed
#: statistics one text in 10^8 lies beyond it.
CUTOFF = 45.0
#: Transformed statistics with the least standard deviation that counts as a
#: difference, so that groups in which nearly all texts are alike reject no small change.
STATISTICS = {
    "length": ("ln(n_words)", 1.0),
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("ln(1 + 100 * n_symbols / word_chars)", 0.3),
    "copied_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "repetition": ("sqrt(n_repeat_words / n_words)", 0.1),
}


#: Counts of one text. A one-element ``transform`` names a value that is used more than
#: once, so that it is computed once.
COUNTS = r"""
transform(array(array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')), words -> named_struct(
    'n_words', bigint(size(words)),
    'word_chars', bigint(length(concat_ws('', words))),
    'n_symbols', bigint(regexp_count(text, '[#*$%&|<>]')),
    'n_dup_lines', transform(
        array(filter(split(text, '\\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')),
        lines -> bigint(size(lines) - size(array_distinct(lines))))[0],
    'n_repeat_words', transform(
        array(int(ceil(log2(size(words) + 2)))),
        bits -> {repeated}
    )[0]
))[0]
"""

#: Words inside three-word windows that occur more than once. At first a window's hash
#: stands above its position in one number, so that equal windows are neighbours once
#: sorted; this shortens the hash, so windows found that way are compared by whole hashes.
REPEATED_WORDS = """
    transform(
        array(sort_array(transform(
            if(size(words) > 2, sequence(0, size(words) - 3), array()),
            i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | bigint(i)))),
        keys -> transform(
            array(sort_array(transform(
                transform(
                    filter(keys, (x, i) -> shiftright(x, bits) = shiftright(get(keys, i + 1), bits)
                                        OR shiftright(x, bits) = shiftright(get(keys, i - 1), bits)),
                    x -> int(x & (shiftleft(1L, bits) - 1))),
                i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS window, i AS place)))),
            near -> aggregate(
                sort_array(transform(
                    filter(near, (x, i) -> x.window = get(near, i + 1).window OR x.window = get(near, i - 1).window),
                    x -> bigint(x.place))),
                named_struct('n', 0L, 'end', 0L),
                (seen, x) -> named_struct('n', seen.n + x + 3 - greatest(x, seen.end), 'end', x + 3),
                seen -> seen.n))[0])[0]
"""

COUNT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(documents: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The ``keep`` columns, the counts of each text, and whether the base rules reject it."""
    counted = documents.select(*keep, F.coalesce(text, F.lit("")).alias("text")).select(
        *keep, F.expr(COUNTS.format(repeated=REPEATED_WORDS)).alias("counts")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(*keep, *(f"counts.{c}" for c in COUNT_NAMES)).withColumn("base_failed", failed)


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the factor's columns."""
    solved: list[str] = []
    for i, name in enumerate(names):
        known = "".join(f" - factor_{i}_{j} * ({z})" for j, z in enumerate(solved))
        solved.append(f"({name} - centre_{i}{known}) / factor_{i}_{i}")
    return F.expr(" + ".join(f"power({z}, 2)" for z in solved))


def _factorised(groups: DataFrame, floors: list[float]) -> DataFrame:
    """Add the lower triangular factor of each estimate's covariance ``cov_i_j``, with widened
    variances, and the logarithm of its determinant."""
    for i, floor in enumerate(floors):
        for j in range(i + 1):
            inner = "".join(f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j))
            if i == j:
                groups = groups.withColumn(f"factor_{i}_{i}", F.expr(f"sqrt(greatest(cov_{i}_{i} + {floor**2}{inner}, {floor**2}))"))
            else:
                groups = groups.withColumn(f"factor_{i}_{j}", F.expr(f"(cov_{i}_{j}{inner}) / factor_{j}_{j}"))
    kept = [f"centre_{i}" for i in range(len(floors))] + [f"factor_{i}_{j}" for i in range(len(floors)) for j in range(i + 1)]
    determinant = F.expr("2 * (" + " + ".join(f"ln(factor_{i}_{i})" for i in range(len(floors))) + ")")
    return groups.select("peers", "start", *kept, determinant.alias("determinant"))


def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution with an odd number of degrees of freedom that lies below ``x``."""
    term, total = sqrt(2 * x / pi) * exp(-x / 2), 0.0
    for k in range(1, degrees - 1, 2):
        total += term
        term *= x / (k + 2)
    return erf(sqrt(x / 2)) - total


def core_correction(share: float, degrees: int) -> float:
    """How much larger a normal distribution's covariance is than that of its central ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return share / chi_square_share(low, degrees + 2)


def _beside(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with what ``groups`` says about their peers; a large group is split over many tasks."""
    split = groups.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return rows.withColumn("share", F.pmod("row", F.lit(SHARES)).cast("int")).join(split, ["peers", "share"])


def robust_estimates(rows: DataFrame, folder: str) -> DataFrame:
    """Centre and covariance factor of each group ``peers`` of rows with the statistics' columns and a number ``row``."""
    spark = rows.sparkSession
    names, floors = list(STATISTICS), [floor for _, floor in STATISTICS.values()]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    correction = core_correction(CORE_SHARE, len(names))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def moments(core: DataFrame, scale: float) -> DataFrame:
        return core.groupBy("peers", "start").agg(
            *(F.avg(n).alias(f"centre_{i}") for i, n in enumerate(names)),
            *((scale * F.covar_pop(names[i], names[j])).alias(f"cov_{i}_{j}") for i, j in pairs),
        )

    def concentrated(estimates: DataFrame, name: str) -> DataFrame:
        distance = _distance(names)
        limits = _beside(rows, estimates).groupBy("peers", "start").agg(F.percentile_approx(distance, CORE_SHARE).alias("limit"))
        limited = stored(estimates.join(limits, ["peers", "start"]), f"{name}-limits")
        return stored(_factorised(moments(_beside(rows, limited).where(distance <= F.col("limit")), correction), floors), name)

    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    medians = stored(rows.groupBy("peers").agg(F.count("*").alias("n"), *(F.percentile_approx(n, quartiles).alias(n) for n in names)), "medians")
    central = medians.select(
        "peers",
        F.lit(0).alias("start"),
        *(F.col(n)[1].alias(f"centre_{i}") for i, n in enumerate(names)),
        # For a normal distribution the quartiles are 1.349 standard deviations apart.
        *(
            (F.pow((F.col(names[i])[2] - F.col(names[i])[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}")
            for i, j in pairs
        ),
    )
    drawn = (
        _beside(rows, medians.select("peers", "n"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(RANDOM_STARTS))))
        .where(F.pmod(F.xxhash64("row", "start"), F.greatest(F.lit(1), F.expr(f"n div {START_SIZE}"))) == 0)
    )
    estimates = stored(_factorised(central.unionByName(moments(drawn, 1.0)), floors), "starts")
    for step in range(FIRST_STEPS):
        estimates = concentrated(estimates, f"first-{step}")
    best = estimates.groupBy("peers").agg(F.min_by("start", F.struct("determinant", "start")).alias("start"))
    estimates, step, fall = stored(estimates.join(best, ["peers", "start"]), "best"), 0, 1.0
    while fall > SETTLED:
        before, estimates = estimates, concentrated(estimates, f"step-{step}")
        falls = before.select("peers", F.col("determinant").alias("before")).join(estimates, "peers")
        fall, step = falls.agg(F.max(F.col("before") - F.col("determinant"))).first()[0] or 0.0, step + 1
    return estimates


def quality_verdicts(
    documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source"
) -> DataFrame:
    """Per row: its key, the counts, ``base_failed``, the squared ``distance`` from its peers
    (missing where the base rules failed) and ``kept``."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "quality-rules")
    renamed = documents.select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.col(language).cast("string").alias("lang"), F.col(source).cast("string").alias("source")
    )
    text_counts(renamed, "id", "lang", "source").withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    sizes = counts.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_language = sizes.groupBy(F.col("lang").alias("l")).agg(F.sum(F.when(F.col("n") < LEAST_GROUP, F.col("n"))).alias("rest"))
    groups = sizes.join(by_language, F.col("lang").eqNullSafe(F.col("l"))).select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        F.when(F.col("n") >= LEAST_GROUP, F.to_json(F.array("lang", "source")))
        .when(F.col("rest") >= LEAST_GROUP, F.to_json(F.array("lang")))
        .otherwise("")
        .alias("peers"),
    )
    groups.write.parquet(f"{folder}/groups")
    named = counts.where("NOT base_failed").join(
        spark.read.parquet(f"{folder}/groups"), F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    )
    rows = named.select("id", "row", *COUNT_NAMES, "peers", *(F.expr(e).alias(n) for n, (e, _) in STATISTICS.items()))
    rows.write.parquet(f"{folder}/statistics")
    rows = spark.read.parquet(f"{folder}/statistics")
    judged = _beside(rows, robust_estimates(rows, folder)).select("id", *COUNT_NAMES, F.lit(False).alias("base_failed"), _distance(list(STATISTICS)).alias("distance"))
    failed = counts.where("base_failed").select("id", *COUNT_NAMES, "base_failed", F.lit(None).cast("double").alias("distance"))
    return judged.union(failed).select(
        F.col("id").alias(key),
        *COUNT_NAMES,
        "base_failed",
        "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).alias("kept"),
    )


def keep_good(documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The rows, with all their columns, that the rules keep."""
    # Equal texts of one language and source are judged alike, so these and the id name a
    # row's verdict even where ids are missing or repeated.
    name = [F.col(key), F.sha2(text, 256), F.col(language), F.col(source)]
    named = documents.select(
        F.struct(*(part.alias(f"part_{i}") for i, part in enumerate(name))).alias("name"),
        F.col(text).alias("text"),
        F.col(language).alias("language"),
        F.col(source).alias("source"),
    )
    rejected = quality_verdicts(named, "name", "text", "language", "source").where("NOT kept").select("name.*")
    return without_rows(documents, name, rejected)
