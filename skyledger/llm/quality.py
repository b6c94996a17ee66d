"""Quality rules whose cutoffs come with a guarantee (Angelopoulos et al., "Learn then Test", 2021).

Fixed base rules reject texts that are too short or mostly repetition. Each further rule is a share
of the text that must not exceed a cutoff, which is chosen per stratum from labelled documents:

1. A tuning fold proposes, for each rule, the cutoff that best parts good from bad.
2. Relaxing all proposals point by point gives a ladder of ever more lenient filters.
3. The holdout fold gives each rung an exact binomial bound on the share of good documents that it
   rejects, and the strictest rung whose bound is within the allowed risk is taken.

The rungs are nested, so they are a fixed sequence of tests and cost no correction. The error
probability is divided among the families of strata that are tested (Bonferroni), so that all
guarantees hold at once. Everything here is built-in functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count
from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.binomial import upper_bound
from skyledger.llm.corpus import to_keyed_rows, row_key
from skyledger.llm.text_statistics import text_statistics
from skyledger.operators.joins import add_stage_boundary
from skyledger.scratch import Workspace, materialize

# Each rule as the two counts of `text_statistics` that are its part and its whole.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# One labelled text in this many goes to the tuning fold.
NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityPolicy:
    """What the filter rejects outright, and what it promises about the rest.

    With probability `confidence`, the rules reject in no family more than the share `risk` of
    the good texts that pass the base rules, provided that the labelled texts are typical. A
    family is one stratum if that has enough labels, and else several together: see `calibrate`.
    """

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    fewest_words: int = 50
    most_repeat_percent: int = 50
    rules: Mapping[str, tuple[str, str]] = field(default_factory=RULES.copy)

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("risk and confidence must lie between 0 and 1")


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's `key`, `text_statistics`, `base_failed`, `broken_rules` and `kept`.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. `risk_bound` is what the holdout
    certifies for the family of the row's stratum. Where it is null, even all labels together are
    too few to certify anything, and only the base rules apply.

    Null and empty texts fail the base rules, and long ones are measured whole. A null stratum is
    the stratum with the empty name. A share equal to its cutoff passes. Repeated rows and null
    ids are judged like any other, and an empty table gives no rows. Other columns are ignored,
    whatever their names.
    """
    scored = materialize(score_documents(docs, policy))
    cutoffs = calibrate_cutoffs(scored, labels, policy).select(
        "stratum", "cutoffs", "risk_bound"
    )
    broken = F.filter(
        F.lit(list(policy.rules)),
        lambda _, at: F.get("percents", at) > F.get("cutoffs", at),
    )
    judged = scored.join(cutoffs, "stratum", "left").withColumn("broken_rules", broken)
    kept = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return judged.withColumn("kept", kept).drop("percents", "cutoffs")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return, unchanged, the rows that `judge_quality` keeps."""
    rejected = (
        evaluate_quality(docs, labels, policy).filter(~F.col("kept")).select("key")
    )
    return (
        to_keyed_rows(docs)
        .join(add_stage_boundary(rejected.distinct()), "key", "left_anti")
        .select("row.*")
    )


def score_documents(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Measure each row, apply the base rules, and give each rule's share in `percents`."""
    stratum = F.coalesce(F.col(policy.stratum).cast("string"), F.lit("")).alias(
        "stratum"
    )
    counts = text_statistics(docs, F.struct(row_key(), stratum))
    base_failed = (F.col("n_words") < policy.fewest_words) | (
        100 * F.col("n_repeat_words") > policy.most_repeat_percent * F.col("n_words")
    )
    percents = (
        F.ceil(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("int")
        for part, whole in policy.rules.values()
    )
    return counts.select(
        "carried.*",
        "*",
        base_failed.alias("base_failed"),
        F.array(*percents).alias("percents"),
    ).drop("carried")


def calibrate_cutoffs(
    scored: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the certified `cutoffs` of each stratum, in percent, with the evidence for them.

    Strata with too few good labels to certify anything, or with none, are `pooled`. A pool that
    is still too small is calibrated on `all_labels` instead. The guarantee then holds for the
    labelled strata of the pool, or of the corpus, as a whole, and not for each of them.

    Null labels are ignored. Copies of a text count once, since they are no independent evidence,
    and a text with conflicting labels counts as good.
    """
    with Workspace() as work:
        examples = work.store(_build_labelled_examples(scored, labels))
        strata = work.store(_summarize_strata(scored, examples))
        pooled, all_labels, error = _plan_tests(strata, policy)
        family = F.struct(F.when(~pooled, F.col("stratum")).alias("alone")).alias(
            "family"
        )
        families = strata.select(
            "stratum",
            pooled.alias("pooled"),
            (pooled & all_labels).alias("all_labels"),
            family,
        )

        examples = examples.join(families, "stratum")
        if all_labels:
            pool = F.struct(F.lit(None).cast("string").alias("alone"))
            examples = examples.withColumn(
                "family", F.explode(F.array_distinct(F.array("family", pool)))
            )
        proposed = work.store(
            _propose_cutoffs(examples.filter(~F.col("holdout")), 1 / policy.risk)
        )
        ladder = _count_false_rejections(
            examples.filter(F.col("holdout") & F.col("good")), proposed
        )
        bound = upper_bound(F.col("false_rejections"), F.col("n_holdout"), error)
        bounded = work.store(ladder.withColumn("risk_bound", bound))

        strictest = F.min(
            F.struct("relaxed_by", "n_holdout", "false_rejections", "risk_bound")
        )
        certified = bounded.filter(F.col("risk_bound") <= policy.risk)
        chosen = (
            certified.groupBy("family")
            .agg(strictest.alias("rung"))
            .join(proposed, "family")
        )
        cutoffs = F.transform(
            "proposed", lambda percent: percent + F.col("rung.relaxed_by")
        )
        table = families.join(chosen, "family").withColumn("cutoffs", cutoffs)
        return materialize(
            table.select("stratum", "pooled", "all_labels", "cutoffs", "rung.*")
        )


def _build_labelled_examples(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled text that passes the base rules once per stratum, with its fold."""
    verdicts = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).dropna()
    )
    open_cases = scored.filter(~F.col("base_failed")).select(
        "key.*", "stratum", "percents"
    )
    return (
        open_cases.join(add_stage_boundary(verdicts), "doc_id")
        .groupBy("stratum", "edition", "percents")
        .agg(F.max("good").alias("good"))
        .withColumn("holdout", F.pmod("edition", F.lit(NUM_FOLDS)) != 0)
    )


def _summarize_strata(scored: DataFrame, examples: DataFrame) -> DataFrame:
    """Count the good holdout texts of every stratum, and say whether it has one to tune on."""
    unlabelled = scored.select("stratum")
    return (
        examples.unionByName(unlabelled, allowMissingColumns=True)
        .groupBy("stratum")
        .agg(
            F.count_if(F.col("good") & F.col("holdout")).alias("evidence"),
            (F.count_if(F.col("good") & ~F.col("holdout")) > 0).alias("tunable"),
        )
    )


def _plan_tests(strata: DataFrame, policy: QualityPolicy) -> tuple[Column, bool, float]:
    """Say which strata are pooled, whether their pool needs all labels, and each test's error.

    More tests need more evidence each, which fewer strata have, so the fewest that suffice are
    taken. Only numbers of labels decide, never what a rule rejects, so the choice costs no error.
    """

    def needed(tests: int) -> float:
        return log((1 - policy.confidence) / tests) / log1p(-policy.risk)

    # Distinct counts grow only with the root of the number of labels.
    sizes = (
        strata.groupBy("evidence", "tunable")
        .agg(F.count("*").alias("strata"))
        .collect()
    )
    total = sum(size.strata for size in sizes)
    for allowed in count(1):
        pool = [
            size
            for size in sizes
            if size.evidence < needed(allowed) or not size.tunable
        ]
        tests = max(total - sum(size.strata for size in pool) + bool(pool), 1)
        if tests <= allowed:
            break
    pooled = (F.col("evidence") < needed(allowed)) | ~F.col("tunable")
    evidence = sum(size.evidence * size.strata for size in pool)
    suffices = evidence >= needed(tests) and any(size.tunable for size in pool)
    return pooled, bool(pool) and not suffices, (1 - policy.confidence) / tests


def _propose_cutoffs(tuning: DataFrame, cost: float) -> DataFrame:
    """Propose a cutoff per family and rule; losing a good text costs as much as `cost` bad ones.

    A bad text counts only for the rule on which it stands out most. Otherwise every rule would
    tighten to catch what another catches anyway. Of equally good cutoffs the middle one is taken.
    """
    shares = tuning.select(
        "family", "edition", "good", F.posexplode("percents").alias("rule", "percent")
    )
    good = shares.filter("good")
    usual = good.groupBy("family", "rule").agg(
        F.avg("percent").alias("mean"), F.stddev_pop("percent").alias("spread")
    )
    oddness = F.round((F.col("percent") - F.col("mean")) / (F.col("spread") + 1), 6)
    blamed = (
        shares.filter(~F.col("good"))
        .join(add_stage_boundary(usual), ["family", "rule"])
        .groupBy("family", "edition", "good")
        .agg(F.max(F.struct(oddness, "rule", "percent")).alias("worst"))
        .select("family", "edition", "good", "worst.rule", "worst.percent")
    )
    worth = F.sum(F.when(F.col("good"), -round(cost)).otherwise(1)).alias("worth")
    gain = F.sum(
        F.when(F.col("percent") > F.col("cutoff"), F.col("worth")).otherwise(0)
    )
    gains = (
        good.unionByName(blamed)
        .groupBy("family", "rule", "percent")
        .agg(worth)
        .withColumn("cutoff", _explode_percent_range())
        .groupBy("family", "rule", "cutoff")
        .agg(gain.alias("gain"))
    )
    ranked = gains.withColumn(
        "most", F.max("gain").over(Window.partitionBy("family", "rule"))
    )
    best = ranked.filter(F.col("gain") == F.col("most")).groupBy("family", "rule")
    ties = best.agg(F.sort_array(F.collect_list("cutoff")).alias("ties"))
    middle = F.get("ties", (F.size("ties") / 2).cast("int")).alias("cutoff")
    by_rule = F.sort_array(F.collect_list(F.struct("rule", middle))).cutoff
    return ties.groupBy("family").agg(by_rule.alias("proposed"))


def _count_false_rejections(holdout: DataFrame, proposed: DataFrame) -> DataFrame:
    """Count the good holdout texts that each relaxation of the proposed cutoffs still rejects."""
    excess = F.array_max(
        F.zip_with("percents", "proposed", lambda share, cutoff: share - cutoff)
    )
    rejected = F.when(F.col("excess") > F.col("relaxed_by"), F.col("count")).otherwise(
        0
    )
    return (
        holdout.join(proposed, "family")
        .groupBy("family", excess.alias("excess"))
        .count()
        .withColumn("relaxed_by", _explode_percent_range())
        .groupBy("family", "relaxed_by")
        .agg(
            F.sum("count").alias("n_holdout"), F.sum(rejected).alias("false_rejections")
        )
    )


def _explode_percent_range() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(100)))
