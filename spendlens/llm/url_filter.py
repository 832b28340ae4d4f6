"""Accepting or rejecting URLs by rules and, where none fits, by how their characters read.

URLs that rules accept and those that rules reject each train a Markov model
of characters. Every context of up to ORDER - 1 characters has its own counts
and passes the chance of what it rarely saw on to the next shorter one. A URL
is judged by its mean log-likelihood ratio under both models, against a
threshold set on URLs that trained neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import BROADCAST_ROWS, read_table, small_side
from spendlens.session import checkpointed

ORDER = 5  # characters: one and the context before it
START, END = "\u0002", "\u0003"
CHARACTERS = 1000  # an unseen character's chance is one in so many
STEPS = 100  # thresholds tried for each unit of the mean ratio
WIDEST = 20  # mean ratio beyond which thresholds aren't told apart
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CLASSES = ("allow", "block")


@dataclass(frozen=True)
class Rule:
    """Decides on URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def with_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The pages with their url's ``host`` and ``path``, the longest fitting ``rule`` and its ``ruled`` verdict."""
    part = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    pages = pages.withColumns({"host": F.translate(part("://([^/?#]*)"), UPPER, LOWER), "path": part("://[^/?#]*([^?#]*)")})
    longest = sorted(rules, key=lambda rule: -len(rule.text))
    first = lambda value: F.coalesce(*[F.when(x.fits(F.col("host"), F.col("path")), F.lit(value(x))) for x in longest], F.lit(None).cast("string"))
    return pages.withColumns({"rule": first(lambda x: x.text), "ruled": first(lambda x: x.verdict)})


def character_runs(text: Column) -> Column:
    """For each character and the end, the run of ORDER characters up to it."""
    chars = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ""))
    chars = F.concat(F.array_repeat(F.lit(START), ORDER - 1), chars, F.array(F.lit(END)))
    # Shifted side by side, since an index into the array would compute it again for each character.
    shifted = F.arrays_zip(*[F.slice(chars, x + 1, F.size(chars) - ORDER + 1).alias(f"c{x}") for x in range(ORDER)])
    return F.transform(shifted, lambda x: F.concat(*[x[f"c{place}"] for place in range(ORDER)]))


def log_ratios(runs: DataFrame, rows: int) -> DataFrame:
    """``runs(run, uses, allow, block)`` of at most ``rows`` rows with the log ratio of the last character's chances.

    In each class, a context that was followed by n characters, t of them
    different, gives what it counted the weight n and the shorter context t.
    """
    chances = None
    for length in range(1, ORDER + 1):
        last = F.substring("run", -length, length)
        counts = runs.groupBy(last.alias("tail")).agg(*[F.sum(x).alias(x) for x in CLASSES])
        counts = counts.withColumn("context", F.substring("tail", 1, length - 1))
        figures = [f(x).alias(f"{x}_{name}") for x in CLASSES for name, f in (("seen", F.sum), ("kinds", lambda x: F.count_if(F.col(x) > 0)))]
        counts = counts.join(small_side(counts.groupBy("context").agg(*figures), rows), "context")
        if chances is None:
            counts = counts.withColumns({f"{x}_shorter": F.lit(1 / CHARACTERS) for x in CLASSES})
        else:
            shorter = chances.select(F.col("tail").alias("end"), *[F.col(f"{x}_chance").alias(f"{x}_shorter") for x in CLASSES])
            counts = counts.join(small_side(shorter, rows), F.substring("tail", 2, length) == F.col("end"))
        chances = counts.select("tail", *[
            F.when(F.col(f"{x}_seen") == 0, F.col(f"{x}_shorter"))
            .otherwise((F.col(x) + F.col(f"{x}_kinds") * F.col(f"{x}_shorter")) / (F.col(f"{x}_seen") + F.col(f"{x}_kinds"))).alias(f"{x}_chance")
            for x in CLASSES
        ])
    ratio = F.ln(F.col("allow_chance") / F.col("block_chance")).alias("ratio")
    return runs.select("run", "uses").join(small_side(chances.select(F.col("tail").alias("run"), ratio), rows), "run")


def mean_ratios(positions: DataFrame, ratios: DataFrame, rows: int, sent: int = BROADCAST_ROWS) -> DataFrame:
    """``(row, score)``: the mean ratio over all of a row's ``positions(row, run)``.

    Runs that make up at least one in ``sent`` of all positions are at most so
    many. They are looked up in every task, so only the rare ones are moved.
    """
    least = 1 if rows <= sent else ratios.agg(F.sum("uses")).first()[0] / sent
    frequent = F.broadcast(ratios.where(F.col("uses") >= least).select("run", "ratio"))
    found = positions.join(frequent, "run")
    if least > 1:
        rare = ratios.where(F.col("uses") < least).select("run", "ratio")
        found = found.union(positions.join(frequent, "run", "left_anti").join(rare, "run").select(found.columns))
    return found.groupBy("row").agg((F.sum("ratio") / F.count("*")).alias("score"))


def best_threshold(scores: DataFrame) -> DataFrame:
    """One row: the ``threshold`` that tells the classes of ``scores(score, ruled)`` apart best, half way between scores.

    Both classes count the same; the threshold is 0 if one is missing.
    """
    step = F.greatest(F.lit(-WIDEST * STEPS), F.least(F.lit(WIDEST * STEPS), F.floor(F.col("score") * STEPS)))
    steps = scores.groupBy(step.alias("step")).agg(*[F.count_if(F.col("ruled") == x).alias(x) for x in CLASSES])
    below, everything = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda name, window: F.coalesce(F.try_divide(F.sum(name).over(window), F.sum(name).over(everything)), F.lit(0.0))
    both = (F.sum("allow").over(everything) > 0) & (F.sum("block").over(everything) > 0)
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, F.col("step"))) / (2 * STEPS)
    steps = steps.select(middle.alias("middle"), both.alias("both"), (share("block", below) - share("allow", below)).alias("gain")).where("both")
    return steps.agg(F.coalesce(F.max_by("middle", F.struct("gain", "middle")), F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for each row of ``pages(page_id, url)``.

    The verdict, allow or block, is that of the longest rule that fits the url.
    Others are allowed if their score, the mean log-likelihood ratio of their
    characters after ``://``, reaches the threshold. All urls that a rule fits
    are counted by the models, but for a fifth of them, chosen by hash, that
    set the threshold. A null url, or one without ``://``, has an empty host
    and path; a null one is scored like an empty text.
    """
    rows = with_rules(pages.select("page_id", "url"), rules)
    text = F.translate(F.coalesce(F.regexp_replace("url", "(?s)^.*?://", ""), F.lit("")), UPPER, LOWER)
    trains = F.pmod(F.xxhash64("url"), F.lit(5)) != 0
    rows = rows.select("page_id", "host", "path", "rule", "ruled", text.alias("text"), trains.alias("trains"), F.monotonically_increasing_id().alias("row"))
    rows = checkpointed(rows)
    learned = [F.count_if(F.col("trains") & (F.col("ruled") == x)).alias(x) for x in CLASSES]
    positions = rows.select("row", "trains", "ruled", F.explode(character_runs(F.col("text"))).alias("run"))
    runs = checkpointed(positions.groupBy("run").agg(F.count("*").alias("uses"), *learned))
    count = runs.count()
    ratios = checkpointed(log_ratios(runs, count))
    scores = checkpointed(mean_ratios(positions.select("row", "run"), ratios, count))
    scored = checkpointed(rows.drop("text").join(small_side(scores, rows.count()), "row"))
    threshold = F.lit(best_threshold(scored.where(~F.col("trains") & F.col("ruled").isNotNull())).first()["threshold"])
    verdict = F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of every row of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"))
