"""Allowing or blocking pages by their URL.

Rules decide the URLs they fit.  For the rest, gradient-boosted trees learn
from the URLs that rules decided, by how a URL looks: lengths, depth, share of
digits, entropy, parameters, and how rules treated others with the same host
suffix or the same first part of the path.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Different decided URLs that the trees are fitted on, about: the bound of what
#: is learned from.  The statistics of suffixes cover all decided URLs.
TRAINING_URLS = 20_000
#: Parts of the decided URLs; a URL is learned from with the statistics of the others.
FOLDS = 5
#: Decided URLs that the overall share counts as, in the share of a suffix.
PRIOR_ROWS = 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty without a ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules, each a host and the start of a path, that
    fits; null if none does.  A rule holds for its host and all subdomains."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character of a text."""
    total = F.length(text)
    share = lambda c: (total - F.length(F.replace(text, c, F.lit("")))) / total
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda acc, c: acc - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.length(url)
    count = lambda text, of: F.regexp_count(text, F.lit(of)).cast("double")
    return {
        "url_length": length.cast("double"), "host_length": F.length(host).cast("double"),
        "host_depth": count(host, r"\."), "path_depth": count(path, "/"),
        "digit_share": count(url, "[0-9]") / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, _entropy(url)).otherwise(0.0),
        "parameters": count(url, "[?&][^=&#]*="), "has_fragment": count(url, "#"),
    }


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Add host, path, ``rule`` and ``verdict`` to pages.

    ``rules`` maps rules such as ``example.org/es/`` to allow or block.  The
    longest rule that fits decides, else the trees do.  If rules decided no
    URL, or all alike, nothing can be learned: the rest then get that one
    verdict, or allow.  A null URL counts as empty.  Rows are kept as they
    are, repeats too; columns of the same names are replaced.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = split_url(text)
    split = pages.withColumns({"host": host, "path": path})
    ruled = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))

    suffix = F.substring_index("host", ".", -1)
    section = F.get(F.split("path", "/"), F.lit(1))
    looks = ruled.select("*", by_rule.alias("_given"), F.struct(
        *[c.alias(n) for n, c in _features(text, F.col("host"), F.col("path")).items()]).alias("_looks"),
        suffix.alias("_suffix"), F.coalesce(section, F.lit("")).alias("_section"),
        F.xxhash64(text).alias("_hash"))

    blocked = F.count_if(F.col("_given") == BLOCK)
    decided = looks.where(F.col("_given").isNotNull())
    total = decided.agg(F.count("*").alias("n"), blocked.alias("blocked"),
                        F.approx_count_distinct("_hash").alias("urls")).first()
    if total["blocked"] in (0, total["n"]):
        only = BLOCK if total["n"] and total["blocked"] else ALLOW
        return ruled.withColumn("verdict", F.coalesce(by_rule, F.lit(only)))

    share = total["blocked"] / total["n"]
    fold = F.pmod("_hash", F.lit(FOLDS)).cast("int")
    in_fold = lambda condition: F.array(*[F.count_if(condition & (fold == i)) for i in range(FOLDS)])
    for key in ("_suffix", "_section"):
        known = decided.groupBy(key).agg(F.struct(
            F.count("*").alias("n"), blocked.alias("blocked"), in_fold(F.lit(True)).alias("fold_n"),
            in_fold(F.col("_given") == BLOCK).alias("fold_blocked")).alias(f"{key}_counts"))
        looks = looks.join(known, key, "left")

    def blocked_share(key: str) -> Column:
        """Share of blocked URLs among those with the same ``key``; for a decided
        URL without its own fold, or the trees would learn the rules back."""
        counts = F.col(f"{key}_counts")
        others = lambda n: F.coalesce(counts[n] - F.when(F.col("_given").isNotNull(), counts[f"fold_{n}"][fold]).otherwise(0), F.lit(0))
        return ((others("blocked") + PRIOR_ROWS * share) / (others("n") + PRIOR_ROWS)).alias(f"{key}_share")

    looked = list(_features(text, F.col("host"), F.col("path")))
    names = [f"_{n}" for n in looked] + ["_suffix_share", "_section_share"]
    rows = looks.select(*ruled.columns, "_given", "_hash", *[F.col(f"_looks.{n}").alias(f"_{n}") for n in looked],
                        blocked_share("_suffix"), blocked_share("_section"))

    # Drawn by URL and not by row, so that a URL that fills the table is one
    # weighted row, and few different ones are all drawn.
    drawn = F.pmod("_hash", F.lit(1_000_003)) < min(1.0, TRAINING_URLS / total["urls"]) * 1_000_003
    training = (rows.where(F.col("_given").isNotNull() & drawn)
                .groupBy("_hash", *names, (F.col("_given") == BLOCK).cast("double").alias("_label"))
                .agg(F.count("*").cast("double").alias("_weight")))
    vectors = VectorAssembler(inputCols=names, outputCol="_vector")
    trees = GBTClassifier(featuresCol="_vector", labelCol="_label", weightCol="_weight", predictionCol="_blocked",
                          maxIter=10, maxDepth=4, seed=7).setRawPredictionCol("_raw").setProbabilityCol("_probability")
    learned = F.when(F.col("_blocked") > 0.5, BLOCK).otherwise(ALLOW)
    return trees.fit(vectors.transform(training)).transform(vectors.transform(rows)).select(
        *ruled.columns, F.coalesce("_given", learned).alias("verdict"))
