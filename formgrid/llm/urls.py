"""Allow or block pages by their URL: fixed rules first, then boosted trees.

Rules name a host with all its subdomains and a path prefix; the longest rule that fits
decides. URLs that a rule decides are the labelled examples for gradient-boosted trees
on lexical features (lengths, depth, digits, entropy, parameters, statistics of the host's
suffix), which judge the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formgrid.llm.rows import settle
from formgrid.llm.words import Texts, slices

ALLOW, BLOCK = "allow", "block"
RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"),
         (ALLOW, "com/fr/"), (BLOCK, "com/de/"))
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The trees are fitted on about this many labelled URLs, half of them of each verdict at most;
# more change little.
TRAINING_ROWS = 20_000
SUFFIX_BUCKETS = 1024
# The trees block a URL only when this sure; most URLs they judge resemble no rule.
SURE = 0.7
LEXICAL = ("length", "host_length", "dots", "depth", "digits", "parameters", "dashes",
           "encoded", "entropy")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without a scheme."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, UPPER.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def lexical(texts: Texts) -> np.ndarray:
    """The lexical features of every URL, a column each."""
    data, size = texts.data, len(texts)
    length = np.diff(texts.offsets)
    count = lambda *marks: texts.total(np.isin(data, [ord(m) for m in marks]))
    slash = np.cumsum(data == ord("/"))
    before = np.concatenate(([0], slash))[texts.offsets[:-1]]
    within = slash - np.repeat(before, length)
    text = np.repeat(np.arange(size), length)
    table = np.bincount(text * 256 + data, minlength=size * 256).reshape(size, 256)
    share = table / np.maximum(length, 1)[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)
    digits = texts.total((data >= 48) & (data <= 57)) / np.maximum(length, 1)
    return np.column_stack([length, texts.total(within == 2), count("."), count("/"), digits,
                            count("=", "&"), count("-", "_"), count("%"), entropy]).astype(float)


def add_features(pages: DataFrame) -> DataFrame:
    """Lexical features beside page_id, url and the other columns of ``pages``."""
    at = pages.columns.index("url")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [lexical(x) for x in slices(part.column(at), 1 << 18)]
            found = np.concatenate(found or [np.zeros((0, len(LEXICAL)))])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(c) for c in np.ascontiguousarray(found.T))],
                names=[*part.schema.names, *LEXICAL])

    added = [T.StructField(name, T.DoubleType()) for name in LEXICAL]
    return pages.mapInArrow(batches, T.StructType([*pages.schema.fields, *added]))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               training_rows: int = TRAINING_ROWS) -> DataFrame:
    """page_id, host, path, rule and verdict of every page; repeated rows all stay.

    A null URL, or one without ``://``, has an empty host and path and is judged by the
    trees. Without labelled URLs of both kinds nothing but a rule blocks a page.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    suffix = F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS))
    rows = settle(rows.select("page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
                              F.col("found.verdict").alias("decided"), suffix.alias("suffix")))
    blocked = (F.col("decided") == BLOCK).cast("double")
    counts = rows.groupBy("suffix").agg(F.count("*").alias("seen"), F.count("decided"),
                                        F.coalesce(F.sum(blocked), F.lit(0.0))).collect()
    labelled, bad = sum(r[2] for r in counts), sum(r[3] for r in counts)
    if not 0 < bad < labelled:
        return rows.select("page_id", "host", "path", "rule",
                           F.coalesce("decided", F.lit(ALLOW)).alias("verdict"))
    seen, risk = [0.0] * SUFFIX_BUCKETS, [bad / labelled] * SUFFIX_BUCKETS
    for bucket, n, known, wrong in counts:
        seen[bucket] = float(np.log1p(n))
        risk[bucket] = (wrong + 10 * bad / labelled) / (known + 10)
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("suffix").cast("int"))
    ready = VectorAssembler(inputCols=[*LEXICAL, "suffix_seen", "suffix_risk"],
                            outputCol="features").transform(
        add_features(rows).withColumns({"suffix_seen": pick(seen), "suffix_risk": pick(risk)}))
    # Each verdict has its own share, so rare ones stay; weights restore their true numbers.
    shares = [min(1.0, training_rows / 2 / n) for n in (labelled - bad, bad)]
    share = F.when(F.col("decided") == BLOCK, shares[1]).otherwise(shares[0])
    chance = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 32)) / (1 << 32)
    examples = settle(ready.where(F.col("decided").isNotNull() & (chance < share))
                      .select("features", blocked.alias("label"), (1 / share).alias("weight")))
    if examples.select("label").distinct().count() < 2:
        judged = F.lit(ALLOW)
    else:
        trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=7,
                              cacheNodeIds=False, weightCol="weight").fit(examples)
        ready = trees.transform(ready)
        chance = vector_to_array("probability")[1]
        judged = F.when(chance >= SURE, BLOCK).otherwise(ALLOW)
    return ready.select("page_id", "host", "path", "rule",
                        F.coalesce("decided", judged).alias("verdict"))
