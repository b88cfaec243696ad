"""Finds secrets in text: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key characters with a digit in it, a value of any
kind of at least four characters after a credential's name, a bearer token or the
body of a private key. A random forest trained on labelled findings then judges its length, how its characters change
from one to the next, how much of it common words cover, the words around it and
the path of its file.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from proscenium.session import checkpointed, run_dir

CREDENTIAL = r"(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)"
ASSIGNED = rf"""{CREDENTIAL}["']?\s?[=:]\s?["']?"""
CANDIDATE = "|".join([
    r"(?<=PRIVATE KEY-----)[A-Za-z0-9+/=\\\s]{16,}+(?=-----END)",
    # The short look back comes first: it rules out most places at little cost.
    rf"""(?<=[=:]["'\s]{{0,2}})(?<={ASSIGNED})[^\s"'`<>,;&]{{3,}}[^\s"'`<>,;&.:!?)\]}}]""",
    r"(?<=[Bb]earer\s)[A-Za-z0-9._~+/-]{16,}+=*+",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
])
# Keys that show by their first characters who issued them.
ISSUED = (
    r"^(A[KS]IA[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{20}|github_pat_[A-Za-z0-9_]{20}|glpat-[A-Za-z0-9_-]{20}|xox[abeprs]-[A-Za-z0-9-]{10}|"
    r"[rs]k_live_[A-Za-z0-9]{16}|sk-[A-Za-z0-9_-]{20}|AIza[A-Za-z0-9_-]{35}$|eyJ[A-Za-z0-9_-]{10})"
)
PLAIN_NUMBER = r"^[0-9/+_-]+$"
UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
HEX = r"(?i)^[0-9a-f]+$"
HASH_NAME = r"(?i)\b(commit|sha-?[0-9]*|md5|checksum|digest|revision|etag|order|invoice|id)\W*$"
# Words that fill placeholders, names and prose rather than keys.
COMMON = (
    "example|sample|test|dummy|placeholder|changeme|your|insert|secret|token|password|user|name|data|file|image|page|"
    "version|release|index|config|default|value|number|order|report|section|chapter|table|figure|media|content|the|and|ing|tion"
)
NEAR_WORDS = r"(?i)(pass(word|wd)?|secret|token|api|key|auth|bearer|credential|private)\W*$"
TEST_PATHS = r"(?i)(^|[/_.-])(tests?|examples?|docs?|fixtures?|samples?)([/_.-]|$)"
FEATURES = ["length", "changes", "digits", "upper", "lower", "distinct", "words", "named", "assigned", "quoted", "test_path", "issued"]
CUT = "\x01"


def _parts(text: Column) -> Column:
    """The text cut around candidates: prose at even places, candidates at odd ones."""
    return F.split(F.regexp_replace(F.translate(text, CUT, " "), CANDIDATE, f"{CUT}$0{CUT}"), CUT)


def find_candidates(documents: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """(key, part, start, candidate, before, after, path), one row for each candidate in a text.

    ``start`` counts characters from 0. Null and empty texts have none.
    """
    at = F.explode(F.sequence(F.lit(1), F.size("_parts") - 2, F.lit(2)))
    around = lambda i: F.coalesce(F.get("_parts", i), F.lit(""))
    return (
        documents.where(F.col(text).rlike(CANDIDATE))
        .select(F.col(key), _parts(F.col(text)).alias("_parts"), (F.col(path) if path else F.lit("")).alias("path"))
        .where(F.size("_parts") >= 3)
        .select("*", at.alias("part"))
        .select(
            key, "part",
            F.aggregate(F.slice("_parts", F.lit(1), F.col("part")), F.lit(0), lambda a, x: a + F.length(x)).alias("start"),
            around(F.col("part")).alias("candidate"),
            F.right(around(F.col("part") - 1), F.lit(40)).alias("before"), F.left(around(F.col("part") + 1), F.lit(40)).alias("after"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
    )


def add_features(findings: DataFrame) -> DataFrame:
    """``findings`` with one double column for each of ``FEATURES``, named ``f_<feature>``."""
    c, n = F.col("candidate"), F.length("candidate").cast("double")
    count = lambda pattern: F.regexp_count(c, F.lit(pattern)) / n
    values = {
        "length": n,
        "changes": count(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "digits": count("[0-9]"), "upper": count("[A-Z]"), "lower": count("[a-z]"),
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / n,
        "words": 1 - F.length(F.regexp_replace(F.lower(c), COMMON, "")) / n,
        "named": F.regexp_replace("before", r"""[\s=:"']+$""", "").rlike(NEAR_WORDS).cast("double"),
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?$""").cast("double"),
        "quoted": F.col("after").rlike(r"""^["']""").cast("double"),
        "test_path": F.col("path").rlike(TEST_PATHS).cast("double"),
        "issued": c.rlike(ISSUED).cast("double"),
    }
    return findings.withColumns({f"f_{name}": F.coalesce(values[name].cast("double"), F.lit(0.0)) for name in FEATURES})


def _vector(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{x}" for x in FEATURES], outputCol="_vector").transform(findings)


def label_known_forms(findings: DataFrame) -> DataFrame:
    """Labels for training where nobody has reviewed findings; null where neither is known.

    1 for keys of known issuers, bearer tokens, bodies of private keys and values
    assigned to a credential; after a colon without quotes these need a digit, since
    prose looks the same. 0 for plain numbers, UUIDs, hashes named as such, and parts of addresses.
    """
    c, before = F.col("candidate"), F.col("before")
    filler = F.regexp_replace(F.lower(c), f"{COMMON}|[^a-z0-9]", "") == ""
    assigned = before.rlike(f"{ASSIGNED}$") & ~filler & (c.rlike("[0-9]") | before.rlike(r"""(=\s?|["'])$"""))
    secret = c.rlike(ISSUED) | before.rlike(r"(PRIVATE KEY-----|[Bb]earer\s)$") | assigned
    harmless = c.rlike(PLAIN_NUMBER) | c.rlike(UUID) | (c.rlike(HEX) & before.rlike(HASH_NAME)) | before.rlike(r"://[^\s?]*$")
    named = before.rlike(f"{ASSIGNED}$")
    return findings.withColumn("label", F.when(secret, 1).when(harmless & ~named, 0))


def fit_forest(
    findings: DataFrame, label: str = "label", max_rows: int = 20_000, trees: int = 20, depth: int = 6
) -> RandomForestClassificationModel | None:
    """A forest trained on at most ``max_rows`` findings of each label (1 secret, 0 not), chosen by a hash.

    None if either label is missing; then nothing tells false positives apart.
    """
    chosen = [findings.where(F.col(label) == v).orderBy(F.xxhash64("candidate", "before", "after", "path")).limit(max_rows) for v in (0, 1)]
    rows = checkpointed(_vector(add_features(chosen[0].unionByName(chosen[1]))).select("_vector", F.col(label).cast("double").alias("_label")))
    if rows.select("_label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="_vector", labelCol="_label", numTrees=trees, maxDepth=depth, seed=11).fit(rows)
    # A saved forest leaves its training summary behind, which holds the session and cannot be sent to executors.
    path = run_dir(findings.sparkSession, "secret-forest")
    forest.save(path)
    return RandomForestClassificationModel.load(path)


def judge_findings(findings: DataFrame, forest: RandomForestClassificationModel | None, limit: float = 0.5) -> DataFrame:
    """``findings`` with ``probability`` and ``is_secret``; without a forest every candidate counts as a secret."""
    if forest is None:
        return findings.withColumn("probability", F.lit(1.0)).withColumn("is_secret", F.lit(True))
    scored = forest.transform(_vector(add_features(findings)))
    return (
        scored.withColumn("_p", vector_to_array("probability")[1]).drop("probability", "rawPrediction", "prediction", "_vector", *[f"f_{x}" for x in FEATURES])
        .withColumnRenamed("_p", "probability").withColumn("is_secret", F.col("probability") >= limit)
    )


def redact_secrets(documents: DataFrame, judged: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``documents`` with every found secret in ``text`` replaced by ``mark``; all rows stay."""
    secrets = judged.where("is_secret").groupBy(F.col(key).alias("_key")).agg(F.collect_set("part").alias("_hide"))
    may = F.coalesce(F.col(text).rlike(CANDIDATE), F.lit(False))
    cleaned = F.array_join(F.transform(_parts(F.col(text)), lambda x, i: F.when(F.array_contains("_hide", i), mark).otherwise(x)), "")
    found = documents.where(may).join(secrets, F.col(key) == F.col("_key"), "left")
    return documents.where(~may).unionByName(
        found.withColumn(text, F.when(F.col("_hide").isNull(), F.col(text)).otherwise(cleaned)).drop("_key", "_hide")
    )
